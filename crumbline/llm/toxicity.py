"""Toxicity scores from confirmed toxic examples and unlabelled text.

Labels of clean texts are scarce and unreliable, so the classifier learns from positives and
unlabelled texts only. Given the share of toxic texts (the class prior), the risk on unseen
clean texts is the risk on unlabelled ones less the part that toxic ones cause. That estimate
can fall below zero when a model overfits; the non-negative form then steps back instead of
on. The model is logistic over the words that a text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm.hashing import LETTERS, LOWER, text_chunks, words
from crumbline.llm.tables import id_remainder, read_table

BITS = 20


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word buckets of each text, text after text, and where each text's begin."""
    found = words(texts, LETTERS, LOWER)
    keys = np.unique((found.text.astype(np.int64) << BITS) | (found.hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return keys & ((1 << BITS) - 1), np.searchsorted(keys >> BITS, np.arange(len(texts) + 1))


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[first])


@dataclass
class Classifier:
    """Logistic model over word buckets."""

    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(features: np.ndarray, first: np.ndarray, toxic: np.ndarray, prior: float, sigmas: float = 3.0,
            steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> Classifier:
        """Minimise the non-negative positive-unlabelled risk by Adam.

        ``toxic`` marks the positives, all other texts are unlabelled; ``prior`` is the share of toxic texts.
        Only buckets found among the positives at least ``sigmas`` standard deviations more or less
        often than chance would have it get a weight.
        """
        held = np.bincount(features, minlength=1 << BITS)
        in_toxic = np.bincount(features, np.repeat(toxic, np.diff(first)), 1 << BITS)
        chance = held * toxic.mean()
        common = np.abs(in_toxic - chance) > sigmas * np.sqrt(chance + 1)
        names, columns = np.flatnonzero(common), np.cumsum(common) - 1
        kept = common[features]
        first = np.concatenate([[0], np.cumsum(kept)])[first]
        column, text = columns[features[kept]], np.repeat(np.arange(len(toxic)), np.diff(first))
        w = np.zeros(len(names) + 1)
        w[-1] = np.log(prior / (1 - prior))
        mean, square = np.zeros_like(w), np.zeros_like(w)
        share = np.where(toxic, prior / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
        for step in range(1, steps + 1):
            score = text_sums(w[column], first) + w[-1]
            as_clean = share * np.logaddexp(0, score)
            clean_risk = as_clean[~toxic].sum() - as_clean[toxic].sum()
            p = 1 / (1 + np.exp(-score))
            clean_slope = np.where(toxic, -share, share) * p
            toxic_slope = np.where(toxic, -share * (1 - p), 0)
            slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
            grad = np.append(np.bincount(column, slope[text], len(names)), slope.sum())
            grad[:-1] += decay * w[:-1]
            mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
            w -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights = np.zeros(1 << BITS, np.float32)
        weights[names] = w[:-1]
        return Classifier(weights, float(w[-1]))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets the base rate."""
        features, first = text_features(texts)
        return 1 / (1 + np.exp(-(text_sums(self.weights[features].astype(np.float64), first) + self.bias)))


def word_buckets(docs: DataFrame) -> DataFrame:
    """``toxic, buckets`` of rows with ``toxic, text``: the distinct word buckets of each text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches):
            features, first = text_features(chunk)
            yield pa.RecordBatch.from_arrays(
                [rows.column("toxic"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(features, pa.int32()))],
                ["toxic", "buckets"])

    return docs.select("toxic", "text").mapInArrow(read, "toxic boolean, buckets array<int>")


def train(docs: DataFrame, labels: DataFrame, positives: int, unlabelled: int, key: str, text: str,
          label: str) -> Classifier | None:
    """Fit on at most about ``positives`` toxic and ``unlabelled`` other texts, drawn by a hash of the key.

    The class prior is the share of toxic rows among all ``labels``. None without toxic examples.
    """
    draw = F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(1 << 52)) / float(1 << 52)
    counts = labels.agg(F.count(label).alias("all"), F.sum((F.col(label) == 1).cast("int")).alias("toxic")).first()
    if not counts["toxic"]:
        return None
    prior = min(counts["toxic"] / counts["all"], 0.99)
    marked = labels.where((F.col(label) == 1) & (draw < positives / counts["toxic"])).select(F.col(key).alias("id")).distinct()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), draw.alias("u")).where(F.col("text").isNotNull())
    # The marked ids are few by construction, so every executor can hold them.
    toxic = texts.join(F.broadcast(marked), "id").select(F.lit(True).alias("toxic"), "text")
    other = texts.where(F.col("u") < unlabelled / max(docs.count(), 1)).select(F.lit(False).alias("toxic"), "text")
    rows = word_buckets(toxic.unionByName(other)).toArrow().combine_chunks()
    if not rows.num_rows:
        return None
    buckets = rows.column("buckets").combine_chunks()
    return Classifier.fit(buckets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(buckets.value_lengths())]),
                          np.array(rows.column("toxic")), prior)


def score_toxicity(docs: DataFrame, examples: DataFrame, labels: DataFrame, positives: int = 6000,
                   unlabelled: int = 12000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """Toxicity of every text of ``docs``: ``<key>, score``.

    ``examples`` are texts to learn from and ``labels`` the marks (``label`` 1: toxic) of some of
    them. The sample bounds keep training on the driver small. Null texts count as empty; without any toxic example
    all scores are 0.
    """
    model = train(examples, labels, positives, unlabelled, key, text, label)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches):
            scores = shared.value.score(chunk) if shared.value else np.zeros(len(chunk))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(scores)], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        score, f"`{key}` {kind}, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the four fifths of them that are not held out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = id_remainder("doc_id", 5) == 0
    return score_toxicity(docs, docs.where(~held_out), labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
