"""Importance resampling: draw the documents that look most like a target set.

Words are counted in hashed buckets, once over the corpus and once over the target. Each bucket
has a gain, the log-ratio of its two shares; a document's weight is the mean gain of its words.
Adding Gumbel noise to the weights and taking the highest scores draws without replacement, in
proportion to the weights. The noise is a hash of the document's id, so a draw repeats exactly.

The scores are ranked by parallel sorting by regular sampling: every partition is sorted for
itself and names rows at regular steps; these give the borders of segments of near-equal size.
A row's rank is its place in its segment plus the rows of the segments before it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crumbline.llm.hashing import LETTERS, LOWER, text_chunks
from crumbline.llm.tables import partitions, read_table, stored

#: Bytes of words made of letters and digits; every byte of a non-ASCII character counts as one.
WORD = LETTERS | np.isin(np.arange(256), np.arange(48, 58))

CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_TABLE = np.where(CRC_TABLE & 1, (CRC_TABLE >> 1) ^ 0xEDB88320, CRC_TABLE >> 1).astype(np.uint32)


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, together: int = 64) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each pair: one byte further at a time for all ranges, longest first."""
    length = ends - starts
    order = np.argsort(-length)
    begins, sizes = starts[order], length[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for step in range(min(together, sizes[0]) if len(sizes) else 0):
        live = np.searchsorted(-sizes, -step)
        crc[:live] = CRC_TABLE[(crc[:live] ^ data[begins[:live] + step]) & 0xFF] ^ (crc[:live] >> 8)
    out = np.empty(len(order), np.uint32)
    out[order] = ~crc
    for i in order[:np.searchsorted(-sizes, -together)]:  # the few that are longer
        out[i] = zlib.crc32(data[starts[i]:ends[i]])
    return out


def word_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, text after text, and where each text's words begin (one more entry at the end)."""
    data = LOWER[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)]
    inside = WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return checksums(data, edges[0::2], edges[1::2]) % buckets, np.searchsorted(edges[0::2], begins)


def bucket_counts(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, chunk in text_chunks(batches):
            total += np.bincount(word_buckets(chunk, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "words"])

    sums = (docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, words long")
            .groupBy("bucket").agg(F.sum("words").alias("words")))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most one row a bucket
        out[row["bucket"]] = row["words"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's share of the target to that of the source, in thousandths, rounded down."""
    n, source_sum, target_sum = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (source_sum + n) / ((s + 1) * (target_sum + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``n_features`` (words) and ``weight`` (their mean gain, rounded down; 0 without words)."""
    @F.arrow_udf("n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        counts, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, chunk in text_chunks([pa.RecordBatch.from_arrays([texts], ["text"])]):
            found, first = word_buckets(chunk, len(gains))
            sums = np.append(0, np.cumsum(gains[found]))[first]
            counts.append(np.diff(first))
            weights.append(np.diff(sums) // np.maximum(counts[-1], 1))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(weights))],
                                          ["n_features", "weight"])

    return docs.withColumn("weight", weigh(F.col(text).cast("string"))).withColumns(
        {"n_features": F.col("weight.n_features"), "weight": F.col("weight.weight")})


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from the SHA-256 of ``<seed>:<key>``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def regular_borders(keys: DataFrame, rows: int, segments: int) -> np.ndarray:
    """``segments - 1`` borders (rows of score and key) that cut ``keys`` into parts of near-equal size.

    Each sorted partition names its rows at regular steps. A step is a fiftieth of a segment, so
    about 50 rows a segment reach the driver.
    """
    step = max(1, rows // (segments * 50))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = step // 2
        for batch in batches:
            yield batch.take(pa.array(np.arange(left, batch.num_rows, step)))
            left = (left - batch.num_rows) % step if left < batch.num_rows else left - batch.num_rows

    runs = keys.coalesce(segments).sortWithinPartitions(F.desc("score"), "key")
    named = np.array(runs.mapInArrow(name, keys.schema).collect(), np.int64).reshape(-1, 2)
    named = named[np.lexsort((named[:, 1], -named[:, 0]))]
    return named[np.linspace(0, len(named), segments + 1).astype(int)[1:-1]] if len(named) >= segments else named


def segment_of(score: Column, key: Column, borders: np.ndarray) -> Column:
    """Number of borders at or before a row in the order of falling scores and rising keys."""
    @F.arrow_udf("int")
    def place(scores: pa.Array, keys: pa.Array) -> pa.Array:
        both = np.concatenate([borders, np.column_stack([scores.to_numpy(False), keys.to_numpy(False)]).astype(np.int64)])
        order = np.lexsort((both[:, 1], -both[:, 0]))
        passed = np.empty(len(both), np.int32)
        passed[order] = np.cumsum(order < len(borders))
        return pa.array(passed[len(borders):])

    return place(score, key)


def resample(docs: DataFrame, target: DataFrame, share: float, key: str = "doc_id", text: str = "text",
             buckets: int = 10_000, least_words: int = 20, seed: int = 0, drawn_only: bool = True) -> DataFrame:
    """The ``share`` of ``docs`` that is drawn to look like ``target``: all columns, and how each was ranked.

    Added are ``n_features`` (words), ``weight``, ``score`` and ``rank`` (1 for the highest score, ties to the
    smaller key). Only documents of at least ``least_words`` words take part, and ``share`` is of these.
    With ``drawn_only=False`` the others come too, with a null rank. Keys are whole numbers.

    Null and empty texts have no words: weight 0, never drawn unless ``least_words`` is 0. Rows
    without a key get the noise of an empty one and sort as the smallest; rows that repeat a key
    share its noise and are ranked one by one, in no fixed order where their scores are equal as well. An
    empty table gives an empty one, an empty target favours rare words. Columns of ``docs`` that have the name
    of an added one are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    scored = with_weights(docs, gains, text)
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed))
    number = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    ranked = stored(scored.where(F.col("n_features") >= least_words).select("score", number.alias("key")))
    rows = ranked.count()
    drawn = int(Fraction(str(share)) * rows)
    segments = max(partitions(docs.sparkSession), rows // 1_000_000)
    borders = regular_borders(ranked, rows, segments)
    # One number a segment: how many rows the segments before it hold.
    counts = np.zeros(len(borders) + 1, np.int64)
    for row in ranked.groupBy(segment_of(F.col("score"), F.col("key"), borders).alias("segment")).count().collect():
        counts[row["segment"]] = row["count"]
    offsets = np.cumsum(counts) - counts
    last = int(np.searchsorted(offsets, drawn)) - 1  # no later segment holds a drawn row
    # Rows that can't be drawn need no order: they stay spread by their key.
    segment = "segment".ljust(1 + max(map(len, scored.columns)), "_")  # longer than any column of docs, so a new one
    placed = scored.withColumn(segment, F.when(F.col("n_features") >= least_words,
                                               segment_of(F.col("score"), number, borders)))
    open_ = F.coalesce(F.col(segment) <= last, F.lit(False))
    if drawn_only:
        placed = placed.where(open_)
    order = Window.partitionBy(segment, F.when(~open_, F.xxhash64(key, "score"))).orderBy(F.desc("score"), key)
    offset = F.element_at(F.lit(offsets.tolist()).cast("array<bigint>"), F.col(segment) + 1)
    place = F.when(open_, offset + F.row_number().over(order))
    out = placed.withColumn("rank", F.when(place <= drawn, place)).drop(segment)
    return out.where(F.col("rank").isNotNull()) if drawn_only else out


def document_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of all ``documents`` drawn to look like the ``benchmark`` texts; every document with its score."""
    docs, target = (read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target, 0.1, seed=2024, drawn_only=False).select(
        "doc_id", "n_features", "weight", "score", "rank")
