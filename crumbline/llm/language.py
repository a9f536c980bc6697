"""Language identification by prediction by partial matching over UTF-8 bytes.

Every language has a context tree of the byte runs seen in its training texts. A byte costs
the code length of its probability after the longest known context, plus an escape for every
longer context that has never been followed by it. The language that codes a whole text in
the fewest bits wins. Statistics are frozen after training, so the cost of any run of bytes
is a constant: one table, shared by all languages, maps each known run to its cost in each
of them, and a text is scored by looking its runs up with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crumbline.llm.hashing import LETTERS, LOWER, KeyTable, text_chunks
from crumbline.llm.tables import broadcast_if_small, id_remainder, read_table, stored

UNDETERMINED = "und"
ORDER = 3
#: Bits of a byte for a code that knows nothing.
BLIND = 8.0


def normal_text(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters with one blank for each run of other bytes, and where each text begins.

    The second array has one more entry, the end of the last text.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    letters = LETTERS[data]
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    places = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letters, LOWER[data], 32).astype(np.uint8)[keep], places[begins]


def runs(data: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes that end at each position, packed into one number (size <= 7).

    Bytes before the start of a text count as zeros. A leading one keeps runs of different
    sizes apart.
    """
    packed = np.zeros(len(data), np.uint64)
    for back in range(size):
        packed[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    for place in range(size - 1):
        early = first[:-1][first[:-1] + place < first[1:]] + place
        packed[early] &= np.uint64((1 << (8 * (place + 1))) - 1)
    return packed | np.uint64(1 << (8 * size))


def shorter(packed: np.ndarray, size: int) -> np.ndarray:
    """Packed runs of ``size`` bytes without their oldest byte."""
    top = 1 << (8 * (size - 1))
    return (packed & np.uint64(top - 1)) | np.uint64(top)


@dataclass
class LanguageModel:
    """Frozen context trees of several languages, as code lengths in bits.

    ``costs[k][row, language]`` codes the last byte of a run of k + 1 bytes after the others;
    ``escapes[k][row, language]`` leaves a context of k + 1 bytes (0 if the language lacks it);
    ``unknown[language]`` codes a byte that no training text has.
    """

    languages: list[str]
    unknown: np.ndarray
    tables: list[KeyTable] = field(default_factory=list)
    costs: list[np.ndarray] = field(default_factory=list)
    escapes: list[np.ndarray] = field(default_factory=list)

    @staticmethod
    def train(texts: dict[str, list[bytes]], order: int = ORDER) -> LanguageModel:
        """Context trees up to ``order`` bytes deep; an escape counts once per distinct successor."""
        names = sorted(texts)
        model = LanguageModel(names, np.full(len(names), 8, np.float32))
        data = [normal_text(texts[name]) for name in names]
        for size in range(1, order + 2):
            counted = [np.unique(runs(*d, size), return_counts=True) for d in data]
            known = np.unique(np.concatenate([keys for keys, _ in counted]))
            escape = np.zeros((len(model.costs[-1]) if size > 1 else 1, len(names)), np.float32)
            costs = []
            for j, (keys, counts) in enumerate(counted):
                contexts, inverse = np.unique(keys >> np.uint64(8), return_inverse=True)
                seen = np.bincount(inverse, counts) + np.bincount(inverse)
                rows = model.tables[-1].find(contexts) if size > 1 else contexts * 0
                escape[rows.astype(np.int64), j] = np.log2(seen / np.bincount(inverse))
                costs.append((np.searchsorted(known, keys), np.log2(seen[inverse] / counts)))
            if size > 1:
                model.escapes.append(escape)
                cost = model.escaped(known, size)
            else:
                model.unknown = model.unknown + escape[0]
                cost = np.tile(model.unknown, (len(known), 1))
            for j, (rows, bits) in enumerate(costs):
                cost[rows, j] = bits
            model.tables.append(KeyTable.build(known))
            model.costs.append(cost.astype(np.float32))
        return model

    def escaped(self, packed: np.ndarray, size: int) -> np.ndarray:
        """Bits for the last byte of runs of ``size`` bytes after leaving their full context."""
        if size == 1:
            return np.tile(self.unknown, (len(packed), 1))
        context = self.tables[size - 2].find(packed >> np.uint64(8))
        return self.bits(shorter(packed, size), size - 1) + np.where(
            context[:, None] >= 0, self.escapes[size - 2][context], np.float32(0))

    def bits(self, packed: np.ndarray, size: int) -> np.ndarray:
        """Bits for the last byte of each packed run of ``size`` bytes, per language."""
        rows = self.tables[size - 1].find(packed)
        cost = self.costs[size - 1][rows]
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            cost[missing] = self.escaped(packed[missing], size)
        return cost

    def code_lengths(self, texts: list[bytes], most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text per language, at ``most`` so many for a byte, and its number of letter bytes."""
        data, first = normal_text(texts)
        cost = self.bits(runs(data, first, len(self.tables)), len(self.tables))
        if most < np.inf:
            np.minimum(cost, np.float32(most), out=cost)
        sums = np.zeros((len(cost) + 1, len(self.languages)))
        np.cumsum(cost, axis=0, dtype=np.float64, out=sums[1:])
        letters = np.concatenate([[0], np.cumsum(data != 32)])
        return sums[first[1:]] - sums[first[:-1]], letters[first[1:]] - letters[first[:-1]]


def has_letter(text: bytes) -> bool:
    """Whether the text holds a letter of any script; reads no further than the first one."""
    return text.isalpha() or any(map(str.isalpha, text.decode()))


def training_texts(labelled: DataFrame, per_language: int, key: str, text: str, lang: str) -> dict[str, list[bytes]]:
    """Up to ``per_language`` whole texts of each language, drawn by a hash of their key."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"),
        (F.pmod(F.xxhash64(key), F.lit(1 << 52)) / float(1 << 52)).alias("u"))
    counts = stored(rows.groupBy(F.col("lang").alias("of")).count())
    drawn = rows.join(broadcast_if_small(counts), F.col("lang") == F.col("of")).where(F.col("u") < F.lit(2.0 * per_language) / F.col("count"))
    ranked = drawn.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("u", "text")))
    texts: dict[str, list[bytes]] = {}
    for row in ranked.where(F.col("n") <= per_language).select("lang", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return texts


def cost_limits(texts: dict[str, list[bytes]]) -> np.ndarray:
    """Most bits a letter that a text of each language, by name, may cost before it counts as foreign.

    Half of the texts teach a model that codes the other half. A limit lies midway between what
    texts usually cost in their own language and in the best of the others, which stand for
    languages never learned; without others, ``BLIND`` bits do. No byte costs more than that, so a
    text goes if most of it is foreign, not for a foreign passage. A language with no text to
    code gets the highest limit of the others.
    """
    model = LanguageModel.train({name: some[::2] for name, some in texts.items()})
    limits = np.full(len(model.languages), np.nan)
    for j, name in enumerate(model.languages):
        bits, letters = model.code_lengths(texts[name][1::2], BLIND)
        each = bits[letters > 0] / letters[letters > 0, None]
        if len(each):
            others = np.delete(each, j, axis=1).min(axis=1, initial=np.inf)
            foreign = np.median(others) if len(limits) > 1 else BLIND
            limits[j] = (np.median(each[:, j]) + foreign) / 2
    return np.where(np.isnan(limits), np.nanmax(limits) if np.isfinite(limits).any() else np.inf, limits)


def predict(model: LanguageModel | None, texts: list[bytes], limits: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; ``und`` and 0 without a letter or a model, or above its language's limit."""
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    if model is not None:
        bits, letters = model.code_lengths(texts, np.inf if limits is None else BLIND)
        share = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        sure = np.array([bool(n) and has_letter(t) for n, t in zip(letters, texts)], bool)
        if limits is not None:
            sure &= bits.min(axis=1) <= limits[bits.argmin(axis=1)] * letters
        names[sure], scores[sure] = np.array(model.languages, object)[bits.argmin(axis=1)[sure]], share[sure]
    return names, scores


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 150, key: str = "doc_id",
                       text: str = "text", lang: str = "lang") -> DataFrame:
    """Language of every text: ``<key>, lang_pred, score``.

    The model is fitted on at most ``per_language`` texts of each language of ``labelled``; rows
    without text or language are no examples. ``score`` is the predicted language's share of
    the probability that all languages give the text. Texts that are null or without a letter,
    and all texts if there are no examples, get ``und`` and 0. Equal costs go to the first
    language by name.
    """
    texts = training_texts(labelled, per_language, key, text, lang)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel.train(texts) if texts else None)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches):
            names, scores = predict(model.value, chunk)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(names, pa.string()), pa.array(scores)], [key, "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(name, f"`{key}` {kind}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, least: float = 0.5, per_language: int = 150, key: str = "doc_id",
                         text: str = "text", lang: str = "lang") -> DataFrame:
    """Rows of ``docs`` whose text is in a language that its labelled rows teach, all columns kept.

    Texts that are null or have no letter go, and those for which no language scores ``least``.
    So do texts that even the best language codes badly, as it does those of a language it isn't.
    A missing ``lang`` is filled with the prediction. Without any labelled text all rows are kept.
    """
    texts = training_texts(docs, per_language, key, text, lang)
    if not texts:
        return docs
    model = docs.sparkSession.sparkContext.broadcast((LanguageModel.train(texts), cost_limits(texts)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches, text):
            learned, limits = model.value
            names, scores = predict(learned, chunk, limits)
            at = rows.schema.get_field_index(lang)
            filled = pc.coalesce(rows.column(at), pa.array(names, rows.schema.field(at).type))
            yield rows.set_column(at, rows.schema.field(at), filled).filter(pa.array((scores > 0) & (scores >= least)))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters of them that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    return identify_languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
