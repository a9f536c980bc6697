"""Document fingerprints from content-defined chunks.

A gear hash over the last bytes decides where a text is cut, so an edit moves only the cuts
near it and the chunks before and after keep their digests. Cutting is normalised: cuts are
rare before the usual chunk length and frequent after it, which keeps lengths close together.
A fingerprint is the set of chunk digests, each with its length; the part of one document's
length whose chunks another has too measures how far the other contains it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.llm.hashing import mix, range_hashes, text_chunks
from crumbline.llm.tables import partitions, read_table

#: Chunk lengths in bytes. The gear hash reaches back SHORTEST bytes, never past a chunk's start.
SHORTEST, USUAL, LONGEST = 16, 48, 192
GEARS = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
#: A cut needs these top bits of the hash to be zero: 7 before the usual length, 4 after.
RARE, FREQUENT = np.uint32(127 << 25), np.uint32(15 << 28)


@dataclass
class Fingerprints:
    """Distinct chunk digests and lengths of several texts; text i has entries first[i] to first[i + 1]."""

    digests: np.ndarray
    lengths: np.ndarray
    first: np.ndarray

    def part(self, start: int, end: int) -> Fingerprints:
        """Fingerprints of texts ``start`` to ``end``."""
        a, b = self.first[start], self.first[end]
        return Fingerprints(self.digests[a:b], self.lengths[a:b], self.first[start:end + 1] - a)

    def strings(self) -> list[str]:
        """Each fingerprint as text: 18 hex digits per chunk, 16 for the digest and 2 for its length."""
        packed = np.empty((len(self.digests), 9), np.uint8)
        packed[:, :8] = self.digests.astype(">u8").view(np.uint8).reshape(-1, 8)
        packed[:, 8] = self.lengths
        whole = packed.tobytes().hex()
        return [whole[18 * a:18 * b] for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist())]

    def contained_in(self, others: Fingerprints) -> np.ndarray:
        """Share of each text's chunk length that the text at the same place in ``others`` has too.

        Two empty texts contain each other; a text with words is not contained in an empty one.
        """
        sizes, other_sizes = np.diff(self.first), np.diff(others.first)
        pair = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))
        shared = np.isin(self.digests + np.repeat(pair, sizes), others.digests + np.repeat(pair, other_sizes))
        text = np.repeat(np.arange(len(sizes)), sizes)
        total = np.bincount(text, self.lengths, len(sizes))
        common = np.bincount(text, self.lengths * shared, len(sizes))
        return np.where(total > 0, common / np.maximum(total, 1), other_sizes == 0)


def cut(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of the texts ``data[begin:end]``: text index, start and end of each."""
    gear = GEARS[data]
    reach = 1
    while reach < SHORTEST:  # the sum over twice as many bytes, two bits of shift for each byte
        gear[reach:] = gear[reach:] + (gear[:-reach] << np.uint32(2 * reach))
        reach *= 2
    frequent = np.flatnonzero((gear & FREQUENT) == 0) + 1
    rare = frequent[(gear[frequent - 1] & RARE) == 0]
    frequent, rare = np.append(frequent, len(data) + LONGEST), np.append(rare, len(data) + LONGEST)
    found = []
    text = np.flatnonzero(begins < ends)
    start, end = begins[text], ends[text]
    while len(text):  # all texts advance by one chunk at a time
        early = rare[np.searchsorted(rare, start + SHORTEST)]
        late = np.minimum(frequent[np.searchsorted(frequent, start + USUAL)], start + LONGEST)
        stop = np.minimum(np.where(early < start + USUAL, early, late), end)
        found.append((text, start, stop))
        more = stop < end
        text, start, end = text[more], stop[more], end[more]
    if not found:
        return tuple(np.zeros((3, 0), np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def fingerprints(texts: list[bytes]) -> Fingerprints:
    """Fingerprints of UTF-8 texts; equal texts have equal ones."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0] + [len(t) for t in texts])
    text, start, stop = cut(data, bounds[:-1], bounds[1:])
    digests = range_hashes(data.astype(np.uint64) + np.uint64(1), start, stop)
    order = np.lexsort((digests, text))
    text, digests, lengths = text[order], digests[order], (stop - start)[order]
    new = np.ones(len(text), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (text[1:] != text[:-1])
    return Fingerprints(digests[new], lengths[new], np.searchsorted(text[new], np.arange(len(texts) + 1)))


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text in a further column ``name``; null texts count as empty."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches, text):
            found = pa.array(fingerprints(chunk).strings(), pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, found], [*rows.schema.names, name])

    kept = docs.drop(name)
    return kept.mapInArrow(add, T.StructType([*kept.schema.fields, T.StructField(name, T.StringType())]))


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` dealt into ranges of ``key`` and sorted, each range closed by a copy of the next one's first row.

    Columns ``copy, id, text``. The last range is closed by the first document of all. Every
    text is shuffled once, and a reader of a partition needs only one row ahead of it.
    """
    rows = docs.select(F.lit(False).alias("copy"), F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = partitions(docs.sparkSession)
    edges = np.array(sorted(r["low"] for r in (
        docs.select(F.col(key).alias("id")).repartitionByRange(ranges, "id")
        .groupBy(F.spark_partition_id().alias("range")).agg(F.min("id").alias("low")).collect())))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            at = np.searchsorted(edges, ids, side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())], [*batch.schema.names, "range"])
            opening = np.flatnonzero(edges[at] == ids)
            if len(opening):
                again = batch.take(pa.array(opening))
                before = pa.array((at[opening] - 1) % len(edges), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ones(len(opening), bool)), *again.columns[1:], before], [*batch.schema.names, "range"])

    dealt = rows.mapInArrow(deal, "copy boolean, id long, text string, range int")
    return dealt.repartitionById(max(1, len(edges)), F.col("range")).sortWithinPartitions("copy", "id", "text").drop("range")


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of each text, of an edited copy, and how far the edited and the next text contain it.

    Returns ``<key>, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. The next text is that of the next larger key (after the last: the first); the
    edited copy has its second half replaced by the next text's beginning. Null texts count as
    empty. Rows with a null key have no place in the order and are left out; rows with equal
    keys are ordered by text.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for rows, chunk in text_chunks(batches):
            ids, texts = ids[-1:] + rows.column("id").to_pylist(), texts[-1:] + chunk
            copies = rows.column("copy").to_pylist()
            if True in copies:  # copies come last, and only the first of them is the next text
                stop = len(ids) - len(copies) + copies.index(True) + 1
                ids, texts = ids[:stop], texts[:stop]
            if len(ids) > 1:
                own = fingerprints(texts)
                plain = [t.decode() for t in texts]
                changed = [edited(a, b).encode() for a, b in zip(plain, plain[1:])]
                new, last = fingerprints(changed), len(changed)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in plain[:-1]], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in changed]),
                    pa.array(own.part(0, last).strings(), pa.string()), pa.array(new.strings(), pa.string()),
                    pa.array(own.part(0, last).contained_in(new)),
                    pa.array(own.part(0, last).contained_in(own.part(1, last + 1)))], names)
            if True in copies:
                return

    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_next_text(docs.where(F.col(key).isNotNull()), key, text).mapInArrow(
        compare, f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited copies."""
    return compare_with_edits(read_table(spark, source_dir, "documents"))
