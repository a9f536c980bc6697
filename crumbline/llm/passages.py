"""Removing passages that were already seen, by repeated word windows found level by level.

A passage of ``window`` words can only repeat if the shorter runs inside it repeat. So short
runs are compared first, and only where they repeat are runs of twice the length compared,
until the full window is reached or no candidate is left. At the first level one run stands
for each window: the one with the smallest hash inside it, which equal windows choose alike.
That leaves a sixth of the runs to compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm.hashing import NOT_SPACE, Words, mix, range_hashes, text_chunks, words
from crumbline.llm.packing import cells, fragment_of, packed, repeats, unpacked
from crumbline.llm.tables import numbered, partitions, read_table

CHUNK = 4 << 20
PLACES = "fragment int, docs binary, places binary"


def anchors(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the start of the half-length run that stands for each, and the hashes of all such runs."""
    half = window // 2
    starts = found.windows(window)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    at = np.arange(len(found.hashes) - half + 1)
    hashes = range_hashes(found.hashes, at, at + half)
    low, where = hashes.copy(), at.copy()
    for back in range(1, window - half + 1):  # the leftmost smallest of the runs that begin in the window
        better = hashes[back:] < low[:len(low) - back]
        low[:len(low) - back][better] = hashes[back:][better]
        where[:len(low) - back][better] = at[back:][better]
    return starts, where[starts], hashes


def to_documents(docs: np.ndarray, places: np.ndarray, fragments: int) -> pa.Table:
    """Places dealt by document, many documents to a row, for ``by_document``."""
    return pa.Table.from_batches([packed(fragment_of(mix(docs.astype(np.uint64)), fragments),
                                         {"docs": docs, "places": places.astype(np.int32)})])


def by_document(found: DataFrame) -> DataFrame:
    """``doc, places``: one row per document with all its places as packed 32-bit numbers."""
    def gather(_key: tuple, table: pa.Table) -> pa.Table:
        docs, places = unpacked(table, "docs", np.int64), unpacked(table, "places", np.int32)
        order, begins, _ = repeats(docs)
        return pa.table({"doc": docs[order[begins]], "places": cells(places, order, begins)})

    return found.groupBy("fragment").applyInArrow(gather, "doc long, places binary")


def entries(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, fragments: int) -> pa.RecordBatch:
    """Entries dealt by hash; an entry with hash 0 needs no comparison and goes along by its document."""
    by = np.where(keys == 0, mix(docs.astype(np.uint64)), keys)
    return packed(fragment_of(by, fragments), {"keys": keys, "docs": docs, "places": places.astype(np.int32)})


ENTRIES = "fragment int, keys binary, docs binary, places binary"


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """First level: where runs of half a window's words occur more than once: ``doc, places``.

    A run that repeats within one task's chunk of texts is settled there, and only one entry of it is compared
    with other chunks, so a run found in most documents doesn't pile up in one task.
    """
    fragments = partitions(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches, limit=CHUNK):
            found = words(chunk)
            _, at, hashes = anchors(found, window)
            at = np.unique(at)
            keys, text = np.maximum(hashes[at], np.uint64(1)), found.text[at]
            ids = rows.column("doc").to_numpy()[text]
            places = at - found.first[text]
            order, begins, counts = repeats(keys)
            often = np.zeros(len(keys), bool)
            often[order] = np.repeat(counts > 1, counts)
            one = order[begins[counts > 1]]
            yield entries(np.concatenate([np.where(often, np.uint64(0), keys), keys[one]]), np.append(ids, ids[one]),
                          np.append(places, np.full(len(one), -1)), fragments)

    def compare(_key: tuple, table: pa.Table) -> pa.Table:
        keys, ids, places = (unpacked(table, c, t) for c, t in (("keys", np.uint64), ("docs", np.int64), ("places", np.int32)))
        order, _, counts = repeats(keys)
        again = order[np.repeat(counts > 1, counts) | (keys[order] == 0)]
        again = again[places[again] >= 0]
        return to_documents(ids[again], places[again], fragments)

    return by_document(docs.mapInArrow(read, ENTRIES).groupBy("fragment").applyInArrow(compare, PLACES))


def without(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the words marked in ``removed`` and the white space after them."""
    if not removed.any():
        return text
    pieces = re.findall(rb"\S+\s*", text)
    return text[:len(text) - len(text.lstrip())] + b"".join(pieces[i] for i in np.flatnonzero(~removed).tolist())


def words_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by one space; null has no words."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), 256)


def covered(size: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``size`` words lie in a window that begins at one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + window, size), -1)
    return np.cumsum(edges)[:size] > 0


def earliest(keys: np.ndarray, second: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries that are the first of their equals by document and place, and those that come after.

    Both hashes must agree. An entry at the very place of the first is neither.
    """
    order = np.lexsort((places, docs, second, keys))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (second[order][1:] != second[order][:-1])
    first = order[new]
    of = first[np.cumsum(new) - 1]
    return first, order[(docs[order] != docs[of]) | (places[order] != places[of])]


def seen_before(docs: DataFrame, window: int) -> DataFrame:
    """Second level: places where windows begin that began earlier elsewhere: ``doc, places``."""
    fragments = partitions(docs.sparkSession)
    candidates = repeated_runs(docs, window).withColumnRenamed("places", "runs")
    joined = docs.join(candidates.hint("shuffle_hash"), "doc")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches, limit=CHUNK):
            found = words(chunk)
            marked = np.zeros(len(found.hashes) + 1, bool)
            for i, runs in enumerate(rows.column("runs").to_pylist()):
                marked[np.frombuffer(runs, np.int32) + found.first[i]] = True
            starts, at, _ = anchors(found, window)
            starts = starts[marked[at]]
            text = found.text[starts]
            ids, places = rows.column("doc").to_numpy()[text], starts - found.first[text]
            keys = np.maximum(range_hashes(found.hashes, starts, starts + window), np.uint64(1))
            second = (range_hashes(found.hashes, starts, starts + window, lane=1) >> np.uint64(32)).astype(np.uint32)
            first, later = earliest(keys, second, ids, places)
            keys[later] = 0  # known to come later, whatever other chunks hold
            sent = np.concatenate([first, later])
            deal = np.where(keys[sent] == 0, mix(ids[sent].astype(np.uint64)), keys[sent])
            yield packed(fragment_of(deal, fragments), {
                "keys": keys[sent], "second": second[sent], "docs": ids[sent], "at": places[sent].astype(np.int32)})

    def compare(_key: tuple, table: pa.Table) -> pa.Table:
        keys, second, ids, at = (unpacked(table, c, t) for c, t in (
            ("keys", np.uint64), ("second", np.uint32), ("docs", np.int64), ("at", np.int32)))
        known, open_ = np.flatnonzero(keys == 0), np.flatnonzero(keys)
        late = np.append(known, open_[earliest(keys[open_], second[open_], ids[open_], at[open_])[1]])
        return to_documents(ids[late], at[late], fragments)

    return by_document(joined.mapInArrow(read, "fragment int, keys binary, second binary, docs binary, at binary")
                       .groupBy("fragment").applyInArrow(compare, PLACES))


def word_counts(texts: list[bytes]) -> np.ndarray:
    """Number of words of each text."""
    inside = NOT_SPACE[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    return np.diff(np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts])))


def remove_seen_passages(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without the passages of ``window`` words or more that came earlier.

    Returns ``<key>, n_words, n_removed, kept``: the words of the text, how many of them went, and
    the text left, with its white space. Words are split at ASCII white space. A word goes if any window that covers it also begins earlier: in
    a document with a smaller key, or before in the same one. Windows are judged on the texts
    as given. Null texts have no words and stay null. Rows with a null key have no place in the order and are left out. Rows
    that share a key are documents of their own, one after the other in a fixed order, and each has its row in the result.
    An empty table gives an empty one; other columns are not looked at.
    """
    every, renumbered = numbered(docs.select(key, text), key, text)
    every = every.where(F.col("doc").isNotNull())
    rows = every.select("doc", F.col("row")[text].alias("text"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches):
            sizes, removed, kept = word_counts(chunk), np.zeros(len(chunk), np.int64), chunk
            for i, places in enumerate(rows.column("places").to_pylist()):
                if places:
                    gone = covered(sizes[i], np.frombuffer(places, np.int32), window)
                    removed[i], kept[i] = gone.sum(), without(chunk[i], gone)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc"), pa.array(sizes, pa.int64()), pa.array(removed),
                pc.if_else(rows.column("text").is_valid(), pa.array(kept, pa.binary()), pa.scalar(None, pa.binary()))],
                ["doc", "n_words", "n_removed", "kept"])

    # Both joins deal the texts by document, so Spark shuffles them once.
    left = (rows.join(seen_before(rows, window).hint("shuffle_hash"), "doc", "left")
            .mapInArrow(finish, "doc long, n_words long, n_removed long, kept binary"))
    if renumbered:
        left = left.join(every.select("doc", F.col("row")[key].cast("long").alias("key")), "doc").drop("doc").withColumnRenamed("key", "doc")
    return left.select(F.col("doc").alias(key), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of all ``documents`` without passages of 20 words or more that an earlier one has."""
    return remove_seen_passages(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", words_digest(F.col("kept")).alias("kept_sha256"))
