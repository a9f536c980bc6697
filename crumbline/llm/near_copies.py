"""Exact n-gram Jaccard join: groups of documents linked by nearly equal sets of word n-grams.

The global order of n-gram hashes is cut into fragments. Each fragment counts on its own how
much a document shares with others, and the counts are summed per document: one that shares
too little over half of the order can't have a near copy, and most end there. Near copies share at least
one of their rarest n-grams, so documents that do are candidates. Each is paired with the likeliest original
among them; fragments count what a pair has in common, and the counts are summed per pair. That
decides most groups. Only documents that share rare n-grams with another group than their own are then
compared with all of those groups, in blocks that keep only links joining something new, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm.components import connected_components
from crumbline.llm.hashing import LOWER, NOT_SPACE, mix, range_hashes, text_chunks, words
from crumbline.llm.packing import cells, fragment_of, packed, repeats, unpacked
from crumbline.llm.tables import broadcast_if_small, numbered, partitions, read_table, stored

CHUNK = 1 << 20
#: Least number of fragments that pairs are counted in, and the n-grams of one text that a fragment holds on average at most.
FRAGMENTS, FRAGMENT_NGRAMS = 4, 100_000
#: Documents compared in one task at a time, and n-grams counted in one matrix product.
BLOCK, WIDTH = 256, 4096
HALF = np.uint64(1 << 63)


def ngram_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and where each text's begin.

    A text with fewer words than ``size`` has one n-gram, all its words; one without words has none.
    """
    found = words(texts, NOT_SPACE, LOWER)
    at = found.windows(size)
    count = np.diff(found.first)
    short = np.flatnonzero((count > 0) & (count < size))
    text = np.concatenate([found.text[at], short])
    hashes = range_hashes(found.hashes, np.concatenate([at, found.first[short]]),
                          np.concatenate([at + size, found.first[short + 1]]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def share_counts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc, n, spare``: n-grams of each document; below 0, ``spare`` rules out any near copy.

    Near copies miss at most ``100 - percent`` % of each other's n-grams, so a document has none
    if more of its n-grams than that occur nowhere else. The lower half of the order is enough to
    rule out most. N-grams that repeat within one task's chunk of texts are settled there, and a
    single entry of each is compared with other chunks.
    """
    fragments = partitions(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches, limit=CHUNK):
            hashes, first = ngram_sets(chunk, size)
            sizes, ids = np.diff(first), rows.column("doc").to_numpy()
            low = hashes < HALF
            text, keys = np.repeat(np.arange(len(chunk)), sizes)[low], np.maximum(hashes[low], np.uint64(1))
            order, begins, counts = repeats(keys)
            one = order[begins[counts > 1]]
            lone = np.sort(order[begins[counts == 1]])
            spare = sizes * (100 - percent) // 100 - np.bincount(text[lone], minlength=len(chunk))
            # Lone n-grams win back their document's loss if found elsewhere; the last entries are the documents' own.
            keys = np.concatenate([keys[lone], keys[one], np.zeros(len(chunk), np.uint64)])
            deal = np.where(keys == 0, mix(keys + np.uint64(1)), keys << np.uint64(1))
            deal[len(lone) + len(one):] = mix(ids.astype(np.uint64))
            yield packed(fragment_of(deal, fragments), {
                "keys": keys, "docs": np.concatenate([ids[text[lone]], np.full(len(one), -1), ids]),
                "n": np.concatenate([np.zeros(len(lone) + len(one)), sizes]).astype(np.int32),
                "spare": np.concatenate([np.ones(len(lone)), np.zeros(len(one)), spare]).astype(np.int32)})

    def compare(_key: tuple, table: pa.Table) -> pa.Table:
        keys, ids, n, spare = (unpacked(table, c, t) for c, t in (
            ("keys", np.uint64), ("docs", np.int64), ("n", np.int32), ("spare", np.int32)))
        order, _, counts = repeats(keys)
        used = order[np.repeat(counts > 1, counts) | (keys[order] == 0)]
        used = used[(spare[used] != 0) | (keys[used] == 0)]
        order, begins, _ = repeats(ids[used])
        owners = ids[used][order[begins]]
        n, spare = (np.add.reduceat(x[used][order], begins) if len(begins) else x[used] for x in (n, spare))
        return pa.Table.from_batches([packed(fragment_of(mix(owners.astype(np.uint64)), fragments), {
            "docs": owners, "n": n.astype(np.int32), "spare": spare.astype(np.int32)})])

    def total(_key: tuple, table: pa.Table) -> pa.Table:
        ids, n, spare = (unpacked(table, c, t) for c, t in (("docs", np.int64), ("n", np.int32), ("spare", np.int32)))
        order, begins, _ = repeats(ids)
        return pa.table({"doc": ids[order[begins]], "n": np.add.reduceat(n[order].astype(np.int64), begins),
                         "spare": np.add.reduceat(spare[order].astype(np.int64), begins)})

    cells_ = "fragment int, docs binary, n binary, spare binary"
    return (docs.mapInArrow(read, "fragment int, keys binary, docs binary, n binary, spare binary")
            .groupBy("fragment").applyInArrow(compare, cells_)
            .groupBy("fragment").applyInArrow(total, "doc long, n long, spare long"))


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc, a, b, n, hashes``: the packed n-gram set of each document and a 128-bit digest of it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches):
            hashes, first = ngram_sets(chunk, size)
            sums = [np.concatenate([[0], np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)]).astype(np.uint64)
                    for salt in (1, 2)]
            a, b = (np.diff(s[first]).view(np.int64) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), pa.array(a), pa.array(b), pa.array(np.diff(first), pa.int64()),
                 cells(hashes, np.arange(len(hashes)), first[:-1])], ["doc", "a", "b", "n", "hashes"])

    return docs.mapInArrow(read, "doc long, a long, b long, n long, hashes binary")


def set_chunks(sets: DataFrame) -> DataFrame:
    """The sets of many documents per row: ``chunk`` (its first document), ``docs, n, hashes``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches, "hashes", CHUNK):
            yield pa.RecordBatch.from_pydict({
                "chunk": [rows.column("doc")[0].as_py()], "docs": [rows.column("doc").to_numpy().tobytes()],
                "n": [rows.column("n").to_numpy().tobytes()], "hashes": [b"".join(chunk)]})

    return sets.select("doc", "n", "hashes").mapInArrow(pack, "chunk long, docs binary, n binary, hashes binary")


def chunk_sets(chunks: DataFrame) -> DataFrame:
    """``doc, n, hashes``: the sets that ``set_chunks`` packed, one document per row again."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, n, hashes = (np.frombuffer(batch.column(c)[i].as_py(), t)
                                  for c, t in (("docs", np.int64), ("n", np.int64), ("hashes", np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(n), cells(hashes, np.arange(len(hashes)), np.cumsum(n) - n)], ["doc", "n", "hashes"])

    return chunks.select("docs", "n", "hashes").mapInArrow(unpack, "doc long, n long, hashes binary")


def ngram_frequencies(chunks: DataFrame) -> DataFrame:
    """In how many documents the n-grams of each chunk occur, where in more than one: ``chunk, keys, counts``."""
    fragments = partitions(chunks.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, counts = np.unique(np.frombuffer(batch.column("hashes")[i].as_py(), np.uint64), return_counts=True)
                out = packed(fragment_of(keys, fragments), {"keys": keys, "counts": counts.astype(np.int32)})
                chunk = pa.array(np.full(out.num_rows, batch.column("chunk")[i].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([*out.columns, chunk], ["fragment", "keys", "counts", "chunk"])

    def total(_key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = unpacked(table, "keys", np.uint64), unpacked(table, "counts", np.int32)
        row = np.repeat(np.arange(table.num_rows), [len(x) // 8 for x in table.column("keys").to_pylist()])
        order, begins, times = repeats(keys)
        sums = np.zeros(len(keys), np.int64)
        sums[order] = np.repeat(np.add.reduceat(counts[order], begins) if len(begins) else begins, times)
        often = np.flatnonzero(sums > 1)
        at = np.searchsorted(row[often], np.arange(table.num_rows))
        return pa.table({"chunk": table.column("chunk"), "keys": cells(keys[often], np.arange(len(often)), at),
                         "counts": cells(np.minimum(sums[often], 2**31 - 1).astype(np.int32), np.arange(len(often)), at)})

    return (chunks.mapInArrow(count, "fragment int, keys binary, counts binary, chunk long")
            .groupBy("fragment").applyInArrow(total, "chunk long, keys binary, counts binary"))


def rare_ngrams(chunks: DataFrame, percent: int) -> DataFrame:
    """``doc, common, rare``: the rarest n-grams of each document that others have too, packed.

    ``common`` is the mean number of documents that have its n-grams. It is highest for the text that others are edits of.

    Near copies have at least one in common among the rarest ``100 - percent`` % (and one more) of either.
    """
    counts = ngram_frequencies(chunks).groupBy("chunk").agg(
        F.collect_list("keys").alias("keys"), F.collect_list("counts").alias("counts"))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, n = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["n"], np.int64)
                hashes = np.frombuffer(row["hashes"], np.uint64)
                keys = np.frombuffer(b"".join(row["keys"] or []), np.uint64)
                times = np.frombuffer(b"".join(row["counts"] or []), np.int32)
                order = np.argsort(keys)
                keys, times = keys[order], times[order]
                place = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                known = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
                text = np.repeat(np.arange(len(ids)), n)[known]
                shared, often = hashes[known], times[place[known]]
                common = (np.bincount(text, often - 1.0, len(ids)) / np.maximum(n, 1) + 1).astype(np.float32)
                order = np.lexsort((shared, often, text))
                text, shared = text[order], shared[order]
                held = np.bincount(text, minlength=len(ids))
                nth = np.arange(len(text)) - np.repeat(np.cumsum(held) - held, held)
                # N-grams found nowhere else are the rarest of all and link nothing.
                early = nth < (n * (100 - percent) // 100 + 1 - (n - held))[text]
                text, shared = text[early], shared[early]
                at = np.searchsorted(text, np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(common), cells(shared, np.arange(len(shared)), at)], ["doc", "common", "rare"])

    return chunks.join(counts, "chunk", "left").mapInArrow(rarest, "doc long, common float, rare binary")


def leading(keys: np.ndarray, docs: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``repeats``, with the most common document first under each key, of equal ones the smallest."""
    ranked = np.lexsort((docs, -common))
    order, begins, times = repeats(keys[ranked])
    return ranked[order], begins, times


def star_pairs(rare: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all documents sharing a rare n-gram: as many as documents, not all pairs.

    The others are paired with the document that has the most common n-grams, the likeliest original of all.
    """
    fragments = partitions(rare.sparkSession)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches, "rare", CHUNK):
            shared = np.frombuffer(b"".join(chunk), np.uint64)
            doc = np.repeat(np.arange(len(chunk)), [len(x) // 8 for x in chunk])
            ids, common = (rows.column(c).to_numpy()[doc] for c in ("doc", "common"))
            order, begins, copies = leading(shared, ids, common)
            first, follow = ids[order[begins]], ids[order]
            leads = np.repeat(first, copies)
            pairs = np.unique(np.stack([leads, follow])[:, leads != follow], axis=1)
            # Pairs found here travel with key 0; of each n-gram, one document meets those of other chunks.
            keys = np.concatenate([np.maximum(shared[order[begins]], np.uint64(1)), np.zeros(pairs.shape[1], np.uint64)])
            a = np.concatenate([first, pairs[0]])
            yield packed(fragment_of(np.where(keys == 0, mix(a.astype(np.uint64)), keys), fragments),
                         {"keys": keys, "a": a, "b": np.concatenate([first, pairs[1]]),
                          "common": np.concatenate([common[order[begins]], np.zeros(pairs.shape[1], np.float32)])})

    def link(_key: tuple, table: pa.Table) -> pa.Table:
        keys, a, b, common = (unpacked(table, c, t) for c, t in (
            ("keys", np.uint64), ("a", np.int64), ("b", np.int64), ("common", np.float32)))
        order, begins, times = leading(keys, a, common)
        leads = np.where(keys[order] == 0, a[order], np.repeat(a[order[begins]], times))
        pairs = np.unique(np.stack([leads, b[order]]), axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
        return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})

    return (rare.mapInArrow(lead, "fragment int, keys binary, a binary, b binary, common binary")
            .groupBy("fragment").applyInArrow(link, "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_pairs(pairs: DataFrame, sets: DataFrame, percent: int, longest: int) -> DataFrame:
    """Those of the distinct ``pairs`` (``a, b``) whose sets have a similarity of at least ``percent`` %.

    The order of all n-grams is cut into fragments. Each fragment of a pair is counted on its own, wherever
    Spark puts it, and the counts are summed per pair. The size of the ``longest`` set decides the number of
    fragments, so a row stays small however long the texts are.
    """
    fragments = max(FRAGMENTS, -(-longest // FRAGMENT_NGRAMS))

    def parts(side: str) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, chunk in text_chunks(batches, "hashes", CHUNK):
                hashes = np.frombuffer(b"".join(chunk), np.uint64)
                n = np.array([len(x) // 8 for x in chunk])
                part = np.repeat(np.arange(len(chunk)), n) * fragments + fragment_of(hashes, fragments)
                begins = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
                row = part[begins] // fragments
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows.column("doc").to_numpy()[row]), pa.array(n[row]), pa.array(part[begins] % fragments, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(np.append(begins, len(part)), pa.int32()), pa.array(hashes.view(np.int64)))],
                    [side, f"n_{side}", "fragment", f"grams_{side}"])

        used = broadcast_if_small(stored(pairs.select(F.col(side).alias("doc")).distinct()))
        return (sets.select("doc", "hashes").join(used, "doc", "left_semi")
                .mapInArrow(cut, f"{side} long, n_{side} long, fragment int, grams_{side} array<long>"))

    common = F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("common")
    return (pairs.join(parts("b"), "b").join(parts("a"), ["a", "fragment"])
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            .groupBy("a", "b", "n_a", "n_b").agg(common)
            .where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b"))


def overlaps(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, summed over fragments of the n-gram order."""
    every = np.concatenate(first + second)
    names, column, counts = np.unique(every, return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1  # the others overlap with nothing
    row = np.repeat(np.arange(len(first) + len(second)), [len(x) for x in first + second])
    keep = counts[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(first), len(second)), np.float32)
    for begin in range(0, int(shared[-1]) + 1 if len(shared) else 0, WIDTH):
        i, j = np.searchsorted(column, [begin, begin + WIDTH])
        held = np.zeros((len(first) + len(second), WIDTH), np.float32)
        held[row[i:j], column[i:j] - begin] = 1
        total += held[:len(first)] @ held[len(first):].T
    return total


def links_within(gathered: DataFrame, percent: int) -> DataFrame:
    """``a, b`` that connect exactly the documents of each ``gathering`` that near copies connect.

    ``gathered`` has ``gathering, doc, n, hashes``. A gathering is cut into blocks, and each pair of
    blocks is compared in a task of its own.
    """
    sizes = gathered.groupBy("gathering").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / 500_000)).alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    dealt = (gathered.join(sizes, "gathering").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("gathering", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc", "n", "hashes"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        _, i, j = (x.as_py() for x in key)
        own, ids, n = (table.column(c).to_numpy() for c in ("own", "doc", "n"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        a, b = np.flatnonzero(own == i), np.flatnonzero(own == j)
        common = overlaps([sets[x] for x in a], [sets[x] for x in b]) if len(a) and len(b) else np.zeros((len(a), len(b)))
        linked = np.zeros((len(ids), len(ids)), bool)
        common = common.astype(np.int64)  # 32-bit floats would round the products of long texts
        linked[np.ix_(a, b)] = 100 * common >= percent * (n[a][:, None] + n[b][None, :] - common)
        linked |= linked.T
        out, left = [], np.ones(len(ids), bool)
        for root in range(len(ids)):  # everything reachable from a document hangs on it
            reached = np.array([root]) if left[root] else np.zeros(0, np.int64)
            while len(reached):
                left[reached] = False
                reached = np.flatnonzero(linked[reached].any(axis=0) & left)
                out += [(ids[root], ids[x]) for x in reached]
        return pa.table({"a": pa.array([x for x, _ in out], pa.int64()), "b": pa.array([x for _, x in out], pa.int64())})

    return dealt.groupBy("gathering", "i", "j").applyInArrow(compare, "a long, b long")


def undecided(stars: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc, gathering``: documents that may have near copies outside of their group (``node, component``).

    Documents that share a rare n-gram are connected by ``stars``. So whoever shares one with another
    group belongs to a group that some star pair leaves; such groups are gathered.
    """
    def group(side: str) -> DataFrame:
        return groups.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))

    pairs = stored(stars.join(group("a"), "a", "left").join(group("b"), "b", "left").select(
        "a", "b", F.coalesce("of_a", "a").alias("of_a"), F.coalesce("of_b", "b").alias("of_b")))
    gathered = connected_components(pairs.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    docs = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("doc"), F.col("of_a").alias("node")),
                                          F.struct(F.col("b").alias("doc"), F.col("of_b").alias("node")))).alias("x"))
    return docs.select("x.*").distinct().join(gathered, "node").select("doc", F.col("component").alias("gathering"))


def linked_groups(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc, n, component`` for ``doc, text``, where each ``doc`` is there once: the smallest one that links reach."""
    counts = stored(share_counts(rows, size, percent))
    open_ = counts.where((F.col("spare") >= 0) & (F.col("n") > 0)).select("doc")
    sets = stored(document_sets(rows.join(open_.hint("shuffle_hash"), "doc"), size))
    classes = stored(sets.groupBy("a", "b").agg(F.min("doc").alias("leader")))
    members = sets.select("doc", "a", "b").join(classes, ["a", "b"]).select("doc", "leader")
    chunks = stored(set_chunks(sets.join(classes.select(F.col("leader").alias("doc")), "doc")))
    leaders = chunk_sets(chunks)
    stars = stored(star_pairs(stored(rare_ngrams(chunks, percent))))
    near = stored(near_pairs(stars, leaders, percent, sets.agg(F.max("n")).first()[0] or 0))
    gathered = undecided(stars, connected_components(near))
    within = leaders.join(gathered, "doc")
    groups = connected_components(near.unionByName(links_within(within, percent)))
    joined = members.join(groups, F.col("leader") == F.col("node"), "left").select(
        "doc", F.coalesce("component", "leader").alias("component"))
    return counts.join(joined, "doc", "left").select("doc", "n", F.coalesce("component", "doc").alias("component"))


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents that links connect: ``<key>, n_shingles, component_id``.

    Two documents link when their sets of ``size``-word n-grams (A-Z lower-cased, words split at ASCII white
    space) have a Jaccard similarity of at least ``percent`` %. ``component_id`` is the smallest key
    reachable by links. A text with fewer words has them all as its one n-gram; a null text
    or one without words has none and links with nothing. Documents with equal sets are compared
    as one. Rows with a null key are left out; rows that share a key are documents of their own,
    and each has its row in the result. An empty table gives an empty one; other columns are not looked at.
    """
    rows, renumbered = numbered(docs.select(key, text), key, text)
    rows = rows.where(F.col("doc").isNotNull())
    groups = linked_groups(rows.select("doc", F.col("row")[text].alias("text")), size, percent)
    if renumbered:
        keys = rows.select("doc", F.col("row")[key].cast("long").alias("key"))
        first = keys.select(F.col("doc").alias("component"), F.col("key").alias("first"))
        groups = groups.join(keys, "doc").join(first, "component").select(
            F.col("key").alias("doc"), "n", F.col("first").alias("component"))
    return groups.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, of those with the smallest key; rows with a null key stay."""
    rows, _ = numbered(docs, key, text)
    groups = linked_groups(rows.where(F.col("doc").isNotNull()).select("doc", F.col("row")[text].alias("text")), size, percent)
    dropped = groups.where(F.col("component") != F.col("doc")).select(F.col("doc").alias("dropped"))
    return rows.join(dropped, F.col("doc") == F.col("dropped"), "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all ``documents``: five-word n-grams, similarity of 75 % or more."""
    return near_copy_groups(read_table(spark, source_dir, "documents"))
