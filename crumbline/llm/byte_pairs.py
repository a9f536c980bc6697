"""Byte-level byte-pair encoding with a merge table of any size, and lossless decoding.

A split pattern cuts a text into pieces. Within a piece, the neighbouring tokens that form the
token of lowest rank merge first, the leftmost ones on ties, until no neighbours form a token.
A segment tree over the piece's bytes holds the lowest pair rank of every span, so each merge
costs a logarithmic number of steps, however long the piece: base64 blobs and text without
blanks take seconds, not hours.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.llm.hashing import KeyTable, text_chunks
from crumbline.llm.tables import read_table

#: How the published byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No token can be formed at a place of the tree.
NONE = (1 << 63) - 1


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of several bytes, with a tree of its own."""
    n = len(piece)
    # Leaf i: rank * n + i for the pair that begins at byte i, so the minimum is the leftmost lowest rank.
    size = 1 << (n - 2).bit_length()
    tree = array("q", [NONE]) * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * n + i
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    # Tokens are known by their first byte: where each one ends, and where the one before begins.
    ends = array("q", range(1, n + 1))
    before = array("q", range(-1, n - 1))

    def put(at: int, value: int) -> None:
        node = size + at
        while node and tree[node] != value:
            tree[node] = value
            value = min(value, tree[node ^ 1])
            node >>= 1

    def pair(at: int) -> int:
        end = ends[at]
        rank = ranks.get(piece[at:ends[end]]) if end < n else None
        return NONE if rank is None else rank * n + at

    while tree[1] != NONE:
        at = tree[1] % n
        gone = ends[at]
        end = ends[at] = ends[gone]
        if end < n:
            before[end] = at
        if gone < n - 1:
            put(gone, NONE)
        put(at, pair(at))
        if before[at] >= 0:
            put(before[at], pair(before[at]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


@dataclass
class BytePairs:
    """A merge table: the rank of every token (its id as well), and which two tokens form which."""

    ranks: dict[bytes, int]
    pairs: KeyTable
    formed: np.ndarray
    pattern: str

    @staticmethod
    def build(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> BytePairs:
        """A table from tokens and their ranks; every single byte must be a token."""
        formed = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    formed[(left + 1 << 32) + right + 1] = rank
        return BytePairs(ranks, KeyTable.build(np.array(list(formed), np.uint64)),
                         np.array([*formed.values(), NONE >> 32], np.int64), pattern)

    @staticmethod
    def load(path: str, pattern: str = SPLIT_PATTERN) -> BytePairs:
        """Read a rank file: one base64 token and its rank a line."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return BytePairs.build({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def merge_short(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pieces of 2 to ``size`` bytes (a power of two), end to end, and how many each has.

        Every piece has a row in each array below, and all merge their best pair at the same time.
        """
        n, bits = len(pieces), size.bit_length() - 1
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        token = np.full((n, size + 1), -1, np.int32)
        token[np.arange(size + 1) < lengths[:, None]] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, size + 2, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, size, dtype=np.int32), (n, 1))
        tree = np.full((n, 2 * size), NONE)

        def pair(row: np.ndarray, at: np.ndarray) -> np.ndarray:
            left, right = token[row, at].astype(np.int64), token[row, after[row, at]]
            found = self.pairs.find(((left + 1 << 32) + right + 1).astype(np.uint64))
            return (self.formed[found] << bits) + at

        row, at = np.nonzero(np.arange(size) < lengths[:, None] - 1)
        tree[row, size + at] = pair(row, at)
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        row = np.arange(n)
        while True:
            best = tree[row, 1]
            row, best = row[best >> bits < NONE >> 32], best[best >> bits < NONE >> 32]
            if not len(row):
                break
            at = best & (size - 1)
            gone = after[row, at]
            end = after[row, gone]
            token[row, at], token[row, gone] = best >> bits, -1
            after[row, at], before[row, end] = end, at
            previous = np.where(before[row, at] < 0, at, before[row, at])
            # The merged token and the one before it have new neighbours; the token that is gone has none.
            rows, node = np.tile(row, 3), np.concatenate([gone, at, previous]) + size
            tree[row, node[:len(row)]] = NONE
            tree[rows[len(row):], node[len(row):]] = pair(rows[len(row):], node[len(row):] - size)
            for _ in range(bits):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        alive = token >= 0
        return token[alive], alive.sum(axis=1)

    def encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Ids of each piece."""
        whole = [self.ranks.get(piece) for piece in pieces]
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            groups.setdefault(0 if whole[i] is not None else 1 << (len(piece) - 1).bit_length(), []).append(i)
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, members in groups.items():
            if size == 0:
                found, lengths = np.array([whole[i] for i in members]), np.ones(len(members), np.int64)
            elif size <= 256:
                found, lengths = self.merge_short([pieces[i] for i in members], size)
            else:
                lists = [merge_long(pieces[i], self.ranks) for i in members]
                found, lengths = np.concatenate(lists), np.array([len(x) for x in lists])
            ids.append(found)
            counts.append(lengths)
        offsets = np.cumsum(np.concatenate([[0], *counts]))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
        place = np.empty(len(pieces), np.int64)
        place[[i for members in groups.values() for i in members]] = np.arange(len(pieces))
        return lists.take(pa.array(place))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text. A piece that occurs many times is merged once."""
        cut = [regex.findall(self.pattern, text) for text in texts]
        pieces = pa.array([piece for found in cut for piece in found], pa.string()).dictionary_encode()
        ids = self.encode_pieces(pieces.dictionary.cast(pa.binary()).to_pylist()).take(pieces.indices)
        borders = np.cumsum([0, *map(len, cut)])
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(borders)), ids.values)

    def tokens(self) -> pa.BinaryArray:
        """The bytes of every id from 0 on; null where an id has no token."""
        names: list[bytes | None] = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            names[rank] = token
        return pa.array(names, pa.binary())


def encode_bytes(docs: DataFrame, vocabulary: BytePairs, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with the tokens of every text in column ``into`` (an array of ids).

    A null text has null tokens, an empty text none. Rows stand for themselves: repeated rows and
    rows without a key are encoded like any other, an empty table stays empty. All columns are
    kept; one that is already called ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        ids = [shared.value.encode([t.decode() for t in chunk]) for _, chunk in text_chunks([batch])]
        return blank_nulls(pa.concat_arrays([*ids, pa.array([], pa.list_(pa.int32()))]), texts)

    return docs.withColumn(into, encoded(F.col(text).cast("string")))


def decode_bytes(encoded: DataFrame, vocabulary: BytePairs, tokens: str = "tokens", into: str = "bytes") -> DataFrame:
    """``encoded`` with the bytes that its tokens stand for in column ``into``.

    Null tokens give null bytes, no tokens empty ones. Tokens may end inside a character, so
    the result is binary; ``decode(bytes, 'UTF-8')`` turns whole texts back into strings.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens())

    def joined(lists: pa.Array) -> pa.Array:
        # All tokens side by side are all texts side by side; only the borders differ.
        data = pa.concat_arrays([shared.value.take(lists.flatten()), pa.array([b""])])
        ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
        borders = np.frombuffer(data.buffers()[1], np.int32)[ends]
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(borders), data.buffers()[2]])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                lists = rows.column(tokens)
                yield pa.RecordBatch.from_arrays([*map(rows.column, kept.names), blank_nulls(joined(lists), lists)],
                                                 [*kept.names, into])

    # As a function of a column, Spark would encode every text a second time to decode it.
    kept = T.StructType([f for f in encoded.schema if f.name != into])
    return encoded.mapInArrow(decoded, T.StructType([*kept, T.StructField(into, T.BinaryType())]))


def blank_nulls(values: pa.Array, source: pa.Array) -> pa.Array:
    """``values`` with nulls where ``source`` has them."""
    return pc.if_else(source.is_valid(), values, pa.scalar(None, values.type)) if source.null_count else values


def rank_file(folder: str | None = None) -> str:
    """The merge table in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_byte_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` encoded and decoded again, null texts as empty ones.

    Returns the number of tokens, digests of the ids (decimal, joined by blanks) and of the decoded
    bytes, and whether these are the bytes of the text.
    """
    vocabulary = BytePairs.load(rank_file())
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select("doc_id", text.alias("text"), F.sha2(text, 256).alias("digest"))
    tokens = encode_bytes(docs, vocabulary).drop("text")
    return decode_bytes(tokens, vocabulary).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"), (F.sha2("bytes", 256) == F.col("digest")).alias("unchanged"))
