"""Word and n-gram hashes of many texts at once, computed with numpy on UTF-8 bytes.

A polynomial prefix sum over the bytes of a chunk of texts gives the hash of any byte
range in constant time; the same over word hashes gives the hash of any run of words.
Sums are modulo 2**64 with odd bases, and a finaliser spreads the result over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD95)

_bytes = np.arange(256)
#: Bytes of words that are split at ASCII white space only.
NOT_SPACE = ~np.isin(_bytes, [9, 10, 11, 12, 13, 32])
#: Bytes of words made of letters; every byte of a non-ASCII character counts as one.
LETTERS = ((_bytes >= 65) & (_bytes <= 90)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
#: A-Z to a-z, other bytes unchanged.
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal ranges have equal hashes.

    Values must not be 0. ``lane`` selects one of two independent hash functions.
    """
    base = BASES[lane]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[starts])


@dataclass
class KeyTable:
    """Open-addressing table from non-zero 64-bit keys to their row numbers."""

    keys: np.ndarray
    rows: np.ndarray
    bits: int

    @staticmethod
    def build(keys: np.ndarray) -> KeyTable:
        """Table in which ``keys[i]``, each different, has row i."""
        bits = max(4, int(len(keys) * 3).bit_length())
        table = KeyTable(np.zeros((1 << bits) + 1024, np.uint64), np.zeros((1 << bits) + 1024, np.int32), bits)
        left, step = np.arange(len(keys)), 0
        while len(left):  # each key takes the first free place from its slot on
            slots = table.slot(keys[left]) + step
            free = np.flatnonzero(table.keys[slots] == 0)
            taken, one = np.unique(slots[free], return_index=True)
            put = free[one]
            table.keys[taken], table.rows[taken] = keys[left[put]], left[put]
            left, step = np.delete(left, put), step + 1
        return table

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(BASES[0])) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 where it is unknown."""
        slots = self.slot(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.rows[slots], -1)
        left = np.flatnonzero((held != keys) & (held != 0))
        while len(left):
            slots[left] += 1
            held = self.keys[slots[left]]
            hit = held == keys[left]
            found[left[hit]] = self.rows[slots[left[hit]]]
            left = left[~hit & (held != 0)]
        return found


@dataclass
class Words:
    """Words of a chunk of texts: hashes, and where each text's words begin (one more entry at the end)."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """Positions of words at which ``size`` words of one text begin."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))
        return np.flatnonzero(left >= size)


def words(texts: list[bytes], letters: np.ndarray = NOT_SPACE, fold: np.ndarray | None = None) -> Words:
    """Maximal runs of the bytes marked in ``letters``, hashed after mapping bytes through ``fold``."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    inside = letters[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    codes = (data if fold is None else fold[data]).astype(np.uint64) + np.uint64(1)
    return Words(range_hashes(codes, starts, ends), np.searchsorted(starts, begins))


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 1 << 18) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into slices of about ``limit`` bytes of text, with the texts as UTF-8.

    Null texts come as empty. A longer text makes a slice of its own, so memory follows
    the longest text and not the batch. Numpy needs up to two hundred times the bytes of a slice,
    and Python workers keep much of what they once needed: larger slices are no faster.
    """
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]
