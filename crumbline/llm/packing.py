"""Shuffling many small numbers cheaply: numpy arrays packed into one binary cell per fragment.

The order of all 64-bit hashes is cut into as many fragments as there are shuffle partitions.
A task packs all its entries for one fragment into one row, so that a shuffle moves a few
large rows instead of one row for each word or n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def fragment_of(keys: np.ndarray, fragments: int) -> np.ndarray:
    """Fragment of each hash; ranges of equal width in ascending order."""
    return (((keys >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)).astype(np.int64)


def cells(values: np.ndarray, order: np.ndarray, begins: np.ndarray) -> pa.Array:
    """``values`` in the given order, as one binary cell from each of ``begins`` to the next."""
    values = np.ascontiguousarray(values[order])
    offsets = np.append(begins, len(order)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def packed(fragment: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Entries gathered by fragment: ``fragment`` and a binary cell for each column, in stable order."""
    order, begins, _ = repeats(fragment)
    return pa.RecordBatch.from_arrays(
        [pa.array(fragment[order[begins]], pa.int32()), *(cells(v, order, begins) for v in columns.values())],
        ["fragment", *columns])


def unpacked(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """All entries of a binary column, row after row."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable order that sorts ``keys``, where each distinct key begins in it, and how often it occurs."""
    order = np.argsort(keys, kind="stable")
    sorted_ = keys[order]
    begins = np.flatnonzero(np.append(True, sorted_[1:] != sorted_[:-1])) if len(keys) else order
    return order, begins, np.diff(np.append(begins, len(keys)))
