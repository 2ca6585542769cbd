"""Helpers for functions that work on streams of Arrow record batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def small(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are in Python's memory at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def give_back() -> None:
    """Return freed memory to the system, which the C library would else keep."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
         ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on a partition, after which the memory it used goes back to the system.

    Workers outlive their tasks, and the C library keeps what they have freed.  All
    that an executor ran before would else take room from what it runs now.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        give_back()

    return run


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of consecutive slices of the bytes ``data``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that never cut a group, from rows sorted by the long columns ``keys``.

    Holds one batch and the group that is still open, however many groups a
    partition has.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        other = np.zeros(batch.num_rows, bool)
        for column in columns:
            other |= column != column[-1]
        cut = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        continues = held and all(held[-1].column(k)[-1].as_py() == c[0] for k, c in zip(keys, columns))
        if cut or (held and not continues):
            done = [*held, batch.slice(0, cut)]
            held = []
            yield pa.Table.from_batches(done)
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_numbers(*keys: np.ndarray) -> np.ndarray:
    """Consecutive numbers of the groups of sorted rows."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)
