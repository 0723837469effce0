"""Helpers for Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets of the texts in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if len(bounds) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]: bounds[-1]], bounds - bounds[0]


def field(batch: pa.RecordBatch, path: str) -> pa.Array:
    """The column, or the field of a struct column, at a dotted path."""
    name, *inner = path.split(".")
    column = batch.column(name)
    for name in inner:
        column = column.field(name)
    return column


def release_memory() -> None:
    """Give the memory that earlier tasks and slices left in this worker process back to the system.

    Caches that refer to their owner wait for the garbage collector, and the C library keeps
    what was freed; together they can hold several hundred MB a process."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], path: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``limit`` bytes; a longer text stands alone.
    Before each one, the memory that earlier work left is released."""
    for batch in batches:
        _, bounds = text_buffers(field(batch, path))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            release_memory()
            yield batch.slice(start, end - start)
            start = end


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array whose i-th value holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    offsets = np.asarray(bounds, np.int64) * values.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())
