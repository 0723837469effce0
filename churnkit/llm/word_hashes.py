"""64-bit hashes of words and of runs of consecutive words, computed for whole batches of texts at once.

A word is a maximal run of characters other than space and the controls 9 to 13.
Hashes are polynomials modulo 2**64 taken from prefix sums, so a rolling window
of any length costs the same few array operations.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
PIECE = 1 << 18


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i below ``length``."""
    up = np.full(length, BASE, np.uint64)
    down = np.full(length, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _sums(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for each pair; ends lie above starts."""
    size = 1 << max(10, int(len(codes)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (one to one)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the n + 1 offsets of each text's words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE)))
        low, high = starts[at], ends[stop - 1]
        out[at:stop] = _sums(BYTE_CODES[data[low:high]], starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    return mix(out), np.searchsorted(starts, bounds)


def hash_windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, and where each run starts in ``words``."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    starts = np.flatnonzero(room >= size)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), PIECE):
        part = starts[at: at + PIECE]
        low, high = part[0], part[-1] + size
        out[at: at + PIECE] = _sums(words[low:high], part - low, part - low + size)
    return mix(out), starts
