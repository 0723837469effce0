"""Periodic runs in texts: stretches in which a phrase is repeated at once, three times or more.

Every run repeats its shortest unit, and one rotation of that unit is the longest Lyndon word at the
place where it starts, in one of two alphabetical orders.  So the next smaller and the next greater
suffix of each place name all units; how far a unit repeats to both sides follows from the longest
common extensions of two places, forwards and backwards.  These are depths of lowest common
ancestors in the suffix trees of the text and of its reversal, read in constant time from an Euler tour.

Trees are built only where a run can be: each of a run's eight-word windows occurs again within the
run, at a distance of one period.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import field, slices, text_buffers
from churnkit.llm.word_hashes import hash_windows, hash_words

LEAST_WORDS, LEAST_TIMES = 24, 3
WINDOW = 8
RUNS = "array<struct<start:long,length:long,period:long>>"


class SuffixTree:
    """The suffix tree of a list of small integers, by Ukkonen's algorithm, for common extensions of suffixes.

    ``ranks`` holds each suffix's place in alphabetical order; the empty suffix comes first.
    """

    def __init__(self, symbols: list[int]):
        self.symbols = [*symbols, -1]
        self._build()
        self._tour()

    def _build(self) -> None:
        """Add one symbol after another; leaves end where the text does."""
        text, size = self.symbols, len(self.symbols)
        children: list[dict[int, int]] = [{}]
        first, last, link = [0], [0], [0]
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            linked = 0
            while waiting:
                if not length:
                    edge = at
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(first)
                    first.append(at), last.append(size), link.append(0), children.append(None)
                    if linked:
                        link[linked] = node
                    linked = node
                else:
                    span = min(last[child], at + 1) - first[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[first[child] + length] == symbol:
                        length += 1
                        if linked:
                            link[linked] = node
                        break
                    split = len(first)
                    begin = first[child]
                    first[child] += length
                    children[node][text[edge]] = split
                    first.append(begin), last.append(begin + length), link.append(0)
                    children.append({text[begin + length]: child, symbol: split + 1})
                    first.append(at), last.append(size), link.append(0), children.append(None)
                    if linked:
                        link[linked] = split
                    linked = split
                waiting -= 1
                if not node and length:
                    length -= 1
                    edge = at - waiting + 1
                elif node:
                    node = link[node]
        self.children, self.first, self.last = children, first, last

    def _tour(self) -> None:
        """Visit the leaves in order.  Between two leaves the tour's least depth is that of their lowest common
        ancestor, so one number a leaf keeps what range minima need."""
        size, order, between = len(self.symbols), [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, shared = stack.pop()
            below = self.children[node]
            if below is None:
                order.append(size - depth)
                between.append(shared)
                continue
            inner = sorted(below.items())
            for symbol, child in reversed(inner[1:]):
                stack.append((child, depth + self.last[child] - self.first[child], depth))
            child = inner[0][1]
            stack.append((child, depth + self.last[child] - self.first[child], shared))
        del self.children, self.first, self.last
        self.ranks = np.empty(size, np.int64)
        self.ranks[order] = np.arange(size)
        self.minima = [np.array(between, np.int32)]
        while (step := 1 << len(self.minima)) <= size:
            row = self.minima[-1]
            self.minima.append(np.minimum(row[: size - step + 1], row[step // 2: size - step // 2 + 1]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at two different places share, for each pair of places."""
        low, high = np.sort([self.ranks[a], self.ranks[b]], axis=0)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(low), np.int64)
        for depth in np.unique(level):
            at = level == depth
            row = self.minima[depth]
            out[at] = np.minimum(row[low[at] + 1], row[high[at] - (1 << depth) + 1])
        return out


def _next_smaller(ranks: list[int]) -> list[int]:
    """The next place with a smaller rank, for each place; the last place where there is none."""
    after, waiting = [len(ranks) - 1] * len(ranks), []
    for at, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            after[waiting.pop()] = at
        waiting.append(at)
    return after


def find_runs(symbols: list[int], least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> np.ndarray:
    """Start, length and shortest period of every run of at least ``least`` symbols and ``times`` periods
    that can't be extended, by start and period."""
    size = len(symbols)
    if size < max(least, times):
        return np.zeros((0, 3), np.int64)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    ranks = forward.ranks
    here = np.tile(np.arange(size), 2)
    there = np.concatenate([np.array(_next_smaller(r.tolist()))[:-1] for r in (ranks, -ranks)])
    near = (there < size) & (there > here) & ((there - here) * times <= size)
    here, there = here[near], there[near]
    ends = there + forward.common(here, there)
    starts = here.copy()
    inner = here > 0
    starts[inner] -= backward.common(size - here[inner], size - there[inner])
    length, period = ends - starts, there - here
    long = length >= np.maximum(least, times * period)
    return np.unique(np.stack([starts, period, length], axis=1)[long], axis=0)[:, [0, 2, 1]]


def run_zones(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First word and end of every stretch that can hold a run, given the words' hashes text after text.

    A zone consists of windows that occur again in the text at a distance of at most a third of the zone.
    """
    hashes, starts = hash_windows(words, bounds, WINDOW)
    owner = np.searchsorted(bounds, starts, side="right")
    order = np.lexsort((starts, hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    apart = np.where(same, np.diff(starts[order]), len(words) + 1)
    nearest = np.full(len(starts), len(words) + 1)
    nearest[order[1:]] = apart
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], apart)
    found = nearest <= len(words)
    starts, nearest = starts[found], nearest[found]
    while len(starts):
        edges = np.flatnonzero(np.diff(starts) > 1) + 1
        firsts, lasts = np.append(0, edges), np.append(edges, len(starts)) - 1
        length = starts[lasts] + WINDOW - starts[firsts]
        fits = (nearest * LEAST_TIMES <= np.repeat(length, lasts - firsts + 1)) & np.repeat(length >= LEAST_WORDS, lasts - firsts + 1)
        if fits.all():
            return np.stack([starts[firsts], starts[lasts] + WINDOW], axis=1)
        starts, nearest = starts[fits], nearest[fits]
    return np.zeros((0, 2), np.int64)


def _collapse(text: str):
    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            data, bounds = text_buffers(field(part, text))
            hashes, edges = hash_words(data, bounds)
            zones = run_zones(hashes, edges)
            of_text = np.searchsorted(zones[:, 0], edges)
            data, found, collapsed = data.tobytes(), [], []
            for i in range(part.num_rows):
                words, runs = data[bounds[i]: bounds[i + 1]].split(), []
                for low, high in (zones[of_text[i]: of_text[i + 1]] - edges[i]).tolist():
                    codes: dict[bytes, int] = {}
                    symbols = [codes.setdefault(w, len(codes)) for w in words[low:high]]
                    runs += [(low + start, length, period) for start, length, period in find_runs(symbols).tolist()]
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period: start + length] = False
                    words = [words[k] for k in np.flatnonzero(kept)]
                found.append(runs)
                collapsed.append(b" ".join(words))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.record_batch([part.column("row"), pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                  names=["row", "runs", "collapsed_text"])
    return collapse


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find every text's periodic runs and keep each run's first period only.

    A run is a stretch of 24 words or more, and of three periods or more, that no neighbouring word extends;
    words are told apart exactly and numbered from 0.  Returns the input row as a struct ``row``, so that no
    column names clash, ``runs`` by start and period, and ``collapsed_text``: the words that no run holds after its
    first period, joined by one space.  A null or empty text has no runs and an empty ``collapsed_text``; equal rows
    get equal results; an empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_collapse(f"row.{text_col}"), f"row {kind}, runs {RUNS}, collapsed_text string")
