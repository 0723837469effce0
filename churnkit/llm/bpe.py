"""Byte-pair encoding and decoding with an index of pair occurrences.

Words are encoded together: all words that a task has not met yet lie in one array of
symbols, and an index maps each adjacent pair that the vocabulary can merge to all its
positions.  Merges are applied in ascending rank, each to all its positions at once; only
the pairs beside a merge change, and their new positions join the lists of their ranks.
Working on each distinct word once keeps the work in proportion to the vocabulary of the
texts, not to their length.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import slices
from churnkit.llm.tokens import TextEncoder, byte_letters, gather

class PairIndexEncoder:
    """Vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        letters = byte_letters()
        self.byte_ids = np.array([vocabulary[c] for c in letters], np.int64)
        left, right = (np.array([vocabulary[m[i]] for m in merges], np.int64) for i in (0, 1))
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.left, self.right, self.merged = left, right, merged

        byte_of = {c: b for b, c in enumerate(letters)}
        self.text = TextEncoder(spec, self.encode_words)
        special = self.text.special
        pieces = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in special}
        pieces |= {i: token.encode() for token, i in special.items()}
        ordered = [pieces.get(i, b"") for i in range(self.text.max_id + 1)]
        self.piece_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.piece_lengths = np.array([len(p) for p in ordered], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where no merge exists."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word by itself, word after word, and how many each has."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        count = len(symbols)
        # Position ``count`` stands for "none" on either side of a word.
        after, before = np.arange(1, count + 2), np.arange(-1, count)
        ends = np.cumsum(sizes)
        after[ends[sizes > 0] - 1] = count
        before[(ends - sizes)[sizes > 0]] = count
        symbols = np.append(symbols, -1)
        alive = np.ones(count + 1, bool)

        waiting: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            """Enter the pairs that start at ``places`` into the lists of their ranks."""
            ranks = self._rank(symbols[places], symbols[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if len(places) > 1:
                order = np.argsort(ranks, kind="stable")
                places, ranks = places[order], ranks[order]
            edges = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else ranks
            for rank, low, high in zip(ranks[edges].tolist(), edges.tolist(), np.append(edges[1:], len(ranks)).tolist()):
                if rank not in waiting:
                    waiting[rank] = []
                    heapq.heappush(queue, rank)
                waiting[rank].append(places[low:high])

        note(np.flatnonzero(after[:count] < count))
        while queue:
            rank = heapq.heappop(queue)
            lists = waiting.pop(rank)
            places = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = self.left[rank], self.right[rank]
            places = places[alive[places] & (symbols[places] == left) & (symbols[after[places]] == right)]
            if left == right and len(places) > 1:
                places = np.sort(places)
                free, kept = -1, []
                for place, following in zip(places.tolist(), after[places].tolist()):
                    if place != free:
                        kept.append(place)
                        free = following
                places = np.array(kept)
            if not len(places):
                continue
            gone = after[places]
            symbols[places] = self.merged[rank]
            alive[gone] = False
            after[places] = after[gone]
            before[after[gone]] = places
            previous = before[places]
            note(np.unique(np.concatenate([previous[previous < count], places])))
        alive = alive[:count]
        kept = np.append(0, np.cumsum(alive))
        return symbols[:count][alive].astype(np.uint32), kept[ends] - kept[ends - sizes]

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the n + 1 offsets of each text's ids."""
        return self.text.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids in UTF-8; bytes that form no character become U+FFFD."""
        ids = ids.astype(np.int64)
        raw = gather(self.piece_bytes, self.piece_starts[ids], self.piece_lengths[ids]).tobytes()
        return raw.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def load_pair_index(path: str) -> PairIndexEncoder:
    """The encoder of a tokenizer file, one per worker process."""
    return PairIndexEncoder(path)


def _round_trip(tokenizer: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_pair_index(tokenizer)
        for part in slices(batches, "text"):
            ids, bounds = encoder.encode(part.column("text"))
            ids = ids.astype("<u4")
            rows = [ids[low:high] for low, high in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([
                part.column("id"), pa.array(np.diff(bounds)),
                pa.array([hashlib.sha256(r).hexdigest() for r in rows], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(r)).hexdigest() for r in rows], pa.string()),
            ], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _ids(tokenizer: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_pair_index(tokenizer)
        for part in slices(batches, "text"):
            ids, bounds = encoder.encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([part.column("id"), lists], names=["id", "ids"])
    return run


def _texts(tokenizer: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_pair_index(tokenizer)
        for batch in batches:
            texts = [encoder.decode(np.array(ids or (), np.int64)).decode() for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])
    return run


def _source(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source, source.schema["id"].dataType.simpleString()


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``ids`` (array of int).

    A null or empty text has no ids; equal rows are encoded alike; other columns are left out.
    """
    source, id_type = _source(docs, id_col, text_col)
    return source.mapInArrow(_ids(tokenizer), f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """The text of every row's ``ids``: the id column and ``text``; null ids give an empty text."""
    source = encoded.select(F.col(id_col).alias("id"), "ids")
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_texts(tokenizer), f"id {id_type}, text string").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text and return digests of both results.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8).  A null or empty text has no
    ids and decodes to an empty text; equal rows give equal results; other columns are left out;
    an empty table gives no rows.
    """
    source, id_type = _source(docs, id_col, text_col)
    digests = f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return source.mapInArrow(_round_trip(tokenizer), digests).withColumnRenamed("id", id_col)
