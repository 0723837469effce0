"""Removal of passages that occur more than once in a corpus, by fixed-block anchors.

Any repeated passage of ``window`` words holds a whole aligned block of ``(window + 1) // 2``
words (18 of 35) of its own text.  So only the aligned, non-overlapping blocks of each
text are indexed, and every rolling window of that length probes them:

1. Each task hashes all rolling windows of its texts and sends each distinct hash once,
   as 4 bytes, to the bucket of its hash range, with the places of the aligned blocks.
   A block whose hash comes from more than one place is an anchor.
2. Around each anchor the passage is extended: every ``window``-word run over an anchor
   is compared in the same way, now by its full 64-bit hash.
3. Words covered by a run that occurs elsewhere are removed.

A passage shared by any share of the corpus sends one hash per task and slice of text,
not one per occurrence, so no bucket grows with the number of copies; the pairs of places
are never formed.  The number of buckets is the session's ``spark.sql.shuffle.partitions``:
raise it with the corpus (a bucket gathers 4 bytes per distinct run of its range).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import binary_rows, field, slices, text_buffers
from churnkit.llm.word_hashes import hash_windows, hash_words

WINDOW = 35
PROBES = "bucket int, seen binary, keys binary, claims binary"
ANSWERS = "bucket int, keys binary, places binary"
RUNS = "key binary, runs binary"


def _squeeze(columns: np.ndarray) -> bytes:
    """Columns of 32-bit integers, the first as steps, byte by byte, so that compression meets the empty high bytes."""
    columns = np.array(columns, np.int32, order="C")
    columns[0, 1:] = np.diff(columns[0])
    return columns.view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1).tobytes()


def _unsqueeze(data: pa.Scalar, count: int) -> np.ndarray:
    """The ``count`` columns that :func:`_squeeze` packed."""
    columns = np.frombuffer(data.as_buffer(), np.uint8).reshape(count, 4, -1).transpose(0, 2, 1)
    columns = np.ascontiguousarray(columns).view(np.int32)[:, :, 0].astype(np.int64)
    columns[0] = np.cumsum(columns[0])
    return columns


def _pack(hashes: np.ndarray, text: np.ndarray, place: np.ndarray, claimed: np.ndarray, keys: np.ndarray,
          buckets: int, code: np.dtype) -> pa.RecordBatch:
    """One row per hash range: the distinct hashes, and the claims (places that ask whether their
    hash occurs elsewhere) as hash index, text index and place.  A claim already answered by this
    slice has index -1 and travels to a bucket chosen by its place."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    distinct = ordered[first]
    times = np.diff(np.append(np.flatnonzero(first), len(ordered)))
    bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))

    asked = np.flatnonzero(claimed[order])
    group = (np.cumsum(first) - 1)[asked]
    text, place = text[order][asked], place[order][asked]
    known = times[group] > 1
    goes_to = np.where(known, (place + text) % buckets, bucket[group].astype(np.int64))
    index = np.where(known, -1, group - edges[bucket[group].astype(np.int64)])
    by_bucket = np.lexsort((index, goes_to))
    columns = np.stack([index, text, place])[:, by_bucket]
    claim_edges = np.searchsorted(goes_to[by_bucket], np.arange(buckets + 1))

    named, claims = [], []
    for low, high in zip(claim_edges[:-1], claim_edges[1:]):
        used, columns[1, low:high] = np.unique(columns[1, low:high], return_inverse=True)
        named.append(keys[used].tobytes())
        claims.append(_squeeze(columns[:, low:high]))
    return pa.record_batch([pa.array(np.arange(buckets, dtype=np.int32)), binary_rows(distinct.astype(code), edges),
                            pa.array(named, pa.binary()), pa.array(claims, pa.binary())],
                           names=["bucket", "seen", "keys", "claims"])


def _by_key(keys: np.ndarray, owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, and the distinct places of each as (key number, place), in order.

    Equal rows share a key, so their places are told once."""
    halves = keys.view(np.uint64).reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    new = np.append(True, (halves[order][1:] != halves[order][:-1]).any(axis=1))
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    pairs = np.unique(number[owner] << 32 | place)
    return keys[order][new], pairs >> 32, pairs & 0xFFFFFFFF


def _occurring_again(code: np.dtype, buckets: int):
    """For one bucket: the claimed places whose hash was sent more than once, for the bucket of their text's key."""
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys, claims, offset, named = [], [], [], 0, 0
        for batch in batches:
            for s, k, c in zip(*(batch.column(n) for n in ("seen", "keys", "claims"))):
                values = np.frombuffer(s.as_buffer(), code)
                columns = _unsqueeze(c, 3)
                columns[0] += np.where(columns[0] >= 0, offset, 0)
                columns[1] += named
                seen.append(values)
                claims.append(columns)
                keys.append(np.frombuffer(k.as_buffer(), "V16"))
                offset, named = offset + len(values), named + len(keys[-1])
        if not named:
            return
        seen, keys, claims = np.concatenate(seen), np.concatenate(keys), np.concatenate(claims, axis=1)
        ordered = np.sort(seen)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        hit = claims[0] < 0
        if len(again):
            value = seen[np.maximum(claims[0], 0)]
            hit |= again[np.minimum(np.searchsorted(again, value), len(again) - 1)] == value
        if not hit.any():
            return
        keys, owner, place = _by_key(keys, claims[1, hit], claims[2, hit])
        goes_to = (keys.view(np.uint64).reshape(-1, 2)[:, 0] % np.uint64(buckets)).astype(np.int64)[owner]
        order = np.argsort(goes_to, kind="stable")
        goes_to, owner, place = goes_to[order], owner[order], place[order]
        edges = np.flatnonzero(np.append(True, goes_to[1:] != goes_to[:-1]))
        named, places = [], []
        for low, high in zip(edges, np.append(edges[1:], len(order))):
            used, local = np.unique(owner[low:high], return_inverse=True)
            named.append(keys[used].tobytes())
            places.append(_squeeze(np.stack([local, place[low:high]])))
        yield pa.record_batch([pa.array(goes_to[edges].astype(np.int32)), pa.array(named, pa.binary()),
                               pa.array(places, pa.binary())], names=["bucket", "keys", "places"])
    return check


def _runs(reach: int):
    """For one bucket of text keys: each text's places, as runs (first, last) of places at most ``reach`` apart."""
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found, named = [], [], 0
        for batch in batches:
            for k, p in zip(batch.column("keys"), batch.column("places")):
                columns = _unsqueeze(p, 2)
                columns[0] += named
                found.append(columns)
                keys.append(np.frombuffer(k.as_buffer(), "V16"))
                named += len(keys[-1])
        if not named:
            return
        found = np.concatenate(found, axis=1)
        keys, owner, place = _by_key(np.concatenate(keys), found[0], found[1])
        breaks = np.flatnonzero((owner[1:] != owner[:-1]) | (np.diff(place) > reach)) + 1
        firsts, lasts = np.append(0, breaks), np.append(breaks, len(place)) - 1
        runs = np.stack([place[firsts], place[lasts]], axis=1).astype(np.int32)
        edges = np.searchsorted(owner[firsts], np.arange(len(keys) + 1))
        yield pa.record_batch([binary_rows(keys, np.arange(len(keys) + 1)), binary_rows(runs.reshape(-1), edges * 2)],
                              names=["key", "runs"])
    return merge


def _places(probes: DataFrame, buckets: int, code: np.dtype, reach: int) -> DataFrame:
    """One row per text key with places found to occur elsewhere."""
    answers = probes.repartitionById(buckets, F.col("bucket")).mapInArrow(_occurring_again(code, buckets), ANSWERS)
    return answers.repartitionById(buckets, F.col("bucket")).mapInArrow(_runs(reach), RUNS)


def _joined_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, first and last place of every run in a batch."""
    runs = [np.frombuffer(value or b"", np.int32).reshape(-1, 2) for value in column.to_pylist()]
    row = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    first, last = np.concatenate([np.zeros((0, 2), np.int32), *runs]).T.astype(np.int64)
    return row, first, last


def _key_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "V16")


def _probe_blocks(text: str, block: int, buckets: int):
    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words, bounds = hash_words(*text_buffers(field(part, text)))
            hashes, starts = hash_windows(words, bounds, block)
            if len(hashes):
                owner = np.searchsorted(bounds, starts, side="right") - 1
                place = starts - bounds[owner]
                yield _pack(hashes, owner, place, place % block == 0, _key_array(part.column("key")), buckets,
                            np.dtype(np.uint32))
    return probe


def _probe_windows(text: str, window: int, block: int, buckets: int):
    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            row, first, last = _joined_runs(part.column("runs"))
            if not len(row):
                continue
            words, bounds = hash_words(*text_buffers(field(part, text)))
            hashes, starts = hash_windows(words, bounds, window)
            near = np.zeros(len(words) + 1, np.int64)
            np.add.at(near, bounds[row] + np.maximum(first + block - window, 0), 1)
            np.add.at(near, bounds[row] + last + 1, -1)
            wanted = np.cumsum(near)[starts] > 0
            hashes, starts = hashes[wanted], starts[wanted]
            if len(hashes):
                owner = np.searchsorted(bounds, starts, side="right") - 1
                yield _pack(hashes, owner, starts - bounds[owner], np.ones(len(starts), bool),
                            _key_array(part.column("key")), buckets, np.dtype(np.uint64))
    return probe


def _cut(text: str, window: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            row, first, last = _joined_runs(part.column("runs"))
            edges = np.searchsorted(row, np.arange(part.num_rows + 1))
            data, bounds = text_buffers(field(part, text))
            data = data.tobytes()
            kept, counts, removed = [], [], []
            for i in range(part.num_rows):
                words = data[bounds[i]: bounds[i + 1]].split()
                total = len(words)
                if edges[i] < edges[i + 1]:
                    rest, at = [], 0
                    for low, high in zip(first[edges[i]: edges[i + 1]].tolist(), last[edges[i]: edges[i + 1]].tolist()):
                        rest += words[at:low]
                        at = high + window
                    words = rest + words[at:]
                kept.append(b" ".join(words))
                counts.append(total)
                removed.append(total - len(words))
            yield pa.record_batch([part.column("row"), pa.array(kept, pa.binary()).cast(pa.string()),
                                   pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  names=["row", "kept_text", "n_words", "n_removed"])
    return cut


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts anywhere else.

    Runs are judged on the input, inside one text; "anywhere else" includes the same text.
    Returns the input's columns with ``kept_text`` (the words that stay, joined by one space),
    ``n_words`` and ``n_removed``; input columns of these names are replaced.  A null or empty
    text has no words and an empty ``kept_text``; equal rows are told apart by neither id nor
    text, so all of their long enough texts count as repeated; an empty table gives no rows.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = (window + 1) // 2
    rest = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("\0"), text)))
    # Every pass reads the same two columns, so the joins share one shuffle of the texts.
    keyed = docs.select(key.alias("key"), F.struct(*rest).alias("row"))
    path = f"row.{text_col}"

    anchors = _places(keyed.mapInArrow(_probe_blocks(path, block, buckets), PROBES), buckets, np.dtype(np.uint32), block)
    near = keyed.join(anchors, "key", "left").mapInArrow(_probe_windows(path, window, block, buckets), PROBES)
    runs = _places(near, buckets, np.dtype(np.uint64), window)
    row_type = keyed.schema["row"].dataType.simpleString()
    return (keyed.join(runs, "key", "left")
            .mapInArrow(_cut(path, window), f"row {row_type}, kept_text string, n_words long, n_removed long")
            .select("row.*", "kept_text", "n_words", "n_removed"))
