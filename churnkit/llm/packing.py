"""Packing of tokenized documents into sequences of a fixed length, by best two-fit.

Documents longer than a sequence are cut; what is packed are the pieces.  How pieces fit
depends on their lengths alone, and there are only as many lengths as a sequence has
tokens.  So the fill runs once over the counts of all pieces by length, not over the
pieces: it finds a way to fill a sequence (greedily, then with the smallest document
exchanged for two that use its room better), repeats it for as many sequences as the
counts allow, and goes on with the rest.  The pieces of each length are then numbered
across the cluster, and their numbers lead them to their places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import slices
from churnkit.llm.shared import number_rows, saved
from churnkit.llm.tokens import load_encoder


def _best_pair(left: np.ndarray, above: int, room: int) -> tuple[int, int] | None:
    """Two available lengths whose sum is the largest that is over ``above`` and at most ``room``."""
    sizes = np.flatnonzero(left)
    sizes = sizes[sizes < room]
    if not len(sizes):
        return None
    at = np.searchsorted(sizes, room - sizes, side="right") - 1
    other = sizes[np.maximum(at, 0)]
    alone = (other == sizes) & (left[sizes] < 2)
    other = np.where(alone, np.where(at > 0, sizes[np.maximum(at - 1, 0)], 0), np.where(at >= 0, other, 0))
    total = np.where(other > 0, sizes + other, 0)
    best = int(np.argmax(total))
    return (int(sizes[best]), int(other[best])) if total[best] > above else None


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Ways to fill a sequence (length -> how many pieces) and how many sequences use each.

    Every piece is placed.  ``counts`` holds the number of pieces of each length from 1 to ``capacity``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    ways = []
    while left.any():
        rest, held, gap = left.copy(), Counter(), capacity
        while len(fits := np.flatnonzero(rest[: gap + 1])):
            length = int(fits[-1])
            copies = min(int(rest[length]), gap // length)
            held[length] += copies
            rest[length] -= copies
            gap -= copies * length
        while gap:
            smallest = min(held)
            pair = _best_pair(rest, smallest, gap + smallest)
            if pair is None:
                break
            held[smallest] -= 1
            held += Counter()
            held.update(pair)
            rest[smallest] += 1
            for length in pair:
                rest[length] -= 1
            gap += smallest - sum(pair)
        times = min(int(left[length]) // copies for length, copies in held.items())
        for length, copies in held.items():
            left[length] -= copies * times
        ways.append((dict(held), times))
    return ways


def _places(ways: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, low, high, first sequence, offset, copies): the pieces of a length numbered
    low to high - 1 go, ``copies`` at a time, into consecutive sequences at ``offset``."""
    rows, used, sequence = [], Counter(), 0
    for held, times in ways:
        offset = 0
        for length, copies in held.items():
            rows.append((length, used[length], used[length] + copies * times, sequence, offset, copies))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    return rows


def _pieces(tokenizer: str, length: int, end_id: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        end = np.array([end_id], "<u4")
        for part in slices(batches, "text"):
            ids, bounds = encoder.encode(part.column("text"))
            sizes = np.diff(bounds) + 1
            count = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            stop = sizes[doc] - (count[doc] - 1 - piece) * length
            start = np.maximum(stop - length, 0)
            sums = []
            ids = ids.astype("<u4")
            for d, low, high in zip(doc.tolist(), (start + bounds[doc]).tolist(), (stop + bounds[doc]).tolist()):
                last = high > bounds[d + 1]
                crc = zlib.crc32(ids[low: high - last])
                sums.append(zlib.crc32(end, crc) if last else crc)
            yield pa.record_batch([part.column("id").take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                                   pa.array(start), pa.array(stop - start), pa.array(sums, pa.int64())],
                                  names=["id", "piece", "start", "length", "ids_crc32"])
        encoder.shrink()
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Place every document, tokenized and closed by ``end_id``, in sequences of at most ``length`` tokens.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` (checksum of its ids as little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` (its place there; a sequence has no gaps).  Only documents over
    ``length`` are cut, and only their first piece may be shorter.  A null or empty text is its end
    id alone; equal rows are packed each for itself; other columns are left out; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    pieces = saved(source.mapInArrow(_pieces(tokenizer, length, end_id), f"id {id_type}, piece int, start long, "
                                     "length long, ids_crc32 long"), "pieces")
    # At most ``length`` rows reach the driver, whatever the number of documents.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(_places(best_two_fit(counts, length)),
                                   "length long, low long, high long, first long, place long, copies long")
    numbered = number_rows(pieces, "length", ["id", "piece", "ids_crc32"])
    inside = F.col("number") - F.col("low")
    fits = (F.col("p.length") == F.col("n.length")) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    return (numbered.alias("n").join(F.broadcast(places).alias("p"), fits)
            .select(F.col("id").alias(id_col), "piece", "start", "n.length", "ids_crc32",
                    (F.col("first") + F.floor(inside / F.col("copies"))).alias("sequence_id"),
                    (F.col("place") + inside % F.col("copies") * F.col("n.length")).alias("offset")))
