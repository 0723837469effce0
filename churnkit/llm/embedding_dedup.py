"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects the unit vectors to eight random orthonormal directions and
decodes the result to its nearest point of the E8 lattice, the vector's home cell.  A vector is
also sent to the neighbouring cells it lies closest to.  Two vectors meet where one is at home
and the other at home or on a visit; there their cosine is computed in double precision.
A pair that meets several times counts once: at its first meeting, which both rows can tell
from the lists of cells they carry.

Each task returns counts and local components, not pairs.  A cell with more vectors than a block
is dealt over blocks, of which every two are one task.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import block_pairs, connected_components, local_roots, saved, small
from churnkit.llm.word_hashes import mix

THRESHOLD = 0.9
# Cells are so many times as wide as the usual distance of two projected vectors at the threshold.
# Such vectors meet in one table with probability 0.61, in none of 8 with 5e-4.
TABLES, VISITS, CELL_GAPS = 8, 2, 1.518
LEAST_GAP = 1e-4
BLOCK_VECTORS = 1500
SLICE_VECTORS = 2000


@lru_cache(maxsize=1)
def lattice_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    whole = [v for v in product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + half)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    away = points - near
    worst = np.abs(away).argmax(axis=1)[odd]
    near[odd, worst] += np.where(away[odd, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8: the integer points of even sum, and the same moved by 1/2 in every entry."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cell_size(width: int, threshold: float) -> float:
    """The cells' size for unit vectors of ``width`` values that are to meet at a cosine of ``threshold``.

    Eight directions of ``width`` hold that share of the squared distance, and all of it if there are no more.
    """
    gap = np.sqrt(max(0.0, 2 - 2 * threshold) * min(1.0, 8 / width))
    return CELL_GAPS * max(gap, LEAST_GAP)


def cells_of(units: np.ndarray, threshold: float) -> np.ndarray:
    """For each unit vector and table, the numbers of its home cell and of those it visits."""
    width = units.shape[1]
    size = cell_size(width, threshold)
    steps = lattice_steps()
    out = np.empty((len(units), TABLES, 1 + VISITS), np.int64)
    weights = np.random.default_rng(5).integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
    for table in range(TABLES):
        rng = np.random.default_rng([17, table])
        axes = np.linalg.qr(rng.normal(size=(max(width, 8), 8)))[0][:width]
        # Shifted, so that no threshold puts many vectors on the same borders in every table.
        points = units @ axes / size + rng.uniform(0, 2, 8)
        home = nearest_lattice_point(points)
        closest = np.argpartition(-((points - home) @ steps.T), VISITS, axis=1)[:, :VISITS]
        for i, cell in enumerate([home, *(home + steps[closest[:, v]] for v in range(VISITS))]):
            whole = np.rint(cell * 2).astype(np.int64).view(np.uint64)
            code = mix((whole * weights).sum(axis=1, dtype=np.uint64)) >> np.uint64(32)
            out[:, table, i] = table << 32 | code.astype(np.int64)
    return out


def _vectors(batch: pa.RecordBatch):
    """Slices of the usable vectors: their ids and values, grouped by length."""
    column = batch.column("vector")
    values = column.to_pylist() if column.null_count or column.flatten().null_count else None
    lengths = np.array([len(v) if v is not None and None not in v else 0 for v in values]) if values is not None \
        else np.diff(column.offsets.to_numpy())
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        for low in range(0, len(rows), SLICE_VECTORS):
            part = rows[low: low + SLICE_VECTORS]
            held = np.array(column.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False)).reshape(-1, width)
            wide = held.astype(np.float64)
            good = np.isfinite(wide).all(axis=1) & (wide != 0).any(axis=1)
            if good.any():
                yield batch.column("id").take(pa.array(part[good])), held[good]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, safely for very large and very small entries."""
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _cell_numbers(threshold: float):
    def run(batches):
        for batch in batches:
            for _, vectors in _vectors(batch):
                yield pa.record_batch([pa.array(cells_of(unit(vectors), threshold).reshape(-1))], names=["cell"])
    return run


def _visits(threshold: float):
    def run(batches):
        for batch in batches:
            for ids, vectors in _vectors(batch):
                cells = cells_of(unit(vectors), threshold)
                count = TABLES * (1 + VISITS)
                row = np.repeat(np.arange(len(ids)), count)
                packed = pa.array([v.tobytes() for v in vectors], pa.binary())
                listed = pa.array([c.astype(np.uint32).tobytes() for c in cells], pa.binary())
                yield pa.record_batch([pa.array(cells.reshape(-1)), ids.take(pa.array(row)), packed.take(pa.array(row)),
                                       listed.take(pa.array(row))], names=["cell", "id", "vector", "cells"])
    return run


def _compare(threshold: float, value_type: str):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        block, pair = table.column("block").to_numpy(), table.column("pair")[0].as_py()
        cell = table.column("cell")[0].as_py()
        number, code = cell >> 32, cell & 0xFFFFFFFF
        packed = table.column("vector").to_pylist()
        cells = np.frombuffer(b"".join(table.column("cells").to_pylist()), np.uint32).reshape(-1, TABLES, 1 + VISITS)
        home = cells[:, number, 0] == code
        widths = np.array([len(p) for p in packed])
        linked = np.zeros((len(ids), len(ids)), bool)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            units = unit(np.frombuffer(b"".join(packed[r] for r in rows), value_type).reshape(len(rows), -1))
            for low in range(0, len(rows), 500):
                one, other = np.nonzero(units[low: low + 500] @ units.T >= threshold)
                one, other = rows[one + low], rows[other]
                meet = (one < other) & (home[one] | home[other]) & (ids[one] != ids[other])
                if pair["low"] != pair["high"]:  # also if one of the two blocks is empty
                    meet &= block[one] != block[other]
                one, other = one[meet], other[meet]
                a, b = cells[one], cells[other]
                a_at_b, b_at_a = (a[:, :, :1] == b).any(axis=2), (b[:, :, :1] == a).any(axis=2)
                first = np.argmax(a_at_b | b_at_a, axis=1) == number
                # Each may visit the other's home in one table: the smaller id's home counts.
                both = a_at_b[:, number] & b_at_a[:, number] & (a[:, number, 0] != b[:, number, 0])
                first &= ~both | np.where(ids[one] < ids[other], home[one], home[other])
                linked[one[first], other[first]] = linked[other[first], one[first]] = True
        used = np.flatnonzero(linked.any(axis=1))
        roots = local_roots(linked[np.ix_(used, used)])
        return pa.table({"id": pa.array(ids[used], pa.int64()), "root": pa.array(ids[used][roots], pa.int64()),
                         "n_links": pa.array(linked[used].sum(axis=1).astype(np.int64))})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, and group them by their links.

    Returns one row per vector: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, itself included) and ``kept``, true for
    that vector alone.  Vectors that are null, empty, zero or hold null or non-finite values link
    with nothing, nor do vectors of different length; rows that share an id share their counts and
    do not link with each other; other columns are left out; an empty table gives no rows.
    No pair below the threshold is linked; of those at the threshold, about one in 1,000 is missed, and
    up to one in 300 if they have only two values.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    value_type = {"float": "f4"}.get(source.schema["vector"].dataType.elementType.simpleString(), "f8")
    if value_type == "f8":
        source = source.withColumn("vector", F.col("vector").cast("array<double>"))
    known = source.where("id is not null")

    numbers = known.mapInArrow(_cell_numbers(threshold), "cell long")
    crowded = saved(numbers.groupBy("cell").count().where(F.col("count") > BLOCK_VECTORS)
                    .select("cell", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks")), "crowded")
    visits = known.mapInArrow(_visits(threshold), "cell long, id long, vector binary, cells binary")
    placed = visits.join(small(crowded), "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    work = placed.select("cell", "id", "vector", "cells", "block", F.explode(block_pairs(F.col("blocks"), F.col("block"))).alias("pair"))
    links = saved(work.groupBy("cell", "pair").applyInArrow(_compare(threshold, value_type), "id long, root long, n_links long"), "links")

    parts = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = totals.join(parts.withColumnRenamed("node", "id"), "id")
    component = F.coalesce("component", "id")
    return (source.select("id").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
