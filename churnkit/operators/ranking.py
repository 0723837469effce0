"""Exact, seeded positions of rows within strata, computed without a global window.

``exact_positions`` gives every row a 0-based ``position`` within its stratum,
in a pseudo-random order fixed by a seed and the row's content alone, so the
result does not depend on partitioning or input order.  Identical rows (copies)
take consecutive positions.

Plan, with no step that puts a whole stratum or a group of copies in one task:

1. Aggregate identical rows to (content, copies); partial aggregation on the
   map side absorbs hot groups of copies.
2. Spread the distinct rows over hash buckets; total the copies per
   (stratum, bucket).  That table has strata x buckets rows, so its running
   offsets are cheap and it is broadcast.
3. A window partitioned by (stratum, bucket) gives each distinct row its start.
4. Expand copies back to rows.  Groups of copies larger than ``chunk_rows``
   are first cut into chunks and the chunks are spread over the cluster, so a
   group holding a third of the table is expanded by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.numeric import seeded_hash

# Target distinct rows per (stratum, bucket) window partition.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1 << 16
CHUNK_ROWS = 1_000_000


def bucket_count(total_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return int(max(1, min(MAX_BUCKETS, math.ceil(total_rows / rows_per_bucket))))


# Largest bucket-offset table (strata x buckets rows) that is broadcast.
MAX_BROADCAST_OFFSETS = 1 << 20


def exact_positions(df: DataFrame, strata: list[str], seed: int, total_rows: int | None = None,
                    position_col: str = "position", chunk_rows: int = CHUNK_ROWS,
                    n_strata: int | None = None) -> DataFrame:
    """``df`` with ``position``: 0-based rank within its stratum in seeded hash order.

    ``total_rows`` sizes the bucket count; it is counted when not given.  The
    bucket-offset table is broadcast only when ``n_strata`` bounds it below
    :data:`MAX_BROADCAST_OFFSETS` rows; otherwise it is joined by key.
    """
    content = list(df.columns)
    if total_rows is None:
        total_rows = df.count()
    buckets = bucket_count(total_rows)
    h1 = seeded_hash(seed, *content)
    h2 = seeded_hash(seed * 7919 + 1, *content)
    distinct = (df.groupBy(*content).agg(F.count(F.lit(1)).alias("__copies"))
                .withColumn("__h1", h1).withColumn("__h2", h2)
                .withColumn("__bucket", F.pmod(F.col("__h1"), F.lit(buckets))))
    bucket_totals = distinct.groupBy(*strata, "__bucket").agg(F.sum("__copies").alias("__in_bucket"))
    w_offsets = Window.partitionBy(*strata).orderBy("__bucket")
    offsets = bucket_totals.select(
        *strata, "__bucket",
        (F.sum("__in_bucket").over(w_offsets) - F.col("__in_bucket")).alias("__bucket_start"))
    w_rows = Window.partitionBy(*strata, "__bucket").orderBy("__h1", "__h2") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    small_offsets = n_strata is not None and n_strata * buckets <= MAX_BROADCAST_OFFSETS
    started = (distinct.join(F.broadcast(offsets) if small_offsets else offsets, [*strata, "__bucket"])
               .withColumn("__start", F.col("__bucket_start")
                           + F.sum("__copies").over(w_rows) - F.col("__copies")))
    small = started.filter(F.col("__copies") <= chunk_rows) \
        .withColumn("__k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1)))
    big = (started.filter(F.col("__copies") > chunk_rows)
           .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.floor((F.col("__copies") - 1) / chunk_rows))))
           .repartition("__h1", "__chunk")
           .withColumn("__k", F.explode(F.sequence(
               F.col("__chunk") * chunk_rows,
               F.least((F.col("__chunk") + 1) * chunk_rows, F.col("__copies")) - 1)))
           .drop("__chunk"))
    out = small.unionByName(big)
    return out.select(*content, (F.col("__start") + F.col("__k")).alias(position_col))


def stratum_counts(df: DataFrame, strata: list[str]) -> dict[tuple, int]:
    """Row count per stratum, collected: one row per stratum value."""
    rows = df.groupBy(*strata).count().collect()
    return {tuple(r[c] for c in strata): int(r["count"]) for r in rows}
