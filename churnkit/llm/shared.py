"""Steps that several jobs of this subpackage share: saved tables, row numbers, joins that check a size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.session import run_folder

BROADCAST_ROWS = 500_000


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read it from there.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table of narrow rows for a broadcast join if it has at most ``rows`` rows;
    a larger one is returned as it is and joined by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def number_rows(df: DataFrame, group: str, order: list[str], name: str = "number") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a repeatable order.

    Each group is dealt over hash buckets; the buckets' counts (groups x buckets rows) give
    each bucket's first number, so that no task holds a whole group.
    """
    rows = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(partitions(df.sparkSession))))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy(group, "__bucket").count()
              .select(group, "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first")))
    inside = Window.partitionBy(group, "__bucket").orderBy(*order)
    return (rows.join(firsts, [group, "__bucket"])
            .withColumn(name, F.col("__first") + F.row_number().over(inside) - 1).drop("__bucket", "__first"))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of a graph given by its links (``a``, ``b``): one row per node that has a link to
    another, with ``node`` and ``component``, the smallest node of its component.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest
    neighbour, then its smaller neighbours.  Each step shuffles the links once or twice; the
    number of steps grows with the logarithm of the longest path.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    links = links.where(F.col("a") != F.col("b")).select("a", "b")
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = smallest(both).select("a", F.least("a", "low").alias("low"))
        large = (both.where(F.col("b") > F.col("a")).join(lows, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lows = smallest(large)
        small_star = large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where(F.col("a") != F.col("b"))
        links = saved(small_star.union(lows).distinct(), "components")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def block_pairs(blocks: Column, block: Column) -> Column:
    """The pairs of blocks that a row of ``block`` takes part in, when each of a group's ``blocks``
    blocks meets every other and itself once."""
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(other, block).alias("low"), F.greatest(other, block).alias("high")))


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the smallest index of its component."""
    roots = np.arange(len(linked))
    while True:
        near = np.where(linked, roots[None, :], len(linked)).min(axis=1, initial=len(linked))
        lower = np.minimum(roots, near)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower
