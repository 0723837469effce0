"""Running totals over an ordered column, per group, without a window over a whole group.

Rows are dealt over range partitions by group and order column; Spark samples the data for the
bounds, so partitions stay even whatever the values are, and their number follows the session's
shuffle settings.  Each partition's totals go in a small table whose exclusive running sums are
the partitions' offsets; a window inside each partition then finishes the running totals.  The
same table carries each partition's first row, so a row can also see the values of the row after
it in the order (``next_*``), across partition edges.

Input rows must be distinct in (groups, order column): aggregate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import materialize


def running_totals(df: DataFrame, groups: list[str], order_col: str, value_cols: list[str],
                   descending: bool = False, next_cols: list[str] | None = None) -> DataFrame:
    """Add ``cum_<v>`` (inclusive running sum of each value column), ``rank`` (1-based
    position in the order) and ``next_<c>`` for each of ``next_cols`` (null on the last row).

    Rows with a null in the order column or a group are left out."""
    next_cols = list(next_cols or [])
    sort = F.col(order_col).desc() if descending else F.col(order_col).asc()
    # The bounds come from a sample, so the dealt rows are kept: both uses below must see the same ones.
    keyed = materialize(df.dropna(subset=[*groups, order_col]).repartitionByRange(*groups, sort)
                        .withColumn("__b", F.spark_partition_id()))

    first_in_part = F.max_by if descending else F.min_by
    per_part = keyed.groupBy(*groups, "__b").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(v).alias(f"__s_{v}") for v in value_cols],
        *[first_in_part(F.col(c), F.col(order_col)).alias(f"__f_{c}") for c in next_cols],
    )
    wb = Window.partitionBy(*groups).orderBy("__b")
    offsets = per_part.select(
        *groups, "__b",
        (F.sum("__n").over(wb) - F.col("__n")).alias("__off_n"),
        *[(F.sum(f"__s_{v}").over(wb) - F.col(f"__s_{v}")).alias(f"__off_{v}") for v in value_cols],
        *[F.lead(f"__f_{c}").over(wb).alias(f"__nb_{c}") for c in next_cols],
    )
    wr = Window.partitionBy(*groups, "__b").orderBy(sort)
    wr_cum = wr.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return keyed.join(offsets, [*groups, "__b"]).select(
        *df.columns,
        *[(F.col(f"__off_{v}") + F.sum(v).over(wr_cum)).alias(f"cum_{v}") for v in value_cols],
        (F.col("__off_n") + F.count(F.lit(1)).over(wr_cum)).alias("rank"),
        *[F.coalesce(F.lead(c).over(wr), F.col(f"__nb_{c}")).alias(f"next_{c}") for c in next_cols],
    )
