"""Running totals across partitions, with an extreme value and counts of several billion."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnkit.functions.cumulative import running_totals
from churnkit.operators import drift


def test_totals_with_one_extreme_value(spark):
    rows = spark.range(2000).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"), F.lit(3).alias("c"))
    rows = rows.union(spark.createDataFrame([(0, 1e12, 5)], "g long, v double, c int"))
    out = {(r["g"], r["v"]): r for r in running_totals(rows, ["g"], "v", ["c"], next_cols=["v"]).collect()}
    assert len(out) == 2001
    for g in (0, 1):
        ordered = sorted(v for k, v in out if k == g)
        total = 0
        for i, v in enumerate(ordered):
            total += 5 if v == 1e12 else 3
            row = out[g, v]
            assert (row["cum_c"], row["rank"]) == (total, i + 1)
            assert row["next_v"] == (ordered[i + 1] if i + 1 < len(ordered) else None)


def test_totals_descending_over_the_whole_table(spark):
    rows = spark.range(100).select(F.col("id").alias("v"), F.lit(1).alias("c"))
    assert all(r["cum_c"] == 100 - r["v"] for r in running_totals(rows, [], "v", ["c"], descending=True).collect())


def test_drift_of_tables_with_billions_of_rows(spark):
    # Half of the baseline and a quarter of the current side have the larger value.
    counts = spark.createDataFrame([("partner", 0.0, 4_000_000_000, 4_500_000_000), ("partner", 1.0, 4_000_000_000, 1_500_000_000)],
                                   "feature string, value double, n_baseline long, n_current long")
    row = drift.drift_statistics(counts, []).first()
    assert abs(row["ks_statistic"] - 0.25) < 1e-12 and abs(row["w_distance"] - 0.25) < 1e-12
    assert drift.ks_test(counts, []).first()["drifted"]
