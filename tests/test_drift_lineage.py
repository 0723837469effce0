"""Drift statistics, tail probabilities and the dataset fingerprint."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from churnkit.functions import stats
from churnkit.operators import drift


def test_tail_probabilities_known_values():
    assert math.isclose(stats.chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(stats.chi2_sf(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(stats.chi2_sf(2.0, 2), math.exp(-1.0), rel_tol=1e-12)
    assert math.isclose(2 * stats.normal_sf(1.959963984540054), 0.05, rel_tol=1e-9)
    assert stats.kolmogorov_sf(0.0) == 1.0
    assert math.isclose(stats.kolmogorov_sf(1.3580986393225505), 0.05, rel_tol=1e-6)
    small = stats.kolmogorov_sf(0.5)
    series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * 0.25) for k in range(1, 200))
    assert math.isclose(small, series, rel_tol=1e-9)


def sides(spark, shift=0.0, n=1200, seed=5):
    """Made-up baseline rows and a copy, optionally shifted."""
    rnd = random.Random(seed)
    rows = [(float(int(rnd.gauss(45, 14))), float(rnd.random() < 0.5), float(rnd.choice([0, 1, 2]))) for _ in range(n)]
    base = spark.createDataFrame(rows, "age double, flag double, code double")
    cur = base.withColumn("age", F.col("age") + shift)
    return base, cur


def test_a_table_does_not_drift_from_itself(spark):
    base, cur = sides(spark)
    counts = drift.value_counts(base, cur, ["age", "flag", "code"])
    s = {r["feature"]: r for r in drift.drift_statistics(counts, []).collect()}
    assert all(r["ks_statistic"] == 0 and r["w_distance"] == 0 and abs(r["js_divergence"]) < 1e-15 for r in s.values())
    report = drift.drift_report(counts, [], 3).collect()
    assert not any(r["drifted"] for r in report) and report[0]["n_drifted"] == 0


def test_a_shifted_copy_drifts(spark):
    base, cur = sides(spark, shift=15.0)
    counts = drift.value_counts(base, cur, ["age", "flag", "code"])
    report = {r["feature"]: r for r in drift.drift_report(counts, [], 3).collect()}
    assert report["age"]["test"] == "wasserstein" and report["age"]["drifted"]
    assert report["flag"]["test"] == "jensen_shannon" and not report["flag"]["drifted"]
    ks = {r["feature"]: r for r in drift.ks_test(counts, []).collect()}
    assert ks["age"]["p_value"] < 1e-10 and ks["flag"]["p_value"] == 1.0


def test_test_choice_and_unseen_category(spark):
    base, _ = sides(spark, n=1000)
    cur = base.withColumn("code", F.when(F.col("code") == 2, 3.0).otherwise(F.col("code")))
    counts = drift.value_counts(base, cur, ["age", "flag", "code"])
    choice = {r["feature"]: r["test"] for r in drift.test_choice(counts, []).collect()}
    assert choice == {"age": "ks", "flag": "proportion_z", "code": "chi_square"}
    chi = {r["feature"]: r for r in drift.chi_square_test(counts, []).collect()}
    assert chi["code"]["statistic"] is None and chi["code"]["drifted"] and chi["code"]["dof"] == 3
    big, _ = sides(spark, n=1001)
    choice = {r["feature"]: r["test"] for r in drift.test_choice(drift.value_counts(big, big, ["flag"]), []).collect()}
    assert choice == {"flag": "jensen_shannon"}


def test_approximate_quartiles_stay_within_rank_error(spark, tables_dir):
    from churnkit.plans import training_table
    approx = {r["feature"]: r for r in training_table.describe_features_approx(spark, tables_dir).collect()}
    data = training_table.training_rows(spark, tables_dir).toPandas()
    for feature, row in approx.items():
        values = data[feature].astype(float)
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = row[col]
            assert (values < v).sum() / n <= q + 0.01 and (values <= v).sum() / n >= q - 0.01, (feature, col)


def test_drift_statistics_hold_billions_of_rows(spark):
    from churnkit.operators import drift
    counts = spark.createDataFrame([("age", 1.0, 4_000_000_000, 3_000_000_000), ("age", 2.0, 4_000_000_000, 3_000_000_000)],
                                   "feature string, value double, n_baseline long, n_current long")
    assert drift.ks_test(counts, []).first()["statistic"] == 0.0
    assert drift.chi_square_test(counts, []).first()["statistic"] == 0.0
