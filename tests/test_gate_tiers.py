"""Risk-tier boundaries and the release gate, on made-up registry and holdout tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnkit.plans import evaluation


def test_tier_boundaries(spark):
    df = spark.createDataFrame([(0.6,), (0.5999999,), (0.35,), (0.3499999,), (0.0,), (1.0,)], "p double")
    tiers = [r[0] for r in df.select(evaluation.risk_tier(F.col("p"))).collect()]
    assert tiers == ["High", "Medium", "Medium", "Low", "Low", "High"]


def write_tables(spark, root, f1_exact: bool):
    # Made-up versions: "b" is newest. Its validation rows give TP=9, FP=4, FN=3 (F1 = 0.72 exactly)
    # or one more false negative (F1 below 0.72).
    rows = []
    for i in range(9):
        rows.append(("b", i, "validation", 1, 0.9, 1))
    for i in range(4):
        rows.append(("b", 100 + i, "validation", 0, 0.8, 1))
    for i in range(3 if f1_exact else 4):
        rows.append(("b", 200 + i, "validation", 1, 0.2, 0))
    rows += [("a", 1, "validation", 1, 0.9, 1), ("a", 2, "validation", 0, 0.1, 0)]
    spark.createDataFrame(rows, "model_version string, subscriber_id long, split string, churn long, "
                                "churn_probability double, churn_prediction long") \
        .write.mode("overwrite").parquet(f"{root}/holdout_scores.parquet")
    reg = [("a", dt.datetime(2024, 1, 1)), ("b", dt.datetime(2024, 2, 1)), ("c", dt.datetime(2023, 1, 1))]
    spark.createDataFrame(reg, "model_version string, registered_at timestamp") \
        .write.mode("overwrite").parquet(f"{root}/model_registry.parquet")


def test_gate_passes_on_equality_and_names_current(spark, tmp_path):
    root = str(tmp_path)
    write_tables(spark, root, f1_exact=True)
    out = {r["model_version"]: r for r in evaluation.promote_version(spark, root).collect()}
    assert out["b"]["val_f1"] == pytest.approx(0.72) and out["b"]["passed"]
    assert out["b"]["is_candidate"] and out["b"]["is_current"]
    assert out["c"]["val_f1"] is None and not out["c"]["passed"] and not out["c"]["is_current"]
    assert not out["a"]["is_current"]


def test_gate_refuses_below_and_keeps_previous_current(spark, tmp_path):
    root = str(tmp_path)
    write_tables(spark, root, f1_exact=False)
    out = {r["model_version"]: r for r in evaluation.promote_version(spark, root, out_dir=root).collect()}
    assert not out["b"]["passed"] and out["b"]["is_candidate"] and not out["b"]["is_current"]
    assert out["a"]["is_current"]
    assert spark.read.parquet(f"{root}/promotions").count() == 1
    with pytest.raises(evaluation.GateRefused):
        evaluation.promote_version(spark, root, raise_on_refusal=True)
