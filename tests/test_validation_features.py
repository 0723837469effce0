"""Training rules, schema checks and derived features on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.numeric import round_half_even
from churnkit.operators import features, validation

COLS = ["subscriber_id", "extracted_at", *S.RAW_FEATURES, "churn"]
TYPES = ("subscriber_id bigint, extracted_at timestamp, gender bigint, age bigint, partner bigint, dependents bigint, "
         "tenure_months bigint, monthly_charges double, contract_type bigint, payment_method bigint, "
         "paperless_billing bigint, internet_service bigint, online_security bigint, tech_support bigint, "
         "num_tickets double, churn bigint")
# A made-up subscriber row that passes every rule; the tests change one value at a time.
VALID = [1, 52, 1, 0, 23, 64.35, 2, 3, 1, 2, 0, 1, 2.0, 0]
TS = dt.datetime(2024, 1, 1)


def frame(spark, rows):
    return spark.createDataFrame([(i, TS, *r) for i, r in enumerate(rows)], TYPES)


def failures_of(spark, rows):
    checked = validation.with_failures(frame(spark, rows)).orderBy("subscriber_id")
    return [list(r["failures"]) for r in checked.collect()]


def with_value(col, value):
    r = list(VALID)
    r[S.RAW_FEATURES.index(col) if col != "churn" else 13] = value
    return r


def test_valid_row_passes(spark):
    assert failures_of(spark, [VALID]) == [[]]


@pytest.mark.parametrize("col,value,rule", [
    ("age", 5, "age:domain"), ("contract_type", 5, "contract_type:domain"), ("churn", 2, "churn:domain"),
    ("age", 17, "age:domain"), ("age", 101, "age:domain"), ("tenure_months", -1, "tenure_months:domain"),
    ("tenure_months", 121, "tenure_months:domain"), ("monthly_charges", 0.0, "monthly_charges:domain"),
    ("monthly_charges", 500.0, "monthly_charges:domain"), ("monthly_charges", float("nan"), "monthly_charges:missing"),
    ("num_tickets", 2.5, "num_tickets:fraction"), ("num_tickets", 51.0, "num_tickets:domain"),
    ("num_tickets", None, "num_tickets:missing"), ("gender", None, "gender:missing"),
])
def test_rule_failures(spark, col, value, rule):
    assert failures_of(spark, [with_value(col, value)]) == [[rule]]


@pytest.mark.parametrize("col,value", [("age", 18), ("age", 100), ("tenure_months", 0), ("tenure_months", 120),
                                       ("monthly_charges", 0.01), ("monthly_charges", 499.99), ("num_tickets", 50.0)])
def test_bounds_pass(spark, col, value):
    assert failures_of(spark, [with_value(col, value)]) == [[]]


def test_failures_follow_column_order(spark):
    r = with_value("age", None)
    r[S.RAW_FEATURES.index("num_tickets")] = 2.5
    r[13] = 3
    assert failures_of(spark, [r]) == [["age:missing", "num_tickets:fraction", "churn:domain"]]


def test_extra_and_missing_columns_fail(spark):
    df = frame(spark, [VALID])
    with pytest.raises(validation.SchemaError, match="extra"):
        validation.with_failures(df.withColumn("extra", F.lit(1)))
    with pytest.raises(validation.SchemaError, match=r"\['age', 'gender'\]"):
        validation.with_failures(df.drop("gender", "age"))


def test_text_numbers_are_cast_by_name(spark):
    df = frame(spark, [VALID]).select(*[F.col(c).cast("string").alias(c) if c in ("age", "num_tickets") else F.col(c)
                                        for c in reversed(COLS)])
    df = df.withColumn("age", F.lit("30.0")).withColumn("num_tickets", F.lit("30.7"))
    row = validation.with_failures(df).collect()[0]
    assert row["age"] == 30 and list(row["failures"]) == ["num_tickets:fraction"]


def test_derived_features(spark):
    rows = [(64.0, 12.0, 49.9, 1.0), (65.0, 0.0, 10.0, 3.0), (30.0, None, 10.0, 1.0), (30.0, 7.0, 0.005, 5.0)]
    df = spark.createDataFrame(rows, "age double, tenure_months double, monthly_charges double, num_tickets double")
    out = features.engineer_features(df).collect()
    assert [r["senior_citizen"] for r in out] == [0, 1, 0, 0]
    assert out[0]["total_charges"] == 598.8 and out[0]["ticket_rate"] == 1.0
    assert out[1]["ticket_rate"] == 36.0
    assert out[2]["total_charges"] is None and out[2]["ticket_rate"] is None
    assert out[3]["total_charges"] == float(np.round(7.0 * 0.005, 2))
    assert out[3]["ticket_rate"] == float(np.round(5.0 / 7.0 * 12, 4))


def test_rounding_matches_numpy(spark):
    values = [i / 1000 + 0.0005 for i in range(2000)] + [2.675, 1.005, 0.125, 0.375]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
    assert not any(math.isnan(g) for g in got)
