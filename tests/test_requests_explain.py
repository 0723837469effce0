"""Request-body parsing rules and leave-one-out explanations on made-up requests."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import explain, monitoring
from churnkit.operators.scoring import fixed_probability
from churnkit.plans import explain_jobs
from churnkit.sources import requests as rq
from churnkit.streaming import scoring

# Request bodies below are made up for the test, including deliberately cut-off and malformed JSON.
GOOD = ('{"gender":0,"age":41,"partner":0,"dependents":0,"tenure_months":17,"monthly_charges":57.25,'
        '"contract_type":1,"payment_method":3,"paperless_billing":1,"internet_service":1,"online_security":0,'
        '"tech_support":0,"num_tickets":1}')


def parse(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i long, body string")
    out = rq.parse_bodies(df).select("i", *S.RAW_FEATURES, rq.request_errors().alias("errors")).orderBy("i")
    return out.collect()


def test_request_rules(spark):
    bodies = [
        GOOD,
        GOOD.replace('"age":41', '"age":"41"').replace('"partner":0', '"partner":"1"'),
        GOOD.replace('"partner":0', '"partner":1.0'),
        GOOD.replace('"partner":0', '"partner":1.5'),
        GOOD.replace('"age":41', '"age":"invalid"'),
        '{"age": 30, "tenure_months": 5}',
        GOOD[:40],
        GOOD.replace('"age":41', '"age":null'),
        GOOD.replace('"gender":0', '"gender":true'),
        GOOD.replace('"gender":0', '"gender":0,"gender":1'),
        GOOD.replace('"partner":0', '"partner":"1.0"').replace('"age":41', '"age":" 41.5 "'),
        '[1, 2]',
        GOOD.replace('"age":41', '"Age":41,"note":"free text é"'),
    ]
    r = parse(spark, bodies)
    assert r[0]["errors"] == [] and r[0]["age"] == 41.0 and r[0]["monthly_charges"] == 57.25
    assert r[1]["errors"] == [] and r[1]["age"] == 41.0 and r[1]["partner"] == 1
    assert r[2]["errors"] == [] and r[2]["partner"] == 1
    assert r[3]["errors"] == ["partner:invalid"]
    assert r[4]["errors"] == ["age:invalid"]
    assert len(r[5]["errors"]) == 11 and "gender:missing" in r[5]["errors"] and "age:missing" not in r[5]["errors"]
    assert len(r[6]["errors"]) == 13 and all(e.endswith(":missing") for e in r[6]["errors"])
    assert r[7]["errors"] == ["age:invalid"]
    assert r[8]["errors"] == ["gender:invalid"]
    assert r[9]["errors"] == [] and r[9]["gender"] == 1
    assert r[10]["errors"] == ["partner:invalid"] and r[10]["age"] == 41.5
    assert len(r[11]["errors"]) == 13
    assert r[12]["errors"] == ["age:missing"]


def test_leave_one_out_matches_rescoring(spark):
    row = {f: float(v) for f, v in zip(S.RAW_FEATURES, [1, 37, 1, 0, 9, 71.5, 1, 3, 0, 1, 1, 0, 2])}
    means = {f: 0.5 for f in S.RAW_FEATURES}
    means["age"], means["tenure_months"], means["monthly_charges"], means["num_tickets"] = 44.0, 32.0, 65.0, 2.4
    means.pop("tech_support")
    df = spark.createDataFrame([tuple(row.values())], ", ".join(f"{f} double" for f in S.RAW_FEATURES))
    raw = explain.raw_as_double()
    out = df.select(explain.contributions_array(raw, means, fixed_probability).alias("c")).collect()[0]["c"]
    assert [e["feature"] for e in out] == [f for f in S.RAW_FEATURES if f != "tech_support"]

    def prob(values):
        one = spark.createDataFrame([tuple(values[f] for f in S.RAW_FEATURES)], df.schema)
        return one.select(fixed_probability(explain.feature_columns(explain.raw_as_double())).alias("p")).collect()[0]["p"]

    p = prob(row)
    for e in out:
        changed = dict(row)
        changed[e["feature"]] = means[e["feature"]]
        assert math.isclose(e["contribution"], p - prob(changed), abs_tol=1e-12)
    top = df.select(explain.top_contributions(explain.contributions_array(raw, means, fixed_probability)).alias("t"))
    t = top.collect()[0]["t"]
    assert len(t) <= 8
    abs_sorted = [abs(e["contribution"]) for e in t]
    assert abs_sorted == sorted(abs_sorted, reverse=True)
    none = df.select(explain.top_contributions(explain.contributions_array(raw, {}, fixed_probability)).alias("t"))
    assert none.collect()[0]["t"] == []


# A made-up customer whose features are the training means themselves, so that no feature contributes.
AVERAGE = dict(zip(S.RAW_FEATURES, (0, 41.0, 0, 0, 17.0, 57.25, 1, 3, 1, 1, 0, 0, 1.0)))


def registry_of(spark, means):
    rows = [("v1", datetime(2024, 1, 1), [(f, float(v)) for f, v in means.items()], 0.25)]
    return spark.createDataFrame(rows, "model_version string, registered_at timestamp, "
                                       "feature_means array<struct<feature:string,mean:double>>, churn_rate double")


def test_requests_without_contributions_are_logged(spark):
    body = GOOD.replace('"tenure_months":17', '"tenure_months":2')
    log = spark.createDataFrame([(i, datetime(2024, 1, 2), "POST", "/predict", "v1", b) for i, b in enumerate([GOOD, body])],
                                "request_id long, ts timestamp, method string, endpoint string, model_version string, body string")
    explained = scoring.explain_requests(scoring.score_requests(scoring.accepted_requests(log)), registry_of(spark, AVERAGE))
    found = {r["request_id"]: (r["n_contributions"], r["top_feature"]) for r in explained.collect()}
    assert found == {0: (0, "N/A"), 1: (1, "tenure_months")}


@pytest.fixture
def average_and_new_customers(spark, tmp_path):
    """Made-up tables: in June one average customer and one who is new, in July three average ones."""
    people = [("2024-06", 1, AVERAGE), ("2024-06", 2, {**AVERAGE, "tenure_months": 2.0}), *[("2024-07", i, AVERAGE) for i in (1, 2, 3)]]
    rows = [(month, i, *(float(values[f]) for f in S.RAW_FEATURES)) for month, i, values in people]
    batches = spark.createDataFrame(rows, "batch_month string, subscriber_id long, " + ", ".join(f"{f} double" for f in S.RAW_FEATURES))
    batches.write.parquet(f"{tmp_path}/scoring_batches.parquet")
    registry_of(spark, AVERAGE).write.parquet(f"{tmp_path}/model_registry.parquet")
    return str(tmp_path)


def test_customers_without_contributions_are_listed(spark, average_and_new_customers):
    found = explain_jobs.top_contributions(spark, average_and_new_customers, batch_month="2024-06").collect()
    assert {r["subscriber_id"]: (r["n_contributions"], r["top_feature"]) for r in found} == {1: (0, "N/A"), 2: (1, "tenure_months")}


def test_customers_without_a_driver_are_counted(spark, average_and_new_customers):
    found = explain_jobs.top_driver_counts(spark, average_and_new_customers).collect()
    assert {tuple(r) for r in found} == {("2024-06", "N/A", 1, 0.5), ("2024-06", "tenure_months", 1, 0.5), ("2024-07", "N/A", 3, 1.0)}


def test_key_driver_labels(spark):
    rows = [("m", 1, [("monthly_charges", 95.5, 0.2), ("contract_type", 0.0, 0.1), ("tenure_months", 12.0, -0.05),
                      ("age", 22.0, 0.01), ("num_tickets", 2.5, 0.004), ("internet_service", 3.0, -0.004),
                      ("gender", 1.0, 0.0035)])]
    df = spark.createDataFrame(rows, f"batch_month string, subscriber_id long, feature_contributions {explain.CONTRIB_TYPE}")
    out = explain.key_drivers(df, ["batch_month", "subscriber_id"]).orderBy("rank").collect()
    assert len(out) == 6
    assert [r["value_label"] for r in out] == ["$96", "Monthly", "12 mo", "22 yrs", "2.5", "3"]
    assert [r["label"] for r in out][:3] == ["Monthly Charges", "Contract", "Tenure"]
    assert out[0]["bar_pct"] == 100.0 and out[2]["direction"] == "Retain"
    assert F is not None


def test_body_may_start_with_line_breaks_and_tabs(spark):
    assert [r["errors"] for r in parse(spark, ["\n" + GOOD, "\t\r\n " + GOOD])] == [[], []]


def test_monitoring_parses_only_the_features_it_shows(spark):
    log = spark.createDataFrame([(datetime(2024, 1, 2), "/predict", 200, GOOD)], "ts timestamp, endpoint string, status int, body string")
    seen = monitoring.observed_requests(log)
    assert sorted(seen.columns) == sorted(["ts", "age", "tenure_months", "monthly_charges", "num_tickets", "contract_type", "internet_service"])
    assert seen.select("age", "monthly_charges", "contract_type").first() == (41.0, 57.25, 1)
