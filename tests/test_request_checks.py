"""Alerts, training-serving skew and empty drift sides against plain computations; the small tables are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import drift, monitoring
from churnkit.operators.asof import asof_join
from churnkit.plans import request_checks

START = dt.datetime(2024, 3, 4)


def pane(i: int, ok: int, errors: int, churn: int) -> list[tuple]:
    at = START + dt.timedelta(seconds=15 * i)
    calls = [(at, "/predict", 200, int(k < churn)) for k in range(ok)]
    return calls + [(at, "/predict", 400, None)] * errors


def test_alerts_are_runs_of_windows_at_one_level(spark, tables_dir):
    rnd = random.Random(8)
    calls = []
    for i in [*range(0, 60), *range(90, 200), *range(400, 440)]:
        calls += pane(i, rnd.choice([0, 1, 10]), rnd.choice([0, 0, 0, 1]), rnd.choice([0, 1, 3, 10]))
    # One lone pane at exactly 30 of 100, and one at exactly 5 errors for 100 successes.
    calls += pane(1000, 100, 5, 30)
    columns = spark.read.parquet(f"{tables_dir}/api_requests.parquet").schema
    rows = [(i, *call) for i, call in enumerate(calls)]
    made = spark.createDataFrame(rows, "request_id long, ts timestamp, endpoint string, status int, churn_prediction long")
    log = made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in columns])
    log = log.withColumns({"method": F.lit("POST"), "http_latency_s": F.lit(0.01), "churn_probability": F.lit(0.5)})

    levels: dict[tuple, tuple] = {}
    for w in range(-20, 1001):
        start = START + dt.timedelta(seconds=15 * w)
        inside = [c for c in calls if start <= c[0] < start + dt.timedelta(minutes=5)]
        ok, errors = sum(c[2] == 200 for c in inside), sum(c[2] == 400 for c in inside)
        churn = sum(c[3] or 0 for c in inside)
        if ok and 100 * errors >= 5 * ok:
            levels["error_rate", w] = ("red", 100 * errors / ok)
        if ok and 100 * churn >= 30 * ok:
            levels["churn_rate", w] = ("red" if 100 * churn >= 60 * ok else "yellow", 100 * churn / ok)
    expected = []
    for (panel, w), (level, _) in levels.items():
        if levels.get((panel, w - 1), (None,))[0] != level:
            end = w
            while levels.get((panel, end), (None,))[0] == level:
                end += 1
            peak = max(levels[panel, k][1] for k in range(w, end))
            expected.append((panel, level, START + dt.timedelta(seconds=15 * w), START + dt.timedelta(seconds=15 * (end - 1) + 300),
                             end - w, peak))
    found = [tuple(r) for r in monitoring.alerts(monitoring.traffic_facts(log)).collect()]
    assert sorted(found) == sorted(expected) and len(expected) > 5


def test_asof_join_with_hot_keys(spark):
    rnd = random.Random(1)
    events = [(i, rnd.choice([1, 1, 1, 2, 3, None]), rnd.randint(0, 50)) for i in range(500)]
    states = [(rnd.choice([1, 2, 4]), rnd.randint(0, 50), rnd.randint(0, 9)) for _ in range(40)]
    states += states[:5]
    expected = {}
    for i, key, time in events:
        earlier = [(t, v) for k, t, v in states if k == key and t <= time]
        if earlier:
            expected[i] = max(earlier)[1]
    found = asof_join(spark.createDataFrame(events, "id long, k int, t int"), spark.createDataFrame(states, "k int, at int, v int"),
                      "k", "t", "at", hot_events=50)
    rows = found.select("id", "state.v").collect()
    assert len(rows) == len(expected) and dict(map(tuple, rows)) == expected


def test_training_serving_skew(spark, tables_dir):
    calls = request_checks.accepted_calls(spark, tables_dir, ["ts", "subscriber_id"]).collect()
    records: dict = {}
    for r in spark.read.parquet(f"{tables_dir}/subscriber_snapshots.parquet").collect():
        records.setdefault(r["subscriber_id"], []).append(r)
    gaps: dict = {f: [] for f in S.RAW_FEATURES}
    for call in calls:
        earlier = [r for r in records.get(call["subscriber_id"], []) if r["extracted_at"] <= call["ts"]]
        if earlier:
            record = max(earlier, key=lambda r: r["extracted_at"])
            for f in S.RAW_FEATURES:
                if record[f] is not None and not math.isnan(record[f]):
                    gaps[f].append(float(call[f]) - float(record[f]))
    found = {r["feature"]: r for r in request_checks.training_serving_skew(spark, tables_dir).collect()}
    assert set(found) == set(S.RAW_FEATURES) and sum(map(len, gaps.values())) > 0
    for f, values in gaps.items():
        row = found[f]
        assert (row["compared"], row["differing"]) == (len(values), sum(v != 0 for v in values))
        assert abs(row["mean_difference"] - sum(values) / len(values)) < 1e-9
        assert abs(row["differing_share"] - row["differing"] / len(values)) < 1e-12


def test_drift_without_rows_on_one_side(spark):
    rows = spark.createDataFrame([(float(i % 7), float(i % 2)) for i in range(50)], "a double, b double")
    for baseline, current in ((rows, rows.limit(0)), (rows.limit(0), rows)):
        counts = drift.value_counts(baseline, current, ["a", "b"])
        for test in (drift.ks_test, drift.wasserstein_test, drift.chi_square_test, drift.proportion_z_test, drift.jensen_shannon_test):
            test(counts, []).collect()
        report = drift.drift_report(counts, [], 2).collect()
        assert len(report) == 2 and {r["score"] for r in report} == {None}
        assert drift.distributions(counts, []).where("side = 'current'").count() > 0
