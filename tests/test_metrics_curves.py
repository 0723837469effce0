"""Metrics and curves against brute-force computations on small made-up score tables."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from churnkit.operators import metrics

ROWS_SCHEMA = "g string, churn long, churn_prediction long, churn_probability double"


def made_up_scores(seed=3, n=300, ties=True):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y = int(rnd.random() < 0.35)
        p = round(min(1.0, max(0.0, rnd.gauss(0.3 + 0.35 * y, 0.2))), 2 if ties else 9)
        out.append(("a", y, int(p > 0.5), p))
    out += [("b", 1, 1, 1.0), ("b", 0, 0, 0.0), ("b", 1, 0, 0.4), ("b", 0, 1, 0.6), ("b", 0, 0, 0.4)]
    out += [("only0", 0, 0, 0.1), ("only0", 0, 1, 0.7)]
    return out


def brute_auc(rows):
    pos = [p for _, y, _, p in rows if y == 1]
    neg = [p for _, y, _, p in rows if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def brute_ap(rows):
    P = sum(y for _, y, _, _ in rows)
    if P == 0:
        return None
    total, prev_recall = 0.0, 0.0
    for t in sorted({p for *_, p in rows}, reverse=True):
        tp = sum(1 for _, y, _, p in rows if p >= t and y == 1)
        fp = sum(1 for _, y, _, p in rows if p >= t and y == 0)
        recall = tp / P
        total += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    return total


@pytest.fixture(scope="module")
def scores(spark):
    rows = made_up_scores()
    return rows, spark.createDataFrame(rows, ROWS_SCHEMA)


def test_class_metrics_edge_cases(spark, scores):
    _, df = scores
    counts = metrics.confusion_counts(df, ["g"])
    m = {r["g"]: r for r in metrics.classification_metrics(counts, ["g"]).collect()}
    b = m["b"]
    assert math.isclose(b["accuracy"], 3 / 5) and math.isclose(b["f1"], 2 * 1 / (2 * 1 + 1 + 1))
    only0 = m["only0"]
    assert only0["recall"] == 0.0 and only0["precision"] == 0.0 and only0["balanced_accuracy"] == 0.5
    report = {(r["g"], r["label"]): r for r in metrics.classification_report(counts, ["g"]).collect()}
    assert ("only0", "1") in report and report[("only0", "accuracy")]["precision"] is None
    cells = metrics.confusion_matrix(counts, ["g"]).filter("g = 'only0'").collect()
    assert len(cells) == 4 and sum(r["rows"] for r in cells) == 2


def test_histogram_bins_cover_all_rows(scores):
    rows, df = scores
    hist = metrics.probability_histogram(df, ["g"], bins=50).collect()
    for g in ("a", "b", "only0"):
        h = [r for r in hist if r["g"] == g]
        assert len(h) == 50 and sum(r["rows"] for r in h) == sum(1 for r in rows if r[0] == g)


def test_log_loss_is_finite_for_certain_scores(spark):
    df = spark.createDataFrame([("x", 1, 1, 0.0), ("x", 0, 0, 1.0)], ROWS_SCHEMA)
    r = metrics.probability_metrics(df, ["g"]).collect()[0]
    assert math.isfinite(r["log_loss"]) and r["log_loss"] > 30 and r["brier_score"] == 1.0
