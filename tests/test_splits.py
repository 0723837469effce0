"""Exact split sizes, class quotas, fold balance and independence from partitioning."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from churnkit.operators import ranking, splits


def labelled(spark, n, positive_every=3, copies=0):
    rows = [(i, i % positive_every == 0 and 1 or 0, float(i % 17)) for i in range(n)]
    rows += [(10**6, 1, 1.0)] * copies
    return spark.createDataFrame(rows, "key long, churn long, x double")


def test_stratified_sizes_and_quotas(spark):
    df = labelled(spark, 1001)
    out = splits.stratified_split(df, "churn", 0.25, 42, folds=5).collect()
    n = len(out)
    holdout = [r for r in out if r["split"] == "holdout"]
    assert n == 1001 and len(holdout) == math.ceil(0.25 * n)
    counts = Counter(r["churn"] for r in out)
    quotas = splits.stratified_train_quotas(dict(counts), 0.25)
    train = Counter(r["churn"] for r in out if r["split"] == "train")
    assert dict(train) == quotas and sum(quotas.values()) == n - math.ceil(0.25 * n)
    folds = Counter(r["fold"] for r in out if r["split"] == "train")
    assert max(folds.values()) - min(folds.values()) <= 1
    for c in (0, 1):
        per_class = Counter(r["fold"] for r in out if r["split"] == "train" and r["churn"] == c)
        assert max(per_class.values()) - min(per_class.values()) <= 1


def test_same_assignment_under_any_partitioning(spark):
    df = labelled(spark, 500, copies=40)
    a = sorted(tuple(r) for r in splits.stratified_split(df, "churn", 0.25, 7).drop("position").collect())
    shuffled = df.repartition(7, "x").orderBy(F.rand(3))
    b = sorted(tuple(r) for r in splits.stratified_split(shuffled, "churn", 0.25, 7).drop("position").collect())
    assert a == b


def test_positions_cover_each_stratum_once(spark):
    df = labelled(spark, 300, copies=25)
    out = ranking.exact_positions(df, ["churn"], 1, chunk_rows=4).collect()
    for c in (0, 1):
        pos = sorted(r["position"] for r in out if r["churn"] == c)
        assert pos == list(range(len(pos)))
    copies = sorted(r["position"] for r in out if r["key"] == 10**6)
    assert copies == list(range(copies[0], copies[0] + 25))


def test_random_split_exact(spark):
    df = labelled(spark, 401)
    out = splits.random_split(df, 0.25, 42).collect()
    assert sum(r["side"] == "current" for r in out) == math.ceil(0.25 * 401)
