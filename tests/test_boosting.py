"""Models grown together: as good as MLlib's own fits, whatever the partitions; the learning curve's choice of candidate."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import boosting
from churnkit.operators import training as tr
from churnkit.operators.boosting import CELLS, Cells, Fit, fit_together, value_edges
from churnkit.plans import train_jobs
from churnkit.plans.training_table import split_rows

PARAMS = tr.TreeParams(12, 3, 0.2, 1.0, 5)


@pytest.fixture(scope="module")
def rows(spark, tables_dir):
    train = split_rows(spark, tables_dir).filter(F.col("split") == "train").drop("position", "split")
    return tr.lay_out(train_jobs._training_orders(train, 1), ("orders", "fold"))


def test_orders_count_each_training_part(rows):
    found = rows.select("fold", "orders").collect()
    for k in range(5):
        assert all((r["orders"][k] == -1) == (r["fold"] == k) for r in found)
        assert sorted(r["orders"][k] for r in found if r["fold"] != k) == list(range(sum(r["fold"] != k for r in found)))


def test_models_grown_together_match_single_fits(rows):
    fits = [Fit(k, size, PARAMS) for k in (0, 3) for size in (None, 200)]
    found = {(r["fit"], r["n_estimators"]): r for r in fit_together(rows, fits, 5, [1, 12])}
    assert len(found) == 8
    for fit in fits:
        part = rows.filter((F.col("orders")[fit.fold] >= 0) & (F.col("orders")[fit.fold] < (fit.size or 1 << 40)))
        model = tr.fit_classifier(part, PARAMS)
        assert abs(found[fit, 12]["train_f1"] - tr.f1_of(model, part)) < 0.05
        assert abs(found[fit, 12]["val_f1"] - tr.f1_of(model, rows.filter(F.col("fold") == fit.fold))) < 0.1


def test_partitions_and_lanes_do_not_change_the_models(rows):
    params = tr.TreeParams(4, 4, 0.3, 0.7, 3)
    fits = [Fit(0, None, params), Fit(1, 150, params), Fit(2, None, tr.TreeParams(4, 2, 0.3, 0.7, 3))]
    scores = lambda table, lanes: {r["fit"]: (r["train_f1"], r["val_f1"]) for r in fit_together(table, fits, 5, [4], lanes=lanes)}
    assert scores(rows, 1) == scores(rows.repartition(3), 3)


def test_learning_curve_is_that_of_the_best_candidate(spark, tables_dir, monkeypatch):
    shapes = {"n_estimators": [2, 5], "max_depth": [1, 3], "learning_rate": [0.3], "subsample": [0.8], "min_samples_leaf": [5]}
    monkeypatch.setitem(train_jobs.GRIDS, "fast", shapes)
    kept = []
    together = train_jobs.fit_together
    monkeypatch.setattr(train_jobs, "fit_together", lambda *args, **more: kept.extend(together(*args, **more)) or kept)
    curve = train_jobs.learning_curve(spark, tables_dir).collect()
    means: dict = {}
    for r in kept:
        if r["fit"].size is None:
            key = r["n_estimators"], r["fit"].params.max_depth
            means[key] = means.get(key, 0) + r["val_f1"] / 5
    trees, depth = max(means, key=means.get)
    for row in curve:
        scores = [r["val_f1"] for r in kept if (r["n_estimators"], r["fit"].params.max_depth, r["fit"].size) == (trees, depth, row["train_size"])]
        assert len(scores) == 5 and abs(row["val_f1_mean"] - sum(scores) / 5) < 1e-12


def test_features_counted_in_shared_cells_have_their_own_sums():
    sizes, rng = [32, 2, 32, 3, 9, 1, 32], np.random.default_rng(1)
    bins, node, weights = np.stack([rng.integers(0, n, 500) for n in sizes]), rng.integers(0, 4, 500), rng.integers(-9, 9, 500)
    cells = Cells.of(sizes)
    assert len(cells.groups) < len(sizes) and all(np.prod(cells.shape(g)) <= CELLS for g in range(len(cells.groups)))
    sums = []
    for g, numbers in enumerate(cells.numbers(bins)):
        size = int(np.prod(cells.shape(g)))
        sums.append(np.bincount(node * size + numbers, weights, 4 * size).reshape(4, size))
    found = cells.by_feature(sums)
    for f, n in enumerate(sizes):
        assert (found[:, f, :n].ravel() == np.bincount(node * n + bins[f], weights, 4 * n)).all()


def test_a_fit_is_as_good_as_that_of_mllib_and_does_not_depend_on_partitions(rows):
    params = tr.TreeParams(12, 3, 0.2, 0.8, 5)
    one, two = (tr.fit_classifier(table, params) for table in (rows, rows.repartition(5)))
    scores = lambda model: sorted(r[0] for r in tr.score(model, rows, ["orders"]).select("churn_probability").collect())
    assert scores(one) == scores(two)
    assert list(tr.gbt_stage(one).treeWeights) == [1.0] + [0.2] * 11
    data = VectorAssembler(inputCols=S.TABLE_FEATURES, outputCol="features").transform(rows)
    plain = GBTClassifier(labelCol=S.LABEL, maxIter=12, maxDepth=3, stepSize=0.2, subsamplingRate=0.8, minInstancesPerNode=5, seed=1)
    scored = plain.fit(data).transform(data).select(S.LABEL, vector_to_array("probability")[1].alias("p"))
    loss = lambda table: table.agg(F.avg(-F.ln(F.when(F.col(S.LABEL) == 1, F.col("p")).otherwise(1 - F.col("p"))))).first()[0]
    assert abs(loss(tr.score(one, rows, [S.LABEL]).withColumnRenamed("churn_probability", "p")) - loss(scored)) < 0.02


def test_rare_values_have_bins_of_their_own(spark):
    # Made up: of a hundred values one is 0, one is 0.5 and the rest are 2; the other feature has many values.
    table = spark.range(1000).select(F.when(F.col("id") % 100 < 2, F.col("id") % 100 / 2).otherwise(2.0).alias("rare"), F.col("id").alias("many"))
    rare, many = value_edges(table, ["rare", "many"])
    assert rare.tolist() == [0.0, 0.5] and len(many) == 31


def test_a_fit_refuses_rows_without_a_value(rows):
    with pytest.raises(ValueError, match="1 training rows"):
        tr.fit_classifier(rows.limit(50).union(rows.limit(1).withColumn("age", F.lit(None).cast("int"))), PARAMS)


def test_short_jobs_carry_little_code(spark):
    steps = boosting._steps([boosting.Fit(0, None, boosting.TreeParams())], boosting.Cells.of([2, 3]), 1)
    sent, call = boosting._shipped(spark.sparkContext, steps)
    assert len(cloudpickle.dumps(call)) < 3_000 < len(cloudpickle.dumps(steps))
    sent.destroy()
