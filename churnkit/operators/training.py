"""Fitting, scoring, cross-validated search and learning curves with MLlib boosted trees.

A fitted model is a ``PipelineModel``: a ``SQLTransformer`` holding the
scaler's training means and population deviations as literals, a
``VectorAssembler`` in model feature order, and a ``GBTClassificationModel``
with log loss.  Saving and reloading it therefore scores identically.

All trees are grown by ``boosting``; the models of a cross-validated search grow together.  Only model parameters and
aggregate scores reach the driver.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import asdict, replace
from functools import reduce
from operator import or_

import numpy as np
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import metrics
from churnkit.operators.boosting import MOST_BINS, Fit, TreeParams, Trees, fit_together, fit_whole
from churnkit.operators.features import scaler_statistics
from churnkit.session import materialize

ROWS_PER_PARTITION = 200_000


FAST_GRID = {"n_estimators": [200, 300], "max_depth": [3, 5], "learning_rate": [0.1], "subsample": [0.8],
             "min_samples_leaf": [5]}
FULL_GRID = {"n_estimators": [200, 300, 500], "max_depth": [3, 5, 7], "learning_rate": [0.05, 0.1],
             "subsample": [0.8, 1.0], "min_samples_leaf": [5, 10]}


def grid_candidates(grid: dict) -> list[TreeParams]:
    """Candidates in grid order (keys sorted, last key varying fastest)."""
    keys = sorted(grid)
    return [TreeParams(**dict(zip(keys, values))) for values in itertools.product(*(grid[k] for k in keys))]


def lay_out(rows: DataFrame, keep: tuple[str, ...] = (), label: str = S.LABEL) -> DataFrame:
    """The columns a fit reads and ``keep``, in a repeatable order and in partitions sized to the data.

    A boosted fit runs several jobs for every tree, and each job sends its tasks the lineage of
    the rows; the result is therefore cut from it.
    """
    columns = [*keep, *S.TABLE_FEATURES, label]
    parts = max(1, math.ceil(rows.count() / ROWS_PER_PARTITION))
    return materialize(rows.select(*columns).repartition(parts, *columns).sortWithinPartitions(*columns))


def _scaler_stage(train: DataFrame) -> SQLTransformer:
    stats = scaler_statistics(train, S.SCALED_FEATURES).collect()[0]
    z = ", ".join(
        f"(CAST({c} AS DOUBLE) - ({stats[f'{c}__mean']!r})) / ({stats[f'{c}__sd']!r}) AS {c}_z"
        for c in S.SCALED_FEATURES)
    return SQLTransformer(statement=f"SELECT *, {z} FROM __THIS__")


def fit_classifier(train: DataFrame, params: TreeParams = TreeParams(), seed: int = 42,
                   label: str = S.LABEL, max_bins: int = 32, checkpoint_interval: int | None = None) -> PipelineModel:
    """Scaler fitted on ``train``, then boosted trees with log loss on the 16 model features.

    The trees are grown as a search grows them, see ``boosting``, with at most ``max_bins`` (up to 256) bins a feature.
    Every ``checkpoint_interval`` trees the boosting state is saved, which bounds its lineage; -1 turns that off.
    """
    if not 2 <= max_bins <= MOST_BINS:
        raise ValueError(f"max_bins is {max_bins}, not from 2 to {MOST_BINS}")
    scaler = _scaler_stage(train)
    data = scaler.transform(train)
    unusable = [F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in S.MODEL_FEATURES]
    bad = data.agg(F.count_if(reduce(or_, unusable, ~F.coalesce(F.col(label).isin(0, 1), F.lit(False))))).first()[0]
    if bad:
        raise ValueError(f"{bad} training rows have a feature without a value or a label that is neither 0 nor 1")
    # The last digits of a scaled value can vary with the partitions, so rows are drawn by the values as they came.
    grown, edges = fit_whole(data, params, seed, S.MODEL_FEATURES, label, S.TABLE_FEATURES, max_bins, checkpoint_interval)
    assembler = VectorAssembler(inputCols=S.MODEL_FEATURES, outputCol="__features", handleInvalid="error")
    gbt = GBTClassifier(featuresCol="__features", labelCol="__label", lossType="logistic",
                        maxIter=params.n_estimators, maxDepth=params.max_depth, stepSize=params.learning_rate,
                        subsamplingRate=params.subsample, minInstancesPerNode=params.min_samples_leaf,
                        maxBins=max_bins, seed=seed, predictionCol="__prediction")
    gbt.setProbabilityCol("__probability").setRawPredictionCol("__raw")
    weights = [1.0, *[params.learning_rate] * (len(grown) - 1)]
    return PipelineModel([scaler, assembler, gbt._copyValues(_classifier([_tree(t, edges) for t in grown], weights, gbt.uid))])


def _tree(trees: Trees, edges: list[np.ndarray]):
    """A grown tree as MLlib's.  Growing counts no squares, so its nodes have counts, means and gains but no variance."""
    gateway = SparkContext._active_spark_context._gateway
    spark = gateway.jvm.org.apache.spark
    feature, split, value, count, gain = (a[0].tolist() for a in (trees.feature, trees.split, trees.value, trees.count, trees.gain))

    def node(i: int):
        sums = JavaWrapper._new_java_array([float(count[i]), count[i] * value[i], math.nan], gateway.jvm.double)
        stats = spark.mllib.tree.impurity.VarianceCalculator(sums, count[i])
        if feature[i] < 0:
            return spark.ml.tree.LeafNode(value[i], math.nan, stats)
        at = spark.ml.tree.ContinuousSplit(feature[i], float(edges[feature[i]][split[i]]))
        return spark.ml.tree.InternalNode(value[i], math.nan, gain[i] / count[i], node(2 * i + 1), node(2 * i + 2), at, stats)

    return spark.ml.regression.DecisionTreeRegressionModel(node(0), len(edges))


def _classifier(trees: list, weights: list[float], uid: str, features: int = len(S.MODEL_FEATURES)) -> GBTClassificationModel:
    """MLlib's boosted classifier of trees and their weights."""
    jvm = SparkContext._active_spark_context._gateway.jvm
    spark = jvm.org.apache.spark.ml
    return GBTClassificationModel(spark.classification.GBTClassificationModel(
        uid, JavaWrapper._new_java_array(trees, spark.regression.DecisionTreeRegressionModel),
        JavaWrapper._new_java_array(weights, jvm.double), features))


def first_trees(model: PipelineModel, count: int) -> PipelineModel:
    """The model that a fit with only ``count`` trees and the same other settings gives."""
    gbt = gbt_stage(model)
    if count >= gbt.getNumTrees:
        return model
    shorter = _classifier([t._java_obj for t in gbt.trees[:count]], [float(w) for w in gbt.treeWeights[:count]], gbt.uid)
    return PipelineModel([*model.stages[:-1], gbt._copyValues(shorter, {gbt.maxIter: count})])


def score(model: PipelineModel, df: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus class-1 ``churn_probability`` and ``churn_prediction`` (p > threshold)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("__probability"))[1]
    return scored.select(*keep, p.alias("churn_probability"),
                         (p > threshold).cast("long").alias("churn_prediction"))


def fit_summary(model: PipelineModel, train: DataFrame, params: TreeParams, label: str = S.LABEL) -> DataFrame:
    """One row: hyper-parameters, train_rows, and F1 and log loss on the training rows."""
    scored = score(model, train, [label])
    counts = metrics.confusion_counts(scored, [], label)
    f1 = counts.select(metrics.f1_expr(*(F.col(c).cast("double") for c in ("tp", "fp", "fn"))).alias("train_f1"),
                       F.col("n").alias("train_rows"))
    loss = metrics.probability_metrics(scored, [], label).select(F.col("log_loss").alias("train_log_loss"))
    p = asdict(params)
    return f1.crossJoin(loss).select(
        F.lit(p["n_estimators"]).cast("long").alias("n_estimators"), F.lit(p["max_depth"]).cast("long").alias("max_depth"),
        F.lit(float(p["learning_rate"])).alias("learning_rate"), F.lit(float(p["subsample"])).alias("subsample"),
        F.lit(p["min_samples_leaf"]).cast("long").alias("min_samples_leaf"),
        F.col("train_rows").cast("long"), "train_f1", "train_log_loss")


def f1_of(model: PipelineModel, df: DataFrame, label: str = S.LABEL) -> float:
    counts = metrics.confusion_counts(score(model, df, [label]), [], label).collect()[0]
    tp, fp, fn = counts["tp"], counts["fp"], counts["fn"]
    return 0.0 if (2 * tp + fp + fn) == 0 else 2.0 * tp / (2 * tp + fp + fn)


def grid_search(folded: DataFrame, candidates: list[TreeParams], folds: int = 5, seed: int = 42,
                parallelism: int = 1, label: str = S.LABEL) -> list[dict]:
    """One record per (candidate, fold): F1 on the other folds (train) and on the fold (test), fit time.

    ``folded`` holds the training rows with their ``fold`` and ``position``.  All models grow together, in up to
    ``parallelism`` groups at a time.  Candidates that differ only in ``n_estimators`` share one model, which is scored
    when it has each number of trees.  Trees split on the order of values alone, so the features need no scaling.
    """
    orders = F.array(*[F.when(F.col("fold") == k, F.lit(-1)).otherwise(F.col("position")).cast("long") for k in range(folds)])
    rows = lay_out(folded.withColumn("orders", orders), ("orders",), label)
    shared = list(dict.fromkeys(replace(c, n_estimators=0) for c in candidates))
    fits = [Fit(k, None, params) for params in shared for k in range(folds)]
    found = fit_together(rows, fits, folds, sorted({c.n_estimators for c in candidates}), seed, label=label, lanes=parallelism)
    scores = {(r["fit"], r["n_estimators"]): r for r in found}
    trials = []
    for ci, params in enumerate(candidates):
        for k in range(folds):
            r = scores[Fit(k, None, replace(params, n_estimators=0)), params.n_estimators]
            trials.append({"candidate_id": ci, "fold": k, **asdict(params), "train_f1": r["train_f1"],
                           "test_f1": r["val_f1"], "fit_seconds": r["seconds"]})
    return trials


def learning_curve_sizes(m: int, fractions=tuple(i / 10 for i in range(1, 11))) -> list[int]:
    return sorted({int(f * m + 1e-9) for f in fractions if int(f * m + 1e-9) > 0})


def gbt_stage(model: PipelineModel):
    return model.stages[-1]


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) in model feature order, named from the assembler's input columns."""
    names = model.stages[1].getInputCols()
    values = gbt_stage(model).featureImportances.toArray().tolist()
    return list(zip(names, values))
