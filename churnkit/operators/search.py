"""Summaries of logged hyper-parameter search trials (one row per run, candidate and fold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARAMS = ["n_estimators", "max_depth", "learning_rate", "subsample", "min_samples_leaf"]


def _mean_if_complete(c: str) -> F.Column:
    return F.when(F.count_if(F.col(c).isNull()) == 0, F.avg(c))


def _std_if_complete(c: str) -> F.Column:
    return F.when(F.count_if(F.col(c).isNull()) == 0, F.stddev_pop(c))


def cv_results(trials: DataFrame) -> DataFrame:
    """Per (run, candidate): fold means and population deviations, mean times and rank in the run."""
    per = trials.groupBy("run_id", "candidate_id").agg(
        *[F.first(p).alias(p) for p in PARAMS],
        _mean_if_complete("test_f1").alias("mean_test_f1"), _std_if_complete("test_f1").alias("std_test_f1"),
        _mean_if_complete("train_f1").alias("mean_train_f1"), _std_if_complete("train_f1").alias("std_train_f1"),
        F.avg("fit_seconds").alias("mean_fit_seconds"), F.avg("score_seconds").alias("mean_score_seconds"))
    # Rank within a run: 1 + candidates with a strictly higher (9-place) mean; nulls rank last together.
    rounded = F.round(F.col("mean_test_f1"), 9)
    run = Window.partitionBy("run_id")
    by_mean = Window.partitionBy("run_id").orderBy(F.col("__m").desc_nulls_last())
    ranked = per.withColumn("__m", rounded).withColumn(
        "rank_test_f1",
        F.when(F.col("__m").isNull(), F.count("__m").over(run) + 1).otherwise(F.rank().over(by_mean)).cast("long"))
    return ranked.drop("__m")


def best_candidates(results: DataFrame) -> DataFrame:
    """Per run, the rank-1 candidate with the smallest id."""
    first = Window.partitionBy("run_id").orderBy("rank_test_f1", "candidate_id")
    return results.withColumn("__r", F.row_number().over(first)).filter("__r = 1") \
        .select("run_id", "candidate_id", *PARAMS, "mean_test_f1")


def search_run_summary(results: DataFrame) -> DataFrame:
    """Per run: best and worst mean F1, the winner's deviation, candidate count, mean fit time."""
    best = best_candidates(results).select("run_id", "candidate_id")
    winner_std = results.join(best, ["run_id", "candidate_id"]).select("run_id", F.col("std_test_f1").alias("cv_f1_std"))
    agg = results.groupBy("run_id").agg(
        F.max("mean_test_f1").alias("cv_f1_best"), F.min("mean_test_f1").alias("cv_f1_worst"),
        F.count(F.lit(1)).alias("cv_n_candidates"), F.avg("mean_fit_seconds").alias("cv_mean_fit_time"))
    return agg.join(winner_std, "run_id", "left").select(
        "run_id", "cv_f1_best", "cv_f1_worst", "cv_f1_std", "cv_n_candidates", "cv_mean_fit_time")
