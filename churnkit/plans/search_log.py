"""Jobs over the hyper-parameter search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import search
from churnkit.session import run_folder
from churnkit.sources.tables import read_table, written


def cv_results_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean, spread and rank of every candidate, written to ``<out_dir>/cv_results``."""
    results = search.cv_results(read_table(spark, root, "search_trials"))
    return written(results, f"{out_dir or run_folder(spark, 'search')}/cv_results")


def search_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return search.search_run_summary(search.cv_results(read_table(spark, root, "search_trials")))


def best_candidate(spark: SparkSession, root: str) -> DataFrame:
    return search.best_candidates(cv_results_summary(spark, root))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
CV_RESULTS_SQL = """
WITH c AS (
  SELECT run_id, candidate_id, first(n_estimators) AS n_estimators, first(max_depth) AS max_depth,
         first(learning_rate) AS learning_rate, first(subsample) AS subsample, first(min_samples_leaf) AS min_samples_leaf,
         CASE WHEN count(*) FILTER (WHERE test_f1 IS NULL) = 0 THEN avg(test_f1) END AS mean_test_f1,
         CASE WHEN count(*) FILTER (WHERE test_f1 IS NULL) = 0 THEN stddev_pop(test_f1) END AS std_test_f1,
         CASE WHEN count(*) FILTER (WHERE train_f1 IS NULL) = 0 THEN avg(train_f1) END AS mean_train_f1,
         CASE WHEN count(*) FILTER (WHERE train_f1 IS NULL) = 0 THEN stddev_pop(train_f1) END AS std_train_f1,
         avg(fit_seconds) AS mean_fit_seconds, avg(score_seconds) AS mean_score_seconds
  FROM search_trials GROUP BY run_id, candidate_id)
SELECT *, CAST(CASE WHEN mean_test_f1 IS NULL THEN count(mean_test_f1) OVER (PARTITION BY run_id) + 1
               ELSE rank() OVER (PARTITION BY run_id ORDER BY round(mean_test_f1, 9) DESC NULLS LAST) END AS BIGINT)
         AS rank_test_f1
FROM c
"""

BEST_CANDIDATE_SQL = f"""
SELECT run_id, candidate_id, n_estimators, max_depth, learning_rate, subsample, min_samples_leaf, mean_test_f1
FROM ({CV_RESULTS_SQL}) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY rank_test_f1, candidate_id) = 1
"""

SEARCH_RUN_SUMMARY_SQL = f"""
WITH r AS ({CV_RESULTS_SQL}), b AS ({BEST_CANDIDATE_SQL})
SELECT r.run_id, max(r.mean_test_f1) AS cv_f1_best, min(r.mean_test_f1) AS cv_f1_worst,
       any_value(r.std_test_f1) FILTER (WHERE r.candidate_id = b.candidate_id) AS cv_f1_std,
       count(*) AS cv_n_candidates, avg(r.mean_fit_seconds) AS cv_mean_fit_time
FROM r JOIN b USING (run_id) GROUP BY r.run_id
"""
