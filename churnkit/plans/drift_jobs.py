"""Drift of scoring populations and live traffic against the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.numeric import is_missing
from churnkit.operators import drift
from churnkit.operators.features import engineer_features
from churnkit.plans import request_jobs
from churnkit.plans.training_table import TRAINING_ROWS_SQL, training_rows
from churnkit.session import materialize, run_folder
from churnkit.sources import requests as rq
from churnkit.sources.tables import read_table, write_table, written

FEATURES = S.TABLE_FEATURES
DEFAULT_MONTH = "2024-06"


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows whose 13 raw features are all present and not NaN."""
    dtypes = dict(df.dtypes)
    cond = None
    for f in S.RAW_FEATURES:
        ok = ~is_missing(F.col(f), dtypes[f] in ("double", "float"))
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def scoring_population(spark: SparkSession, root: str, batch_month: str | None = DEFAULT_MONTH) -> DataFrame:
    """Complete scoring rows of a month (every month when None), repeats kept, with derived features."""
    df = read_table(spark, root, "scoring_batches")
    if batch_month is not None:
        df = df.filter(F.col("batch_month") == batch_month)
    return engineer_features(complete_rows(df))


def month_counts(spark: SparkSession, root: str, batch_month: str = DEFAULT_MONTH) -> DataFrame:
    """Per-value counts of both sides, computed once: every test reads this small table."""
    return materialize(drift.value_counts(training_rows(spark, root), scoring_population(spark, root, batch_month),
                                          FEATURES))


def drift_test_choice(spark: SparkSession, root: str, batch_month: str = DEFAULT_MONTH) -> DataFrame:
    return drift.test_choice(month_counts(spark, root, batch_month), [])


def ks_drift(spark: SparkSession, root: str, batch_month: str = DEFAULT_MONTH) -> DataFrame:
    return drift.ks_test(month_counts(spark, root, batch_month), [])


def chi_square_drift(spark: SparkSession, root: str, batch_month: str = DEFAULT_MONTH) -> DataFrame:
    return drift.chi_square_test(month_counts(spark, root, batch_month), [])


def proportion_z_drift(spark: SparkSession, root: str, batch_month: str = DEFAULT_MONTH) -> DataFrame:
    return drift.proportion_z_test(month_counts(spark, root, batch_month), [])


def wasserstein_drift(spark: SparkSession, root: str, batch_month: str = DEFAULT_MONTH) -> DataFrame:
    return drift.wasserstein_test(month_counts(spark, root, batch_month), [])


def jensen_shannon_drift(spark: SparkSession, root: str, batch_month: str = DEFAULT_MONTH) -> DataFrame:
    return drift.jensen_shannon_test(month_counts(spark, root, batch_month), [])


def drift_distributions(spark: SparkSession, root: str, batch_month: str = DEFAULT_MONTH, bins: int = 10) -> DataFrame:
    return drift.distributions(month_counts(spark, root, batch_month), [], bins)


def drift_report(spark: SparkSession, root: str, batch_month: str = DEFAULT_MONTH,
                 out_dir: str | None = None) -> DataFrame:
    counts = month_counts(spark, root, batch_month)
    report = drift.drift_report(counts, [], len(FEATURES))
    out_dir = out_dir or run_folder(spark, "drift")
    write_table(drift.distributions(counts, []), f"{out_dir}/drift_distributions")
    return written(report, f"{out_dir}/drift_report")


def monthly_drift_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """drift_report for every month present, against the same baseline, in one job."""
    current = scoring_population(spark, root, None)
    months = read_table(spark, root, "scoring_batches").select("batch_month").distinct()
    counts = materialize(drift.value_counts(training_rows(spark, root), current, FEATURES, ["batch_month"], months))
    report = drift.drift_report(counts, ["batch_month"], len(FEATURES))
    return written(report, f"{out_dir or run_folder(spark, 'drift')}/monthly_drift_report")


def accepted_request_features(spark: SparkSession, root: str, ts_from=None, ts_to=None) -> DataFrame:
    """Accepted /predict requests (each once) with parsed and derived features."""
    parsed = request_jobs.parsed_predict_calls(spark, root)
    if ts_from is not None:
        parsed = parsed.filter(F.col("ts") >= F.lit(ts_from).cast("timestamp"))
    if ts_to is not None:
        parsed = parsed.filter(F.col("ts") < F.lit(ts_to).cast("timestamp"))
    accepted = parsed.filter(F.size(rq.request_errors()) == 0)
    return engineer_features(accepted.select("request_id", "ts", *S.RAW_FEATURES))


def request_drift_report(spark: SparkSession, root: str, ts_from=None, ts_to=None) -> DataFrame:
    current = accepted_request_features(spark, root, ts_from, ts_to)
    counts = materialize(drift.value_counts(training_rows(spark, root), current, FEATURES))
    return drift.drift_report(counts, [], len(FEATURES))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above, month 2024-06.

_FEATURE_LIST = ", ".join(f"{f}::DOUBLE AS {f}" for f in FEATURES)
_CURRENT_SQL = f"""
SELECT *, CAST(age >= 65 AS BIGINT) AS senior_citizen,
       round_even(CAST(tenure_months AS DOUBLE) * monthly_charges * 100, 0) / 100 AS total_charges,
       round_even(num_tickets / (CASE WHEN tenure_months < 1 THEN 1.0 ELSE CAST(tenure_months AS DOUBLE) END)
                  * 12 * 10000, 0) / 10000 AS ticket_rate
FROM scoring_batches
WHERE batch_month = '{DEFAULT_MONTH}' AND gender IS NOT NULL AND age IS NOT NULL AND partner IS NOT NULL
  AND dependents IS NOT NULL AND tenure_months IS NOT NULL AND monthly_charges IS NOT NULL
  AND NOT isnan(monthly_charges) AND contract_type IS NOT NULL AND payment_method IS NOT NULL
  AND paperless_billing IS NOT NULL AND internet_service IS NOT NULL AND online_security IS NOT NULL
  AND tech_support IS NOT NULL AND num_tickets IS NOT NULL
"""
DRIFT_COUNTS_SQL = f"""
WITH b AS (UNPIVOT (SELECT {_FEATURE_LIST} FROM ({TRAINING_ROWS_SQL})) ON COLUMNS(*) INTO NAME feature VALUE value),
c AS (UNPIVOT (SELECT {_FEATURE_LIST} FROM ({_CURRENT_SQL})) ON COLUMNS(*) INTO NAME feature VALUE value),
s AS (SELECT feature, value, 1 AS nb, 0 AS nc FROM b UNION ALL SELECT feature, value, 0, 1 FROM c)
SELECT feature, value, sum(nb) AS n_baseline, sum(nc) AS n_current FROM s GROUP BY feature, value
"""
_DRIFT_TOTALS_SQL = f"""
SELECT *, sum(n_baseline) OVER f AS n_b, sum(n_current) OVER f AS n_c, count(*) OVER f AS n_distinct,
       sum(n_baseline) OVER w AS cb, sum(n_current) OVER w AS cc, lead(value) OVER w AS next_value
FROM ({DRIFT_COUNTS_SQL}) WINDOW f AS (PARTITION BY feature), w AS (PARTITION BY feature ORDER BY value)
"""

DRIFT_TEST_CHOICE_SQL = f"""
SELECT feature, CAST(sum(n_baseline) AS BIGINT) AS n_baseline, CAST(sum(n_current) AS BIGINT) AS n_current,
       count(*) AS n_distinct,
       CASE WHEN sum(n_baseline) <= 1000 THEN CASE WHEN count(*) > 5 THEN 'ks' WHEN count(*) >= 3 THEN 'chi_square'
                                                   ELSE 'proportion_z' END
            WHEN count(*) > 5 THEN 'wasserstein' ELSE 'jensen_shannon' END AS test
FROM ({DRIFT_COUNTS_SQL}) GROUP BY feature
"""

JENSEN_SHANNON_DRIFT_SQL = f"""
WITH t AS ({_DRIFT_TOTALS_SQL}),
s AS (SELECT feature, n_baseline / n_b::DOUBLE AS sb, n_current / n_c::DOUBLE AS sc FROM t),
d AS (SELECT feature, 0.5 * sum(CASE WHEN sb > 0 THEN sb * ln(sb / ((sb + sc) / 2)) ELSE 0 END
                              + CASE WHEN sc > 0 THEN sc * ln(sc / ((sb + sc) / 2)) ELSE 0 END) AS div
      FROM s GROUP BY feature)
SELECT feature, sqrt(greatest(div, 0)) AS score, sqrt(greatest(div, 0)) >= 0.1 AS drifted FROM d
"""

WASSERSTEIN_DRIFT_SQL = f"""
WITH t AS ({_DRIFT_TOTALS_SQL}),
m AS (SELECT feature, sum(n_baseline * value) / sum(n_baseline) AS mean FROM t GROUP BY feature),
v AS (SELECT t.feature, sum(n_baseline * pow(value - mean, 2)) / any_value(n_b) AS var,
             sum(abs(cb / n_b::DOUBLE - cc / n_c::DOUBLE) * coalesce(next_value - value, 0)) AS distance
      FROM t JOIN m USING (feature) GROUP BY t.feature)
SELECT feature, distance, distance / greatest(sqrt(greatest(var, 0)), 0.001) AS score,
       distance / greatest(sqrt(greatest(var, 0)), 0.001) >= 0.1 AS drifted FROM v
"""

KS_DRIFT_SQL = f"""
WITH t AS ({_DRIFT_TOTALS_SQL}),
d AS (SELECT feature, max(abs(cb / n_b::DOUBLE - cc / n_c::DOUBLE)) AS statistic, any_value(n_b) AS nb,
             any_value(n_c) AS nc FROM t GROUP BY feature),
l AS (SELECT *, statistic * sqrt(nb * nc / (nb + nc)::DOUBLE) AS lam FROM d),
q AS (SELECT feature, statistic, CASE
        WHEN lam <= 0 THEN 1.0
        WHEN lam < 1.18 THEN 1 - sqrt(2 * pi()) / lam
             * list_sum([pow(exp(-pi() * pi() / (8 * lam * lam)), (2 * k - 1) * (2 * k - 1)) FOR k IN range(1, 50)])
        ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * lam * lam) FOR k IN range(1, 101)]) END AS p
      FROM l)
SELECT feature, statistic, least(greatest(p, 0.0), 1.0) AS p_value, least(greatest(p, 0.0), 1.0) <= 0.05 AS drifted
FROM q
"""
