"""Monitoring panels of the scoring API, kept up to date by one streaming job.

Each panel job brings the monitoring stream over the request log up to date
(processing what arrived since its last run, then stopping; one checkpoint
per log below the session's checkpoint root) and evaluates the panel on the
accumulated facts.  ``monitoring_dashboard`` does the same and writes every panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import monitoring as mon
from churnkit.plans import request_jobs
from churnkit.session import state_root
from churnkit.sources.tables import table_path, write_table
from churnkit.streaming import monitoring as smon
from churnkit.streaming.source import source_key


def monitoring_folder(spark: SparkSession, log_path: str) -> str:
    """The one checkpoint-and-facts folder of the monitoring stream over ``log_path``."""
    return f"{state_root(spark)}/monitoring/{source_key(spark, log_path)}"


def run_facts(spark: SparkSession, root: str, tables=smon.FACT_TABLES, folder: str | None = None) -> dict[str, DataFrame]:
    """Bring the monitoring stream up to the end of the log; return its fact tables.

    The stream keeps one checkpoint per request log, so each call resumes where
    the last one stopped and processes only requests that arrived since.
    """
    log_path = table_path(root, "api_requests")
    folder = folder or monitoring_folder(spark, log_path)
    query = smon.start_monitoring(spark, log_path, f"{folder}/facts", f"{folder}/checkpoint", smon.FACT_TABLES)
    query.awaitTermination()
    schema = spark.read.parquet(log_path).schema
    return {t: smon.read_facts(spark, f"{folder}/facts", t, schema) for t in tables}


def panel(spark: SparkSession, root: str, name: str) -> DataFrame:
    table, fn = mon.PANELS[name]
    return fn(run_facts(spark, root)[table])


def request_counts(spark, root): return panel(spark, root, "request_counts")
def http_latency_histogram(spark, root): return panel(spark, root, "http_latency_histogram")
def prediction_counts(spark, root): return panel(spark, root, "prediction_counts")
def model_latency_histogram(spark, root): return panel(spark, root, "model_latency_histogram")
def probability_summary(spark, root): return panel(spark, root, "probability_summary")
def cumulative_churn_rate(spark, root): return panel(spark, root, "cumulative_churn_rate")
def request_rate(spark, root): return panel(spark, root, "request_rate")
def status_rate(spark, root): return panel(spark, root, "status_rate")
def error_rate(spark, root): return panel(spark, root, "error_rate")
def windowed_churn_rate(spark, root): return panel(spark, root, "windowed_churn_rate")
def windowed_mean_probability(spark, root): return panel(spark, root, "windowed_mean_probability")
def model_latency_quantiles(spark, root): return panel(spark, root, "model_latency_quantiles")
def endpoint_latency_p95(spark, root): return panel(spark, root, "endpoint_latency_p95")
def request_feature_histograms(spark, root): return panel(spark, root, "request_feature_histograms")
def request_category_counts(spark, root): return panel(spark, root, "request_category_counts")
def windowed_feature_histograms(spark, root): return panel(spark, root, "windowed_feature_histograms")


def monitoring_alerts(spark: SparkSession, root: str) -> DataFrame:
    """When the error rate and the churn rate entered a warning level, how long they stayed and how bad it got."""
    return mon.alerts(run_facts(spark, root)["traffic"])


def monitoring_dashboard(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream once for all panels; one row per panel with its row count.

    With ``out_dir`` every panel is written to ``<out_dir>/<panel>``.
    """
    facts = run_facts(spark, root)
    summaries = []
    for name, (table, fn) in mon.PANELS.items():
        df = fn(facts[table])
        if out_dir:
            write_table(df, f"{out_dir}/{name}")
        summaries.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("panel"), "rows"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# Reference SQL (DuckDB, tables as views under their names) for panels of the jobs above.
_LOG_SQL = "(SELECT DISTINCT * FROM api_requests)"

REQUEST_COUNTS_SQL = f"""
SELECT method, endpoint, status, count(*) AS requests FROM {_LOG_SQL} GROUP BY ALL
"""

PREDICTION_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE endpoint = '/predict' AND status = 200) AS predict_total,
       count(*) FILTER (WHERE endpoint = '/predict' AND status = 200 AND churn_prediction = 1) AS predict_churn_total,
       count(*) FILTER (WHERE endpoint = '/predict' AND status = 200 AND churn_prediction = 0) AS predict_no_churn_total,
       count(*) FILTER (WHERE endpoint = '/predict' AND status = 400) AS predict_errors_total
FROM {_LOG_SQL}
"""

PROBABILITY_SUMMARY_SQL = f"""
SELECT count(churn_probability) AS probability_count, coalesce(sum(churn_probability), 0) AS probability_sum
FROM {_LOG_SQL} WHERE endpoint = '/predict' AND status = 200
"""

CUMULATIVE_CHURN_RATE_SQL = f"""
SELECT count(*) AS predictions, count(*) FILTER (WHERE churn_prediction = 1) / nullif(count(*), 0)::DOUBLE AS churn_rate
FROM {_LOG_SQL} WHERE endpoint = '/predict' AND status = 200
"""

HTTP_LATENCY_HISTOGRAM_SQL = f"""
WITH b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 'Infinity'::DOUBLE]) AS le)
SELECT method, endpoint, b.le, count(*) FILTER (WHERE http_latency_s <= b.le) AS bucket_count,
       count(*) AS total_count, sum(http_latency_s) AS total_seconds
FROM {_LOG_SQL}, b GROUP BY method, endpoint, b.le
"""

MODEL_LATENCY_HISTOGRAM_SQL = f"""
WITH b AS (SELECT unnest([0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 'Infinity'::DOUBLE]) AS le),
s AS (SELECT model_latency_s AS x FROM {_LOG_SQL}
      WHERE endpoint = '/predict' AND status = 200 AND model_latency_s IS NOT NULL)
SELECT b.le, count(x) FILTER (WHERE x <= b.le) AS bucket_count, (SELECT count(*) FROM s) AS total_count,
       coalesce((SELECT sum(x) FROM s), 0) AS total_seconds
FROM b LEFT JOIN s ON true GROUP BY b.le
"""

REQUEST_RATE_SQL = f"""
WITH r AS (SELECT *, epoch_us(ts) AS us FROM {_LOG_SQL}),
w AS (SELECT r.*, (us - us % 15000000) - k * 15000000 AS ws FROM r, range(4) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) / 60.0 AS requests_per_s,
       count(*) FILTER (WHERE endpoint = '/predict' AND status = 200) / 60.0 AS predict_per_s
FROM w GROUP BY ws
"""

STATUS_RATE_SQL = f"""
WITH r AS (SELECT *, epoch_us(ts) AS us FROM {_LOG_SQL}),
w AS (SELECT r.*, (us - us % 15000000) - k * 15000000 AS ws FROM r, range(4) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, status, count(*) / 60.0 AS rate
FROM w GROUP BY ws, status
"""

ERROR_RATE_SQL = f"""
WITH r AS (SELECT *, epoch_us(ts) AS us FROM {_LOG_SQL} WHERE endpoint = '/predict' AND status IN (200, 400)),
w AS (SELECT r.*, (us - us % 15000000) - k * 15000000 AS ws FROM r, range(20) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       count(*) FILTER (WHERE status = 400) AS errors, count(*) FILTER (WHERE status = 200) AS successes,
       100.0 * count(*) FILTER (WHERE status = 400) / nullif(count(*) FILTER (WHERE status = 200), 0) AS error_rate_pct
FROM w GROUP BY ws
"""

WINDOWED_CHURN_RATE_SQL = f"""
WITH r AS (SELECT *, epoch_us(ts) AS us FROM {_LOG_SQL} WHERE endpoint = '/predict' AND status = 200),
w AS (SELECT r.*, (us - us % 15000000) - k * 15000000 AS ws FROM r, range(20) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, count(*) AS predictions,
       100.0 * count(*) FILTER (WHERE churn_prediction = 1) / count(*) AS churn_rate_pct
FROM w GROUP BY ws
"""

WINDOWED_MEAN_PROBABILITY_SQL = f"""
WITH r AS (SELECT *, epoch_us(ts) AS us FROM {_LOG_SQL}
           WHERE endpoint = '/predict' AND status = 200 AND churn_probability IS NOT NULL),
w AS (SELECT r.*, (us - us % 15000000) - k * 15000000 AS ws FROM r, range(20) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, count(*) AS predictions,
       avg(churn_probability) AS mean_probability
FROM w GROUP BY ws
"""

_OBSERVED_SQL = f"""
SELECT p.* FROM ({request_jobs.PARSE_PREDICT_REQUESTS_SQL}) p
JOIN (SELECT DISTINCT request_id FROM api_requests WHERE endpoint = '/predict' AND status IN (200, 400)) o
  USING (request_id)
"""

REQUEST_FEATURE_HISTOGRAMS_SQL = f"""
WITH v AS (UNPIVOT (SELECT age, tenure_months, monthly_charges, num_tickets FROM ({_OBSERVED_SQL}))
           ON COLUMNS(*) INTO NAME feature VALUE value),
b AS (SELECT 'age' AS feature, unnest([20, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 'Infinity'::DOUBLE]) AS le
      UNION ALL SELECT 'tenure_months', unnest([6, 12, 18, 24, 30, 36, 42, 48, 54, 60, 'Infinity'::DOUBLE])
      UNION ALL SELECT 'monthly_charges', unnest([20, 30, 40, 50, 60, 70, 80, 90, 100, 'Infinity'::DOUBLE])
      UNION ALL SELECT 'num_tickets', unnest([0, 1, 2, 3, 4, 5, 6, 7, 8, 'Infinity'::DOUBLE]))
SELECT b.feature, b.le::DOUBLE AS le, count(*) FILTER (WHERE v.value <= b.le) AS bucket_count,
       count(*) AS total_count, sum(v.value) AS total_sum
FROM b JOIN v USING (feature) GROUP BY b.feature, b.le
"""

REQUEST_CATEGORY_COUNTS_SQL = f"""
WITH v AS (UNPIVOT (SELECT contract_type, internet_service FROM ({_OBSERVED_SQL}))
           ON COLUMNS(*) INTO NAME feature VALUE code)
SELECT feature, CAST(code AS VARCHAR) AS value, count(*) AS requests FROM v GROUP BY ALL
"""


def _bucket_quantile_sql(cum: str, bounds: list[float], q: float) -> str:
    """Interpolated quantile from a list of cumulative bucket counts (DuckDB list expressions)."""
    b = "[" + ", ".join("'Infinity'::DOUBLE" if x == float("inf") else repr(x) for x in bounds) + "]"
    finite = max(x for x in bounds if x != float("inf"))
    rank = f"({q} * {cum}[len({cum})])"
    idx = f"list_position([c >= {rank} FOR c IN {cum}], true)"
    lower = f"(CASE WHEN {idx} > 1 THEN {b}[{idx} - 1] ELSE 0.0 END)"
    below = f"(CASE WHEN {idx} > 1 THEN {cum}[{idx} - 1] ELSE 0 END)"
    return (f"(CASE WHEN {b}[{idx}] = 'Infinity'::DOUBLE THEN {finite} "
            f"ELSE {lower} + ({b}[{idx}] - {lower}) * ({rank} - {below}) / ({cum}[{idx}] - {below}) END)")


def _cumulative_sql(bounds: list[float]) -> str:
    """A list of cumulative bucket counts of ``x`` (DuckDB)."""
    def bound(b):
        return "'Infinity'::DOUBLE" if b == float("inf") else repr(b)
    return "[" + ", ".join(f"count(*) FILTER (WHERE x <= {bound(b)})" for b in bounds) + "]"


_MODEL_CUM = _cumulative_sql(mon.MODEL_BOUNDS)
_HTTP_CUM = _cumulative_sql(mon.HTTP_BOUNDS)

MODEL_LATENCY_QUANTILES_SQL = f"""
WITH r AS (SELECT epoch_us(ts) AS us, model_latency_s AS x FROM {_LOG_SQL}
           WHERE endpoint = '/predict' AND status = 200 AND model_latency_s IS NOT NULL),
w AS (SELECT (us - us % 15000000) - k * 15000000 AS ws, x FROM r, range(20) t(k)),
c AS (SELECT ws, {_MODEL_CUM} AS cum FROM w GROUP BY ws)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       {_bucket_quantile_sql("cum", mon.MODEL_BOUNDS, 0.5)} AS p50,
       {_bucket_quantile_sql("cum", mon.MODEL_BOUNDS, 0.95)} AS p95,
       {_bucket_quantile_sql("cum", mon.MODEL_BOUNDS, 0.99)} AS p99
FROM c
"""

ENDPOINT_LATENCY_P95_SQL = f"""
WITH r AS (SELECT epoch_us(ts) AS us, endpoint, http_latency_s AS x FROM {_LOG_SQL}),
w AS (SELECT (us - us % 15000000) - k * 15000000 AS ws, endpoint, x FROM r, range(20) t(k)),
c AS (SELECT ws, endpoint, {_HTTP_CUM} AS cum FROM w GROUP BY ws, endpoint)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, endpoint,
       {_bucket_quantile_sql("cum", mon.HTTP_BOUNDS, 0.95)} AS p95
FROM c
"""

WINDOWED_FEATURE_HISTOGRAMS_SQL = f"""
WITH o AS (SELECT ts, age, tenure_months, monthly_charges FROM ({_OBSERVED_SQL})),
v AS (SELECT epoch_us(ts) AS us, feature, value FROM
        (UNPIVOT o ON age, tenure_months, monthly_charges INTO NAME feature VALUE value)),
w AS (SELECT (us - us % 15000000) - k * 15000000 AS ws, feature, value FROM v, range(120) t(k)),
b AS (SELECT 'age' AS feature, unnest([20, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 'Infinity'::DOUBLE]) AS le
      UNION ALL SELECT 'tenure_months', unnest([6, 12, 18, 24, 30, 36, 42, 48, 54, 60, 'Infinity'::DOUBLE])
      UNION ALL SELECT 'monthly_charges', unnest([20, 30, 40, 50, 60, 70, 80, 90, 100, 'Infinity'::DOUBLE]))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 1800000000) AS window_end, w.feature,
       b.le::DOUBLE AS le, count(*) FILTER (WHERE w.value <= b.le) AS bucket_count
FROM w JOIN b USING (feature) GROUP BY ws, w.feature, b.le
"""
