"""Health of the scoring service from its request log: latency of each model version, and spells without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.cumulative import running_totals
from churnkit.operators.profile import interpolated_quantiles
from churnkit.session import materialize
from churnkit.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
LATENCIES = {"http": "http_latency_s", "model": "model_latency_s"}


def _answers(spark: SparkSession, root: str, *statuses: int) -> DataFrame:
    """/predict requests with one of these statuses, each once (repeats in the log are copies)."""
    log = read_table(spark, root, "api_requests")
    return log.filter((F.col("endpoint") == "/predict") & F.col("status").isin(*statuses)).select(
        "request_id", "ts", "status", "subscriber_id", "model_version", *LATENCIES.values()).dropDuplicates(["request_id"])


def request_latency_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency quantiles of successful predictions per served model version, to catch a slow release."""
    # A null version is a group of its own; the prefix tells it from an empty name.
    served = materialize(_answers(spark, root, 200).select(
        F.coalesce(F.concat(F.lit("v"), "model_version"), F.lit("")).alias("served"), *LATENCIES.values()))
    long = served.select("served", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in LATENCIES.items()])))
    counts = long.filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("served", "kind", "value").agg(
        F.count(F.lit(1)).alias("c"))
    found = interpolated_quantiles(counts, ["served", "kind"], list(QUANTILES.values()), list(QUANTILES))
    wide = found.groupBy("served").agg(*[
        F.max(F.when(F.col("kind") == kind, F.col(q))).alias(f"{kind}_{q}") for kind in LATENCIES for q in QUANTILES])
    versions = served.groupBy("served").agg(F.count(F.lit(1)).alias("predictions"))
    return versions.join(wide, "served", "left").select(
        F.when(F.col("served") != "", F.substring("served", 2, 1_000)).alias("model_version"), "predictions",
        *[f"{kind}_{q}" for kind in LATENCIES for q in QUANTILES])


def model_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every spell of refusals for want of a model: its span, its cost to callers, the versions around it.

    Refusals between the same two answered requests form one outage, so the number of answered
    requests before a refusal names its outage."""
    log = _answers(spark, root, 200, 400, 503).select(
        F.struct("ts", "request_id").alias("place"), "subscriber_id", "model_version",
        (F.col("status") != 503).cast("long").alias("answered"))
    numbered = materialize(running_totals(log, [], "place", ["answered"]))
    refused = numbered.filter(F.col("answered") == 0)
    outages = refused.groupBy("cum_answered").agg(
        F.min("place.ts").alias("started_at"), F.max("place.ts").alias("last_refused_at"),
        F.count(F.lit(1)).alias("refused"), F.count_distinct("subscriber_id").alias("subscribers"))
    answered = numbered.filter(F.col("answered") == 1)
    before = answered.select("cum_answered", F.col("model_version").alias("version_before"))
    after = answered.select((F.col("cum_answered") - 1).alias("cum_answered"), F.col("place.ts").alias("recovered_at"),
                            F.col("model_version").alias("version_after"))
    return outages.join(before, "cum_answered", "left").join(after, "cum_answered", "left").select(
        "started_at", "last_refused_at", "recovered_at", "refused", "subscribers", "version_before", "version_after")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
REQUEST_LATENCY_SQL = f"""
SELECT model_version, count(*) AS predictions, {", ".join(
    f"quantile_cont({c}, {q}) FILTER (WHERE NOT isnan({c})) AS {kind}_{name}"
    for kind, c in LATENCIES.items() for name, q in QUANTILES.items())}
FROM (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE endpoint = '/predict' AND status = 200)
GROUP BY model_version
"""

MODEL_OUTAGES_SQL = """
WITH l AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE endpoint = '/predict' AND status IN (200, 400, 503)),
o AS (SELECT *, status = 503 AS down, lag(model_version) OVER w AS version_before,
             lead(model_version) OVER w AS version_after, lead(ts) OVER w AS next_ts,
             count(*) FILTER (WHERE status <> 503) OVER w AS run
      FROM l WINDOW w AS (ORDER BY ts, request_id))
SELECT min(ts) AS started_at, max(ts) AS last_refused_at, arg_max_null(next_ts, (ts, request_id)) AS recovered_at,
       count(*) AS refused, count(DISTINCT subscriber_id) AS subscribers,
       arg_min_null(version_before, (ts, request_id)) AS version_before,
       arg_max_null(version_after, (ts, request_id)) AS version_after
FROM o WHERE down GROUP BY run
"""
