"""Scoring accepted /predict requests from the request stream into an inference log.

Each batch is written to a folder of its own, which a replay replaces: after a
stop the job resumes with no lost or repeated requests.  The model
registry is a small table (one row per version) joined to the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit import schema as S
from churnkit.operators import explain
from churnkit.operators.features import derived_columns
from churnkit.operators.scoring import fixed_probability, predicted_class
from churnkit.sources import requests as rq
from churnkit.streaming.source import first_deliveries, remember, request_log_stream

SCORED_COLUMNS = ["request_id", "ts", "senior_citizen", "total_charges", "ticket_rate",
                  "churn_probability", "churn_prediction"]


def accepted_requests(log: DataFrame) -> DataFrame:
    """POST /predict rows whose body passes the request model, whatever status was logged."""
    calls = log.filter((F.col("method") == "POST") & (F.col("endpoint") == "/predict"))
    parsed = rq.parse_bodies(calls.select("request_id", "ts", "model_version", "body"))
    return parsed.filter(F.size(rq.request_errors()) == 0).select("request_id", "ts", "model_version", *S.RAW_FEATURES)


def score_requests(accepted: DataFrame) -> DataFrame:
    """Derived features, probability and class of accepted requests, with the fixed scorer."""
    raw = {f: F.col(f).cast("double") for f in S.RAW_FEATURES}
    derived = derived_columns(raw)
    p = fixed_probability({**raw, **derived})
    return accepted.select("*", *[v.alias(k) for k, v in derived.items()], p.alias("churn_probability")) \
        .withColumn("churn_prediction", predicted_class(F.col("churn_probability")))


def explain_requests(scored: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the serving version (the row's, when registered, else the latest) and its contributions."""
    reg = registry.select(F.col("model_version").alias("__rv"), "registered_at",
                          F.map_from_entries(F.transform("feature_means", lambda m: F.struct(m["feature"], m["mean"])))
                          .alias("__means"))
    latest = reg.orderBy(F.col("registered_at").desc(), F.col("__rv").desc()).limit(1) \
        .select(F.col("__rv").alias("__latest_v"), F.col("__means").alias("__latest_means"))
    joined = scored.join(F.broadcast(reg), scored["model_version"] == reg["__rv"], "left") \
        .crossJoin(F.broadcast(latest))
    served = F.when(F.col("__rv").isNotNull(), F.col("__rv")).otherwise(F.col("__latest_v"))
    means = F.when(F.col("__rv").isNotNull(), F.col("__means")).otherwise(F.col("__latest_means"))
    with_v = joined.withColumn("__served", served).withColumn("__m", means)
    raw = {f: F.col(f).cast("double") for f in S.RAW_FEATURES}
    mean_cols = {f: F.col("__m")[f] for f in S.RAW_FEATURES}
    contribs = explain.top_contributions(explain.contributions_array(raw, mean_cols, fixed_probability))
    out = with_v.withColumn("contributions", contribs)
    return out.select(
        "request_id", "ts", F.col("__served").alias("model_version"), *S.RAW_FEATURES,
        *S.DERIVED_FEATURES, "churn_prediction", "churn_probability", "contributions",
        F.size("contributions").cast("long").alias("n_contributions"),
        explain.top_feature(F.col("contributions")).alias("top_feature"))


def start_answering(spark: SparkSession, log_path: str, sink: str, checkpoint: str,
                    answer: Callable[[DataFrame], DataFrame], available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append what ``answer`` makes of the accepted requests to a Parquet log."""
    def append(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch, batch_id, f"{sink}_seen").persist()
        answer(accepted_requests(new)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        remember(new, batch_id, f"{sink}_seen")
        new.unpersist()

    writer = request_log_stream(spark, log_path, max_files_per_trigger).writeStream.foreachBatch(append) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def start_scoring(spark: SparkSession, log_path: str, sink: str, checkpoint: str,
                  registry: DataFrame | None = None, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append scored (and, with a registry, explained) requests to a Parquet inference log."""
    def answer(accepted: DataFrame) -> DataFrame:
        scored = score_requests(accepted)
        return explain_requests(scored, registry) if registry is not None else scored.select(*SCORED_COLUMNS)

    return start_answering(spark, log_path, sink, checkpoint, answer, available_now, max_files_per_trigger)


def answer_with_model(model: PipelineModel, means: dict[str, float], churn_rate: float) -> Callable[[DataFrame], DataFrame]:
    """Class, probability, baseline churn rate and contributions of accepted requests, by a trained model."""
    def answer(accepted: DataFrame) -> DataFrame:
        explained = explain.explain_with_model(accepted, model, means)
        return explained.select("request_id", "ts", predicted_class(F.col("churn_probability")).alias("churn_prediction"),
                                "churn_probability", F.lit(churn_rate).cast("double").alias("churn_rate_baseline"),
                                "feature_contributions")
    return answer
