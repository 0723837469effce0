"""Checks of served requests against the training export and against a newly trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators.asof import asof_join
from churnkit.operators.features import engineer_features
from churnkit.operators.training import score
from churnkit.plans import model_store
from churnkit.plans.request_jobs import predict_calls
from churnkit.plans.serving_jobs import saved_version
from churnkit.session import run_folder
from churnkit.sources import requests as rq
from churnkit.sources.tables import read_table, write_table, written


def accepted_calls(spark: SparkSession, root: str, keep: list[str]) -> DataFrame:
    """``keep`` columns and features of the /predict requests that the request model accepts, each request once."""
    calls = predict_calls(read_table(spark, root, "api_requests")).select("request_id", *keep, "body")
    parsed = rq.parse_bodies(rq.spread_for_parsing(calls)).filter(F.size(rq.request_errors()) == 0)
    return parsed.select("request_id", *keep, *S.RAW_FEATURES).dropDuplicates(["request_id"])


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """How often, and by how much, the features sent for a subscriber differ from the subscriber's latest record
    in the training export at the time; one row per feature."""
    calls = accepted_calls(spark, root, ["ts", "subscriber_id"]).where(F.col("subscriber_id").isNotNull())
    records = read_table(spark, root, "subscriber_snapshots").select("subscriber_id", "extracted_at", *S.RAW_FEATURES)
    both = asof_join(calls, records, "subscriber_id", "ts", "extracted_at")
    measures = []
    for f in S.RAW_FEATURES:
        recorded = F.nanvl(F.col("state")[f].cast("double"), F.lit(None).cast("double"))
        gap = F.col(f).cast("double") - recorded
        measures += [F.count(gap).alias(f"n_{f}"), F.count_if(gap != 0).alias(f"d_{f}"), F.avg(gap).alias(f"m_{f}")]
    totals = both.agg(*measures)
    return totals.select(F.inline(F.array(*[F.struct(
        F.lit(f).alias("feature"), F.col(f"n_{f}").alias("compared"), F.col(f"d_{f}").alias("differing"),
        F.try_divide(F.col(f"d_{f}").cast("double"), F.col(f"n_{f}")).alias("differing_share"),
        F.col(f"m_{f}").alias("mean_difference")) for f in S.RAW_FEATURES])))


def replay_served_traffic(spark: SparkSession, root: str, version: str | None = None, store_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """How many callers of each served version would get another answer from a saved model.

    The requests whose class would change are written to ``<out_dir>/changed_answers``."""
    store = store_dir or model_store.default_store(spark)
    model = model_store.load_model(store, saved_version(spark, root, version, store))
    calls = accepted_calls(spark, root, ["model_version", "status", "churn_prediction", "churn_probability"])
    answered = calls.where((F.col("status") == 200) & F.col("churn_prediction").isin(0, 1)
                           & F.col("churn_probability").isNotNull() & ~F.isnan("churn_probability"))
    served = answered.select("request_id", "model_version", F.col("churn_prediction").alias("served_class"),
                             F.col("churn_probability").alias("served_probability"), *S.RAW_FEATURES)
    again = score(model, engineer_features(served), ["request_id", "model_version", "served_class", "served_probability"])
    out_dir = out_dir or run_folder(spark, "replays")
    both = written(again.withColumnsRenamed({"churn_prediction": "new_class", "churn_probability": "new_probability"}),
                   f"{out_dir}/answers")
    write_table(both.where("served_class != new_class"), f"{out_dir}/changed_answers")
    return both.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("served_class").alias("served_churn"), F.sum("new_class").alias("new_churn"),
        F.count_if(F.expr("served_class < new_class")).alias("turned_churn"),
        F.count_if(F.expr("served_class > new_class")).alias("turned_stay"),
        F.avg("served_probability").alias("served_mean_probability"), F.avg("new_probability").alias("new_mean_probability"),
        F.avg(F.abs(F.col("new_probability") - F.col("served_probability"))).alias("mean_change"))
