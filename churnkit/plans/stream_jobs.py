"""Scoring the request stream into an inference log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.session import state_root
from churnkit.sources.tables import read_table, table_path
from churnkit.streaming import scoring
from churnkit.streaming.source import source_key


def _run(spark: SparkSession, root: str, job: str, with_registry: bool, folder: str | None) -> DataFrame:
    log_path = table_path(root, "api_requests")
    folder = folder or f"{state_root(spark)}/{job}/{source_key(spark, log_path)}"
    registry = read_table(spark, root, "model_registry") if with_registry else None
    query = scoring.start_scoring(spark, log_path, f"{folder}/log", f"{folder}/checkpoint", registry)
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/log").drop("batch_id")


def score_request_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring the scoring stream up to the end of the log (resuming its checkpoint); the inference log,
    one row per accepted request."""
    return _run(spark, root, "score_request_stream", False, folder)


def inference_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """As score_request_stream, with the serving version and its top contributions per request."""
    return _run(spark, root, "inference_log", True, folder)
