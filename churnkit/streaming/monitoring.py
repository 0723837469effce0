"""One streaming job that keeps every monitoring panel's facts up to date.

Each micro-batch of de-duplicated requests is reduced to the additive fact
tables of :mod:`churnkit.operators.monitoring` and written under
``<sink>/<table>/batch_id=<id>``.  A replayed batch overwrites its own folder,
so together with the checkpoint the facts are exactly-once across restarts.
Aggregation state lives in those small tables, and the ids of the requests
seen in a table beside them (``<sink>_seen``), not in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit.operators import monitoring as mon
from churnkit.streaming.source import first_deliveries, remember, request_log_stream

FACT_TABLES = ("traffic", "feature_values", "category_values")


def write_facts(batch: DataFrame, batch_id: int, sink: str, tables=FACT_TABLES) -> None:
    batch = first_deliveries(batch, batch_id, f"{sink}_seen").persist()
    # Two fact tables read the parsed features; parsing costs far more than keeping these few numbers.
    parsed = mon.observed_requests(batch).persist()
    try:
        facts = mon.all_facts(batch, parsed)
        for name in tables:
            facts[name].write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")
        remember(batch, batch_id, f"{sink}_seen")
    finally:
        parsed.unpersist()
        batch.unpersist()


def start_monitoring(spark: SparkSession, log_path: str, sink: str, checkpoint: str, tables=FACT_TABLES,
                     available_now: bool = True, processing_time: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the monitoring stream; ``available_now`` processes what is there and stops."""
    stream = request_log_stream(spark, log_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: write_facts(df, bid, sink, tables)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "15 seconds")
    return writer.start()


def read_facts(spark: SparkSession, sink: str, name: str, log_schema) -> DataFrame:
    """All batches of one fact table; empty (with the right columns) before the first batch."""
    try:
        return spark.read.parquet(f"{sink}/{name}")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        empty = spark.createDataFrame([], log_schema)
        return mon.all_facts(empty)[name].withColumn("batch_id", F.lit(0).cast("int"))
