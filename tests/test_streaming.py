"""The monitoring and scoring streams resume from their checkpoints without loss or double counting."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnkit.operators import monitoring as mon
from churnkit.streaming import monitoring as smon
from churnkit.streaming import scoring


def split_log(spark, tables_dir, parts=3):
    """Copy the request log into several files, in arrival order, so a stream sees them one by one."""
    log = spark.read.parquet(f"{tables_dir}/api_requests.parquet")
    folder = tempfile.mkdtemp(prefix="churnkit-log-")
    # A small test table: one window over it is fine.
    ordered = log.withColumn("__part", F.ntile(parts).over(Window.orderBy("ingested_at", "request_id")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/in/part={i}")
    return log, folder


def test_monitoring_stream_restarts_exactly_once(spark, tables_dir):
    log, folder = split_log(spark, tables_dir)
    src = f"{folder}/src"
    sink, ckpt = f"{folder}/facts", f"{folder}/ck"
    spark.read.parquet(f"{folder}/in/part=1").write.mode("append").parquet(src)
    q = smon.start_monitoring(spark, src, sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    for i in (2, 3):
        spark.read.parquet(f"{folder}/in/part={i}").write.mode("append").parquet(src)
    q = smon.start_monitoring(spark, src, sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    q = smon.start_monitoring(spark, src, sink, ckpt)
    q.awaitTermination()
    streamed = mon.request_counts(smon.read_facts(spark, sink, "traffic", log.schema))
    batch = mon.request_counts(mon.traffic_facts(log.dropDuplicates(["request_id"])))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    windows = mon.error_rate(smon.read_facts(spark, sink, "traffic", log.schema))
    direct = mon.error_rate(mon.traffic_facts(log.dropDuplicates(["request_id"])))
    assert sorted(map(tuple, windows.collect())) == sorted(map(tuple, direct.collect()))


def test_scoring_stream_restarts_without_repeats(spark, tables_dir):
    log, folder = split_log(spark, tables_dir, parts=2)
    src, sink, ckpt = f"{folder}/src", f"{folder}/log", f"{folder}/ck"
    spark.read.parquet(f"{folder}/in/part=1").write.mode("append").parquet(src)
    scoring.start_scoring(spark, src, sink, ckpt).awaitTermination()
    spark.read.parquet(f"{folder}/in/part=2").write.mode("append").parquet(src)
    scoring.start_scoring(spark, src, sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink)
    expected = scoring.score_requests(scoring.accepted_requests(log.dropDuplicates(["request_id"])))
    assert out.count() == out.select("request_id").distinct().count() == expected.count()
    p = out.agg(F.min("churn_probability"), F.max("churn_probability")).collect()[0]
    assert 0 <= p[0] <= p[1] <= 1


def test_inference_log_agrees_with_scoring_stream(spark, tables_dir):
    from churnkit.plans import stream_jobs
    scored = stream_jobs.score_request_stream(spark, tables_dir).select("request_id", "churn_probability")
    log = stream_jobs.inference_log(spark, tables_dir)
    joined = log.join(scored.withColumnRenamed("churn_probability", "p"), "request_id")
    assert joined.count() == log.count() == scored.count()
    assert joined.filter(F.abs(F.col("churn_probability") - F.col("p")) > 1e-12).count() == 0
    bad = log.filter((F.col("n_contributions") != F.size("contributions"))
                     | (F.col("n_contributions") > 8)
                     | ((F.col("n_contributions") == 0) & (F.col("top_feature") != "N/A"))
                     | ((F.col("n_contributions") > 0) & (F.col("top_feature") != F.col("contributions")[0]["feature"])))
    assert bad.count() == 0
    registry = {r["model_version"] for r in spark.read.parquet(f"{tables_dir}/model_registry.parquet").collect()}
    assert {r["model_version"] for r in log.select("model_version").distinct().collect()} <= registry


def test_requests_count_in_any_order_of_files(spark, tables_dir):
    """Files whose requests are hours older than those of earlier files lose none, and copies across files count once."""
    log, folder = split_log(spark, tables_dir)
    src, sink, ckpt = f"{folder}/src", f"{folder}/facts", f"{folder}/ck"
    for i in (3, 1, 2, 1):
        spark.read.parquet(f"{folder}/in/part={i}").write.mode("append").parquet(src)
        smon.start_monitoring(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = mon.request_counts(smon.read_facts(spark, sink, "traffic", log.schema))
    batch = mon.request_counts(mon.traffic_facts(log.dropDuplicates(["request_id"])))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
