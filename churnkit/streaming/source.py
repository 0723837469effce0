"""The request log as a stream, and the removal of redelivered requests from its batches.

Every request counts once however late or in whatever order it arrives.  A redelivered copy is
identical, so it has the timestamp of its original: the ids of all requests seen are kept in a
table by day, and a batch is compared with its own days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_FILES_PER_BATCH = 100


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def source_key(spark: SparkSession, path: str) -> str:
    """A stable name for a stream over ``path``: its location, plus size and time when it is one file.

    A folder that files are appended to keeps its name, so jobs over it resume
    the same checkpoint; a file replaced in place gets a new one.
    """
    import hashlib
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    text = fs.makeQualified(p).toString()
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        status = fs.getFileStatus(p)
        text += f":{status.getLen()}:{status.getModificationTime()}"
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A folder is streamed file by file; a single Parquet file is matched by a glob."""
    return path + "*" if _is_file(spark, path) else path


def request_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the request log as it was written, at most so many files at a time."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_BATCH)
    return reader.parquet(stream_source_path(spark, path))


def first_deliveries(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The requests of a batch that no earlier batch held, one row each.

    Only ids that :func:`remember` wrote for earlier batches count, so a replayed batch gives the
    same rows again.
    """
    batch = batch.dropDuplicates(["request_id"]).withColumn("__day", F.date_format("ts", "yyyy-MM-dd"))
    if batch_id:
        days = [r[0] for r in batch.select("__day").distinct().collect()]
        earlier = (batch.sparkSession.read.schema("request_id long, batch_id long, day string").parquet(seen)
                   .where((F.col("batch_id") < batch_id) & F.col("day").isin(days)).select("request_id"))
        batch = batch.join(earlier, "request_id", "left_anti")
    return batch.drop("__day")


def remember(new: DataFrame, batch_id: int, seen: str) -> None:
    """Write the ids of a batch's first deliveries by day, in a folder that a replay replaces."""
    new.select("request_id", F.date_format("ts", "yyyy-MM-dd").alias("day")).write.mode("overwrite") \
        .partitionBy("day").parquet(f"{seen}/batch_id={batch_id}")
