"""Read the project's tables from a folder of Parquet files, and write results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


def csv_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path`` (a file, a folder or a pattern), grouped by their header."""
    files = sorted(r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect())
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(lambda file: tuple(spark.read.option("header", True).csv(file).columns), files))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files):
        layouts.setdefault(header, []).append(file)
    return layouts


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers, every column as text, bound by the name in each file's own header.

    Types are assigned later by validation, by name, so columns that files order differently cannot
    swap values.  Files with different sets of columns raise an error.
    """
    parts = [spark.read.schema(", ".join(f"`{c}` string" for c in columns)).option("header", True).csv(files)
             for columns, files in csv_layouts(spark, path).items()]
    return reduce(DataFrame.unionByName, parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error",
                partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet, CSV (with header) or JSON lines; a table that exists is never replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def written(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result table as Parquet and return it as read from there, so that it is computed once."""
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
