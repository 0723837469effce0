"""Reading model versions from the registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.sources.tables import read_table


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_registry")


def version_row(spark: SparkSession, root: str, version: str | None = None):
    """One registry row: the named version, or the latest registered (ties to the greatest id)."""
    reg = registry(spark, root)
    if version is not None:
        rows = reg.filter(F.col("model_version") == version).limit(1).collect()
    else:
        rows = reg.orderBy(F.col("registered_at").desc(), F.col("model_version").desc()).limit(1).collect()
    if not rows:
        raise ValueError(f"model version {version!r} is not registered")
    return rows[0]


def means_of(row) -> dict[str, float]:
    """Training means of a registry row as a dict (empty when it has none)."""
    return {m["feature"]: m["mean"] for m in (row["feature_means"] or []) if m["mean"] is not None}
