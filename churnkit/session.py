"""Session settings the operators rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators need for correct results, whatever else the session uses.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # JSON bodies may repeat a key; the request model keeps the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "churnkit",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the operators need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings that results depend on."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder below the shared ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage cuts live below it.  The folder is
    set once per application from the session's setting; it raises when the
    session names none, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def lasting_folder(spark: SparkSession, name: str) -> str:
    """A folder for what outlives an application, directly below ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    return f"{path.rstrip('/') if path else checkpoint_root(spark)}/{name}"


def state_root(spark: SparkSession) -> str:
    """The folder of stream checkpoints, seen requests and logs; a later application resumes the same streams."""
    return lasting_folder(spark, "churnkit-streams")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/churnkit/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint under the checkpoint root.

    For small intermediate tables that several branches of a plan read, such
    as per-value counts.  The files survive the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
