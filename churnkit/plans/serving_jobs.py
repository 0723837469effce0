"""Using trained models: releasing a new version, answering requests with it and listing whom to retain."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import explain
from churnkit.operators.features import engineer_features
from churnkit.operators.scoring import predicted_class
from churnkit.operators.training import TreeParams, fit_classifier, lay_out, score
from churnkit.plans import model_store
from churnkit.plans.evaluation import GateRefused, risk_tier, tier_action
from churnkit.plans.explain_jobs import KEYS, eligible_batches
from churnkit.plans.registry import means_of, version_row
from churnkit.plans.train_jobs import trained_version
from churnkit.plans.training_table import SEED, training_rows, validate_snapshots
from churnkit.session import materialize, run_folder, state_root
from churnkit.sources.tables import table_path, written
from churnkit.streaming.scoring import answer_with_model, start_answering
from churnkit.streaming.source import source_key

log = logging.getLogger(__name__)


def saved_version(spark: SparkSession, root: str, version: str | None, store: str) -> Row:
    """The named version, or the one fitted with default settings on the current export."""
    if version is None:
        return trained_version(spark, root, store=store)
    row = model_store.find_version(model_store.versions(spark, store).where(F.col("model_version") == version))
    if row is None:
        raise ValueError(f"no version {version!r} in {store}")
    return row


def release_churn_model(spark: SparkSession, root: str, min_f1: float = S.MIN_F1, store_dir: str | None = None,
                        seed: int = SEED, out_dir: str | None = None, raise_on_refusal: bool = False) -> DataFrame:
    """Fit the current export with the newest registered version's settings, and put the new version in service
    if its holdout F1 reaches the gate.

    Returns the new version's record.  A version below the gate is kept but not put in service; that is logged as an
    error, and raised if ``raise_on_refusal``.
    """
    store = store_dir or model_store.default_store(spark)
    validate_snapshots(spark, root, out_dir or run_folder(spark, "release"))
    params = TreeParams(**version_row(spark, root)["best_params"].asDict())
    version = trained_version(spark, root, params, seed, store)
    if not model_store.decide(spark, store, version, min_f1):
        message = f"version {version['model_version']} stays out of service: its F1 is {version['val_f1']}, the gate {min_f1}"
        log.error(message)
        if raise_on_refusal:
            raise GateRefused(message)
    saved = model_store.versions(spark, store).where(F.col("model_version") == version["model_version"])
    return saved.select("model_version", "model_type", "data_hash", "random_state", "best_params", "feature_cols",
                        "feature_means", "churn_rate", "val_f1", "val_roc_auc",
                        F.coalesce(F.col("val_f1") >= min_f1, F.lit(False)).alias("passed"))


def serve_trained_model(spark: SparkSession, root: str, version: str | None = None, store_dir: str | None = None,
                        folder: str | None = None) -> DataFrame:
    """Answer the accepted requests of the request stream with a saved model, up to the end of the log.

    Returns the log of answers, one row per request.  Each model version has a log and a checkpoint of its own.
    """
    store = store_dir or model_store.default_store(spark)
    row = saved_version(spark, root, version, store)
    log_path = table_path(root, "api_requests")
    folder = folder or f"{state_root(spark)}/serve_trained_model/{source_key(spark, log_path)}-{row['model_version'][:16]}"
    answer = answer_with_model(model_store.load_model(store, row), means_of(row), row["churn_rate"])
    start_answering(spark, log_path, f"{folder}/log", f"{folder}/checkpoint", answer).awaitTermination()
    return spark.read.parquet(f"{folder}/log").drop("batch_id")


def retention_worklist(spark: SparkSession, root: str, batch_month: str | None = None, version: str | None = None,
                       store_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Risk tier, action and reasons of every subscriber of the monthly populations, by a saved model."""
    store = store_dir or model_store.default_store(spark)
    row = saved_version(spark, root, version, store)
    people = eligible_batches(spark, root, batch_month).select(*KEYS, *S.RAW_FEATURES)
    explained = explain.explain_with_model(people, model_store.load_model(store, row), means_of(row))
    p, tier = F.col("churn_probability"), risk_tier(F.col("churn_probability"))
    listed = explained.select(*KEYS, p, predicted_class(p).alias("churn_prediction"), tier.alias("tier"),
                              tier_action(tier).alias("action"), "feature_contributions")
    return written(listed, f"{out_dir or run_folder(spark, 'worklists')}/retention_worklist")


# Two customers whose answers are known in advance, and the bound each answer has to keep.
HIGH_RISK = dict(zip(S.RAW_FEATURES, (0, 22, 0, 0, 1, 95.0, 0, 2, 1, 2, 0, 0, 5)))
LOW_RISK = dict(zip(S.RAW_FEATURES, (0, 50, 1, 1, 48, 45.0, 2, 0, 0, 1, 1, 1, 0)))


def model_behavior_check(spark: SparkSession, root: str) -> DataFrame:
    """Fit the default model on the whole export and check its answers: typical customers at high and at low risk,
    probabilities in range, a binary class, and equal answers when a row is scored again."""
    rows = materialize(training_rows(spark, root))
    model = fit_classifier(lay_out(rows), TreeParams(), SEED)
    typical = engineer_features(spark.createDataFrame([{**HIGH_RISK, "who": "high"}, {**LOW_RISK, "who": "low"}]))
    risk = {r["who"]: r["churn_probability"] for r in score(model, typical, ["who"]).collect()}
    once = score(model, rows, [*S.TABLE_FEATURES]).withColumnsRenamed({"churn_probability": "p", "churn_prediction": "class"})
    twice = score(model, once, ["p", "class"])
    bad = twice.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(~F.coalesce(F.col("p").between(0, 1), F.lit(False))).alias("probability_range"),
                    F.count_if(~F.coalesce(F.col("class").isin(0, 1), F.lit(False))).alias("binary_class"),
                    F.count_if(~F.col("p").eqNullSafe(F.col("churn_probability"))).alias("deterministic")).first()
    checks = [("high_risk", 1, int(not risk["high"] > 0.4)), ("low_risk", 1, int(not risk["low"] < 0.6)),
              *((name, bad["rows"], bad[name]) for name in ("probability_range", "binary_class", "deterministic"))]
    return spark.createDataFrame([(*check, check[2] == 0) for check in checks],
                                 "check string, rows_checked bigint, failures bigint, passed boolean")
