"""A small fitted model: reload gives identical scores, importances sum to 1, SHAP adds up to the log-odds."""

from __future__ import annotations

import tempfile
import threading

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import boosting
from churnkit.operators import training as tr
from churnkit.operators.features import engineer_features
from churnkit.plans import train_jobs
from churnkit.plans.registry import means_of
from churnkit.plans.training_table import KEYS, split_rows


def test_small_model_invariants(spark, tables_dir):
    rows = split_rows(spark, tables_dir).persist()
    train = rows.filter(F.col("split") == "train")
    holdout = rows.filter(F.col("split") == "holdout")
    model = tr.fit_classifier(train, tr.TreeParams(n_estimators=5, max_depth=3))
    path = tempfile.mkdtemp(prefix="churnkit-model-") + "/m"
    model.write().save(path)
    again = PipelineModel.load(path)
    a = sorted(map(tuple, tr.score(model, holdout, KEYS).collect()))
    b = sorted(map(tuple, tr.score(again, holdout, KEYS).collect()))
    assert a == b and all(0 <= r[2] <= 1 for r in a)

    importances = [v for _, v in tr.feature_importance(model)]
    assert len(importances) == 16 and abs(sum(importances) - 1) < 1e-9 and min(importances) >= 0

    shap = train_jobs._shap_for(spark, rows, model).toPandas()
    assert len(shap) == 16 * holdout.count()
    margin = model.transform(holdout).select(*KEYS, vector_to_array("__raw")[1].alias("m")).toPandas()
    total = shap.groupby(KEYS).agg(s=("shap_value", "sum"), b=("base_value", "first")).reset_index()
    # Repeated rows (copies) share a key; check the keys that occur once.
    once = margin.groupby(KEYS).size().reset_index(name="copies")
    joined = total.merge(margin, on=KEYS).merge(once[once.copies == 1], on=KEYS)
    assert len(joined) > 0.9 * len(margin)
    assert np.max(np.abs(joined.s + joined.b - 2 * joined.m)) < 1e-6
    assert set(shap.feature) == set(S.MODEL_FEATURES)
    rows.unpersist()


def test_learning_curve_sizes_follow_the_smallest_training_part(spark, tables_dir):
    folds = split_rows(spark, tables_dir).filter(F.col("split") == "train").groupBy("fold").count().collect()
    total = sum(r["count"] for r in folds)
    m = min(total - r["count"] for r in folds)
    out = sorted(train_jobs.learning_curve(spark, tables_dir, n_estimators=3, max_depth=2).collect(),
                 key=lambda r: r["train_size"])
    assert [r["train_size"] for r in out] == sorted({int(f / 10 * m + 1e-9) for f in range(1, 11)})
    assert all(0 <= r["train_f1_mean"] <= 1 and 0 <= r["val_f1_mean"] <= 1 for r in out)


def test_search_scores_shorter_models_from_the_longest_fit(spark, tables_dir):
    train = split_rows(spark, tables_dir).filter(F.col("split") == "train").persist()
    short, long = (tr.TreeParams(n, 2, 0.1, 0.8, 5) for n in (3, 6))
    trials = tr.grid_search(train, [short, long], folds=2)
    assert [(t["candidate_id"], t["fold"], t["n_estimators"]) for t in trials] == [(0, 0, 3), (0, 1, 3), (1, 0, 6), (1, 1, 6)]
    assert all(0 <= t["train_f1"] <= 1 and 0 <= t["test_f1"] <= 1 and t["fit_seconds"] > 0 for t in trials)

    rows = tr.lay_out(train, ("position",))
    cut, alone = tr.first_trees(tr.fit_classifier(rows, long), 3), tr.fit_classifier(rows, short)
    assert tr.gbt_stage(cut).getNumTrees == 3
    assert tr.score(cut, rows, ["position"]).collect() == tr.score(alone, rows, ["position"]).collect()
    train.unpersist()


def test_search_grows_all_models_together(spark, tables_dir, monkeypatch):
    train = split_rows(spark, tables_dir).filter(F.col("split") == "train")
    candidates = tr.grid_candidates({"n_estimators": [2, 4], "max_depth": [1, 3], "learning_rate": [0.3], "subsample": [0.8],
                                     "min_samples_leaf": [5]})
    monkeypatch.setattr(tr, "fit_classifier", None)
    monkeypatch.setattr(boosting, "SAVED_EVERY", 2)
    one, two = (tr.grid_search(train, candidates, parallelism=n) for n in (1, 2))
    assert [(t["candidate_id"], t["fold"]) for t in one] == [(c, k) for c in range(4) for k in range(5)]
    scores = lambda trials: [(t["train_f1"], t["test_f1"]) for t in trials]
    assert scores(one) == scores(two) and len(set(scores(one))) > 5


def test_full_models_grow_while_the_search_runs(spark, tables_dir, monkeypatch):
    monkeypatch.setitem(train_jobs.GRIDS, "tiny", {"n_estimators": [2, 3], "max_depth": [2], "learning_rate": [0.3],
                                                   "subsample": [0.8], "min_samples_leaf": [5]})
    begun, fit, search = threading.Event(), tr.fit_classifier, train_jobs._search

    def search_after_fit(*arguments):
        assert begun.wait(60)
        return search(*arguments)

    monkeypatch.setattr(tr, "fit_classifier", lambda *arguments: begun.set() or fit(*arguments))
    monkeypatch.setattr(train_jobs, "_search", search_after_fit)
    rows = train_jobs._split(spark, tables_dir)
    _, best, _, model = train_jobs._search_and_refit(spark, rows, "tiny", 42, 1)
    train = tr.lay_out(rows.filter(F.col("split") == "train"), ("position",))
    assert tr.gbt_stage(model).getNumTrees == tr.gbt_stage(model).getMaxIter() == best.n_estimators
    assert tr.score(model, train, ["position"]).collect() == tr.score(fit(train, best, 42), train, ["position"]).collect()


def test_training_run_leaves_a_usable_version(spark, tables_dir, tmp_path, monkeypatch):
    monkeypatch.setitem(train_jobs.GRIDS, "tiny", {"n_estimators": [8], "max_depth": [3], "learning_rate": [0.3],
                                                   "subsample": [1.0], "min_samples_leaf": [5]})
    out = str(tmp_path / "run")
    run = train_jobs.train_churn_model(spark, tables_dir, grid="tiny", out_dir=out).first()
    version = spark.read.parquet(f"{out}/versions").first()
    assert version["model_version"] == run["model_version"] and version["churn_rate"] == run["churn_rate"]
    assert version["best_params"]["n_estimators"] == 8
    assert set(means_of(version)) == set(S.RAW_FEATURES)
    run_dir = next((tmp_path / "run" / "runs").iterdir())
    assert spark.read.parquet(f"{run_dir}/quarantine").count() > 0
    cells = spark.read.parquet(f"{run_dir}/reports/confusion_matrix").collect()
    holdout = split_rows(spark, tables_dir).filter(F.col("split") == "holdout").count()
    assert sum(r["rows"] for r in cells) == holdout
    for name in ("class_balance", "correlation_matrix", "classification_report", "roc_curve", "pr_curve"):
        assert spark.read.parquet(f"{run_dir}/reports/{name}").count() > 0

    # Later runs find the version and add to the same tables.
    monkeypatch.setattr(tr, "fit_classifier", None)
    report = train_jobs.evaluate_saved_model(spark, tables_dir, model_dir=out).first()
    monkeypatch.undo()
    assert report["model_version"] == run["model_version"]
    for name in ("f1", "accuracy", "precision", "recall", "roc_auc"):
        assert abs(report[f"test_{name}"] - run[f"val_{name}"]) < 1e-12
    monkeypatch.setitem(train_jobs.GRIDS, "tiny", {"n_estimators": [2], "max_depth": [2], "learning_rate": [0.3],
                                                   "subsample": [1.0], "min_samples_leaf": [5]})
    second = train_jobs.train_churn_model(spark, tables_dir, grid="tiny", out_dir=out).first()
    assert {r["model_version"] for r in spark.read.parquet(f"{out}/versions").collect()} == {run["model_version"], second["model_version"]}
    model_dir = f"{out}/{version['model_path']}"

    # Two customers made up for the test: one with every sign of leaving, one with none.
    base = dict.fromkeys(S.RAW_FEATURES, 0)
    leaver = base | {"age": 71, "tenure_months": 2, "monthly_charges": 108.5, "num_tickets": 5.0, "internet_service": 2,
                     "payment_method": 2, "paperless_billing": 1}
    stayer = base | {"age": 38, "tenure_months": 66, "monthly_charges": 24.0, "num_tickets": 0.0, "contract_type": 2,
                     "partner": 1, "dependents": 1, "internet_service": 1, "online_security": 1, "tech_support": 1}
    rows = engineer_features(spark.createDataFrame([leaver | {"who": "leaver"}, stayer | {"who": "stayer"}]))
    scores = {r["who"]: r["churn_probability"] for r in tr.score(PipelineModel.load(model_dir), rows, ["who"]).collect()}
    assert scores["leaver"] > 0.5 > scores["stayer"]
