"""Training jobs: fit, score, explain, search, learning curve, end-to-end training and evaluation."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, fields, replace

import numpy as np

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.cumulative import running_totals
from churnkit.operators import curves, lineage, metrics, profile
from churnkit.operators import shap as shap_op
from churnkit.operators import training as tr
from churnkit.operators.boosting import Fit, fit_together
from churnkit.operators.features import assemble_features
from churnkit.operators.ranking import exact_positions
from churnkit.plans import model_store
from churnkit.plans.evaluation import risk_tier
from churnkit.plans.training_table import (FOLDS, KEYS, SEED, class_balance, split_rows, training_rows,
                                            validate_snapshots)
from churnkit.session import materialize, run_folder
from churnkit.sources.tables import write_table, written

MODEL_KIND, MODEL_TYPE = "gbm", "GradientBoostingClassifier"
GRIDS = {"fast": tr.FAST_GRID, "full": tr.FULL_GRID}
# So many models at most are fitted on all training rows before the search has found the best.
MOST_EARLY_FITS = 2


def _split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return materialize(split_rows(spark, root, seed))


def _params(n_estimators=100, max_depth=3, learning_rate=0.1, subsample=1.0, min_samples_leaf=1) -> tr.TreeParams:
    return tr.TreeParams(int(n_estimators), int(max_depth), float(learning_rate), float(subsample), int(min_samples_leaf))


def fit_classifier(spark: SparkSession, root: str, n_estimators: int = 100, max_depth: int = 3,
                   learning_rate: float = 0.1, subsample: float = 1.0, min_samples_leaf: int = 1,
                   seed: int = SEED, model_dir: str | None = None) -> DataFrame:
    """Fit on the training split and save the model; one row describing the fit."""
    params = _params(n_estimators, max_depth, learning_rate, subsample, min_samples_leaf)
    train = _split(spark, root, seed).filter(F.col("split") == "train")
    model = tr.fit_classifier(tr.lay_out(train, ("position",)), params, seed)
    model.write().save(model_dir or f"{run_folder(spark, 'models')}/model")
    return tr.fit_summary(model, train, params)


def _fit_default(spark: SparkSession, root: str, params: tr.TreeParams, seed: int = SEED):
    rows = _split(spark, root, seed)
    model = tr.fit_classifier(tr.lay_out(rows.filter(F.col("split") == "train"), ("position",)), params, seed)
    return rows, model


def score_table(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    rows, model = _fit_default(spark, root, tr.TreeParams(), seed)
    return tr.score(model, rows.filter(F.col("split") == "holdout"), [*KEYS, S.LABEL])


def risk_tier_slice(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Holdout customers and actual churners per risk tier, for a small 10-tree model."""
    rows, model = _fit_default(spark, root, tr.TreeParams(n_estimators=10, max_depth=3), seed)
    scored = tr.score(model, rows.filter(F.col("split") == "holdout"), [S.LABEL])
    return scored.groupBy(risk_tier(F.col("churn_probability")).alias("tier")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col(S.LABEL) == 1).alias("churned"))


def _importance_df(spark: SparkSession, model: PipelineModel) -> DataFrame:
    pairs = tr.feature_importance(model)
    df = spark.createDataFrame([(n, float(v), i) for i, (n, v) in enumerate(pairs)], "feature string, importance double, __o int")
    # One row per model feature: a bounded table ranked in a single window.
    w = Window.orderBy(F.col("importance").desc(), F.col("__o"))
    return df.withColumn("rank", F.row_number().over(w).cast("long")).drop("__o")


def feature_importance(spark: SparkSession, root: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    _, model = _fit_default(spark, root, tr.TreeParams(), seed)
    return written(_importance_df(spark, model), f"{out_dir or run_folder(spark, 'reports')}/feature_importance")


def _shap_for(spark: SparkSession, rows: DataFrame, model: PipelineModel) -> DataFrame:
    folder = run_folder(spark, "models")
    model.write().save(f"{folder}/model")
    gbt = tr.gbt_stage(model)
    stage_dirs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/model/stages")
    fs = stage_dirs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    gbt_dir = [s.getPath().toString() for s in fs.listStatus(stage_dirs) if "GBT" in s.getPath().getName()][0]
    trees = shap_op.trees_from_saved_model(spark, gbt_dir, list(gbt.treeWeights))
    holdout = model.stages[0].transform(rows.filter(F.col("split") == "holdout"))
    assembled = assemble_features(holdout, KEYS)
    return shap_op.shap_values(assembled, KEYS, "features", S.MODEL_FEATURES, trees)


def shap_values(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    rows, model = _fit_default(spark, root, tr.TreeParams(), seed)
    return _shap_for(spark, rows, model)


def shap_importance(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return shap_op.shap_importance(shap_values(spark, root, seed), S.MODEL_FEATURES)


TRIAL_SCHEMA = ("candidate_id bigint, fold bigint, n_estimators bigint, max_depth bigint, learning_rate double, "
                "subsample double, min_samples_leaf bigint, train_f1 double, test_f1 double, fit_seconds double")


def _search(spark: SparkSession, rows: DataFrame, grid: str, seed: int, parallelism: int) -> DataFrame:
    candidates = tr.grid_candidates(GRIDS[grid])
    trials = tr.grid_search(rows.filter(F.col("split") == "train"), candidates, FOLDS, seed, parallelism)
    cols = TRIAL_SCHEMA.replace(",", "").split()[::2]
    return spark.createDataFrame([tuple(t[c] for c in cols) for t in trials], TRIAL_SCHEMA)


def grid_search_cv(spark: SparkSession, root: str, grid: str = "fast", seed: int = SEED, parallelism: int = 1,
                   out_dir: str | None = None) -> DataFrame:
    trials = _search(spark, _split(spark, root, seed), grid, seed, parallelism)
    return written(trials, f"{out_dir or run_folder(spark, 'search')}/search_trials")


def _best_candidate(trials: DataFrame) -> tuple[tr.TreeParams, float]:
    """The candidate with the highest mean F1 on the held-out folds, the first one on ties, and that mean."""
    names = [f.name for f in fields(tr.TreeParams)]
    results = trials.groupBy("candidate_id").agg(*[F.first(p).alias(p) for p in names], F.avg("test_f1").alias("mean_test_f1"))
    best = results.orderBy(F.col("mean_test_f1").desc(), "candidate_id").first()
    return _params(**{p: best[p] for p in names}), float(best["mean_test_f1"])


def _search_and_refit(spark: SparkSession, rows: DataFrame, grid: str, seed: int,
                      parallelism: int) -> tuple[DataFrame, tr.TreeParams, float, PipelineModel]:
    """The trials of a search, its best candidate with the mean F1, and that candidate's model fitted on all training rows.

    Boosting is a long row of short jobs that leave most of a cluster idle.  Candidates that differ only in their number of
    trees share a model, so a grid with few others has them all fitted while the search runs, and the best one is kept.
    """
    train = tr.lay_out(rows.filter(F.col("split") == "train"), ("position",))
    longest: dict[tr.TreeParams, tr.TreeParams] = {}
    for params in sorted(tr.grid_candidates(GRIDS[grid]), key=lambda c: c.n_estimators):
        longest[replace(params, n_estimators=0)] = params
    early = longest if len(longest) <= MOST_EARLY_FITS else {}
    with ThreadPoolExecutor(max_workers=MOST_EARLY_FITS) as pool:
        fits = {kind: pool.submit(tr.fit_classifier, train, params, seed) for kind, params in early.items()}
        trials = _search(spark, rows, grid, seed, parallelism)
        params, cv_f1 = _best_candidate(trials)
        fit = fits.get(replace(params, n_estimators=0))
        model = tr.first_trees(fit.result(), params.n_estimators) if fit else tr.fit_classifier(train, params, seed)
    return trials, params, cv_f1, model


def _training_orders(train: DataFrame, seed: int) -> DataFrame:
    """Each row's place in the training part of every fold, in one seeded order; -1 in the fold that holds it out."""
    ranked = exact_positions(train, [], seed, n_strata=1, position_col="place")
    ranked = ranked.withColumns({f"in_{k}": (F.col("fold") == k).cast("long") for k in range(FOLDS)})
    counted = running_totals(ranked, [], "place", [f"in_{k}" for k in range(FOLDS)])
    return counted.withColumn("orders", F.array(*[
        F.when(F.col("fold") == k, F.lit(-1)).otherwise(F.col("place") - F.col(f"cum_in_{k}")) for k in range(FOLDS)]))


def learning_curve(spark: SparkSession, root: str, n_estimators: int | None = None, max_depth: int | None = None,
                   learning_rate: float | None = None, subsample: float | None = None,
                   min_samples_leaf: int | None = None, seed: int = SEED, lanes: int = 4,
                   out_dir: str | None = None, grid: str = "fast") -> DataFrame:
    """Mean and deviation of train and validation F1 at ten training sizes over the five folds.

    The curve is that of the best candidate of ``grid`` by mean F1 on the held-out folds, the first one on ties.  If any
    model parameter is given, it is the only candidate, and the others have the defaults of :func:`fit_classifier`.
    The models of all candidates, folds and sizes grow together.
    """
    given = {"n_estimators": n_estimators, "max_depth": max_depth, "learning_rate": learning_rate,
             "subsample": subsample, "min_samples_leaf": min_samples_leaf}
    given = {name: value for name, value in given.items() if value is not None}
    candidates = [_params(**given)] if given else tr.grid_candidates(GRIDS[grid])
    train = _split(spark, root, seed).filter(F.col("split") == "train").drop("position", "split")
    rows = tr.lay_out(_training_orders(train, seed + 1), ("orders", "fold"))
    held = [r["count"] for r in rows.groupBy("fold").count().collect()]
    sizes = tr.learning_curve_sizes(sum(held) - max(held))
    shared = list(dict.fromkeys(replace(c, n_estimators=0) for c in candidates))
    fits = [Fit(k, size, params) for params in shared for k in range(FOLDS) for size in [None, *sizes]]
    found = fit_together(rows, fits, FOLDS, sorted({c.n_estimators for c in candidates}), seed, lanes=lanes)
    scores = {(r["fit"], r["n_estimators"]): (r["train_f1"], r["val_f1"]) for r in found}

    def of(candidate: tr.TreeParams, size: int | None) -> np.ndarray:
        """Train and validation F1 of a candidate at one size, by fold."""
        params = replace(candidate, n_estimators=0)
        return np.array([scores[Fit(k, size, params), candidate.n_estimators] for k in range(FOLDS)])

    best = max(candidates, key=lambda c: of(c, None)[:, 1].mean())
    curve = [(size, *(float(v) for pair in zip(of(best, size).mean(0), of(best, size).std(0)) for v in pair)) for size in sizes]
    out = spark.createDataFrame(curve, "train_size bigint, train_f1_mean double, train_f1_std double, "
                                       "val_f1_mean double, val_f1_std double")
    return written(out, f"{out_dir or run_folder(spark, 'reports')}/learning_curve").orderBy("train_size")


def _holdout_quality(scored: DataFrame) -> dict:
    cls = metrics.classification_metrics(metrics.confusion_counts(scored, []), []).collect()[0]
    auc = curves.roc_auc(curves.score_points(scored, []), []).collect()[0]["roc_auc"]
    return {"f1": cls["f1"], "accuracy": cls["accuracy"], "precision": cls["precision"],
            "recall": cls["recall"], "roc_auc": auc}


def _version_record(rows: DataFrame, data_hash: str, params: tr.TreeParams, seed: int, quality: dict,
                    cv_f1: float | None = None) -> dict:
    """What the versions table holds about a model fitted on the training part of ``rows``."""
    means = profile.feature_means(rows.filter(F.col("split") == "train"), S.RAW_FEATURES).collect()
    churn_rate = rows.agg(F.avg(F.col(S.LABEL).cast("double"))).first()[0]
    return {"model_version": lineage.model_version_id(data_hash, seed, MODEL_KIND, asdict(params)),
            "model_type": MODEL_TYPE, "data_hash": data_hash, "random_state": seed, "best_params": asdict(params),
            "feature_cols": S.TABLE_FEATURES, "feature_means": [(r["feature"], r["mean"]) for r in means],
            "churn_rate": None if churn_rate is None else float(np.rint(churn_rate * 1e4) / 1e4), "cv_f1": cv_f1,
            **{f"val_{k}": None if v is None else float(v) for k, v in quality.items()}}


def _data_hash(spark: SparkSession, root: str) -> str:
    return lineage.dataset_fingerprint(training_rows(spark, root)).first()["fingerprint"]


def trained_version(spark: SparkSession, root: str, params: tr.TreeParams = tr.TreeParams(), seed: int = SEED,
                    store: str | None = None) -> Row:
    """The saved version with these settings for the current export, fitted and saved if there is none yet."""
    store, data_hash = store or model_store.default_store(spark), _data_hash(spark, root)
    version = lineage.model_version_id(data_hash, seed, MODEL_KIND, asdict(params))
    known = model_store.find_version(model_store.versions(spark, store).where(F.col("model_version") == version))
    if known:
        return known
    rows, model = _fit_default(spark, root, params, seed)
    scored = materialize(tr.score(model, rows.filter(F.col("split") == "holdout"), [S.LABEL]))
    return model_store.add_version(spark, store, model, _version_record(rows, data_hash, params, seed, _holdout_quality(scored)))


def train_churn_model(spark: SparkSession, root: str, grid: str = "fast", seed: int = SEED, parallelism: int = 1,
                      out_dir: str | None = None) -> DataFrame:
    """Split, search, refit, evaluate, fingerprint and save a model version with its records.

    ``out_dir`` is a folder of model versions that any number of runs add to, by default the one that all
    applications share.  Versions and run metrics are appended to its tables; a run's quarantined rows, trials and
    reports have a folder of their own below ``runs``.
    """
    store = out_dir or model_store.default_store(spark)
    run = f"{store}/runs/{uuid.uuid4().hex}"
    validate_snapshots(spark, root, run)
    data = materialize(training_rows(spark, root))
    rows = _split(spark, root, seed)
    trials, params, cv_f1, model = _search_and_refit(spark, rows, grid, seed, parallelism)
    scored = materialize(tr.score(model, rows.filter(F.col("split") == "holdout"), [S.LABEL]))
    record = _version_record(rows, _data_hash(spark, root), params, seed, _holdout_quality(scored), cv_f1)
    version = model_store.add_version(spark, store, model, record)
    out = spark.createDataFrame([version], model_store.VERSION_COLUMNS + ", registered_at timestamp").select(
        "model_version", "data_hash", "best_params.*", "cv_f1", "val_f1", "val_accuracy", "val_precision", "val_recall",
        "val_roc_auc", "churn_rate")
    write_table(out, f"{store}/run_metrics", mode="append")
    write_table(trials, f"{run}/search_trials")
    confusion, points = metrics.confusion_counts(scored, []), materialize(curves.score_points(scored, []))
    reports = {"describe_features": profile.describe_features(data, S.TABLE_FEATURES), "class_balance": class_balance(spark, root),
               "correlation_matrix": profile.correlation_matrix(data, S.TABLE_FEATURES),
               "feature_importance": _importance_df(spark, model),
               "confusion_matrix": metrics.confusion_matrix(confusion, []),
               "classification_report": metrics.classification_report(confusion, []),
               "roc_curve": curves.roc_curve(points, []), "pr_curve": curves.pr_curve(points, [])}
    for name, report in reports.items():
        write_table(report, f"{run}/reports/{name}")
    return out


def evaluate_saved_model(spark: SparkSession, root: str, model_dir: str | None = None, version: str | None = None,
                         seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Load a saved version, rebuild its holdout by seed, report five metrics (and the class report).

    ``model_dir`` is a folder of versions that :func:`train_churn_model` adds to.  Without a ``version``, the newest
    one that a search chose for the current export and this seed is evaluated; only if there is none, one is trained.
    """
    store = model_dir or model_store.default_store(spark)

    def saved() -> Row | None:
        found = model_store.versions(spark, store)
        if version:
            return model_store.find_version(found.where(F.col("model_version") == version))
        return model_store.find_version(found.where((F.col("data_hash") == _data_hash(spark, root)) & F.col("cv_f1").isNotNull()
                                                    & (F.col("random_state") == seed)))

    row = saved()
    if row is None and version:
        raise ValueError(f"no version {version!r} in {store}")
    if row is None:
        train_churn_model(spark, root, seed=seed, out_dir=store)
        row = saved()
    holdout = split_rows(spark, root, row["random_state"]).filter(F.col("split") == "holdout")
    scored = materialize(tr.score(model_store.load_model(store, row), holdout, [S.LABEL]))
    q = _holdout_quality(scored)
    report = spark.createDataFrame([(row["model_version"], q["f1"], q["accuracy"], q["precision"], q["recall"], q["roc_auc"])],
                                   "model_version string, test_f1 double, test_accuracy double, test_precision double, "
                                   "test_recall double, test_roc_auc double")
    out_dir = out_dir or run_folder(spark, "evaluation")
    cls = metrics.classification_report(metrics.confusion_counts(scored, []), [])
    write_table(cls, f"{out_dir}/classification_report")
    return written(report, f"{out_dir}/evaluation_report")


__all__ = ["fit_classifier", "score_table", "risk_tier_slice", "feature_importance", "shap_values",
           "shap_importance", "grid_search_cv", "learning_curve", "trained_version", "train_churn_model", "evaluate_saved_model"]
