"""Quality of registered model versions from their scored holdout rows, and the release gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import curves, metrics
from churnkit.session import materialize, run_folder
from churnkit.sources.tables import read_table, write_table, written

GROUPS = ["model_version", "split"]


def holdout_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holdout_scores")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    counts = metrics.confusion_counts(holdout_scores(spark, root), GROUPS)
    return metrics.confusion_matrix(counts, GROUPS)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_metrics(metrics.confusion_counts(holdout_scores(spark, root), GROUPS), GROUPS)


def probability_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.probability_metrics(holdout_scores(spark, root), GROUPS)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(metrics.confusion_counts(holdout_scores(spark, root), GROUPS), GROUPS)


def probability_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return metrics.probability_histogram(holdout_scores(spark, root), GROUPS, bins=bins)


def score_points(df: DataFrame) -> DataFrame:
    """Distinct scores per (version, split) with running counts, computed once for the curve jobs."""
    return materialize(curves.score_points(df, GROUPS))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return curves.roc_curve(score_points(holdout_scores(spark, root)), GROUPS)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return curves.roc_auc(score_points(holdout_scores(spark, root)), GROUPS)


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return curves.pr_curve(score_points(holdout_scores(spark, root)), GROUPS)


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return curves.average_precision(score_points(holdout_scores(spark, root)), GROUPS)


def _split_quality(df: DataFrame) -> DataFrame:
    cls = metrics.classification_metrics(metrics.confusion_counts(df, GROUPS), GROUPS)
    auc = curves.roc_auc(score_points(df), GROUPS)
    return cls.join(auc, GROUPS)


def overfit_gap(spark: SparkSession, root: str) -> DataFrame:
    quality = _split_quality(holdout_scores(spark, root))
    train = quality.filter(F.col("split") == "train")
    validation = quality.filter(F.col("split") == "validation")
    return metrics.overfit_gap(train, validation, ["model_version"])


def evaluation_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The five holdout metrics of every version's validation rows."""
    val = holdout_scores(spark, root).filter(F.col("split") == "validation")
    q = _split_quality(val)
    report = q.select("model_version", "n", F.col("f1").alias("test_f1"), F.col("accuracy").alias("test_accuracy"),
                      F.col("precision").alias("test_precision"), F.col("recall").alias("test_recall"),
                      F.col("roc_auc").alias("test_roc_auc"))
    return written(report, f"{out_dir or run_folder(spark, 'evaluation')}/evaluation_report")


def risk_tier(probability) -> F.Column:
    """High, Medium or Low by the probability thresholds of :data:`churnkit.schema.RISK_TIERS`."""
    expr = None
    for name, low, _ in S.RISK_TIERS[:-1]:
        expr = F.when(probability >= low, F.lit(name)) if expr is None else expr.when(probability >= low, F.lit(name))
    return expr.otherwise(F.lit(S.RISK_TIERS[-1][0]))


def tier_action(tier) -> F.Column:
    expr = None
    for name, _, action in S.RISK_TIERS:
        expr = F.when(tier == name, F.lit(action)) if expr is None else expr.when(tier == name, F.lit(action))
    return expr


def risk_tier_outcomes(spark: SparkSession, root: str) -> DataFrame:
    val = holdout_scores(spark, root).filter(F.col("split") == "validation")
    tiered = val.withColumn("tier", risk_tier(F.col("churn_probability")))
    out = tiered.groupBy("model_version", "tier").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn_prediction") == 1).alias("predicted_churn"),
        F.count_if(F.col("churn") == 1).alias("churned"))
    return out.select("model_version", "tier", tier_action(F.col("tier")).alias("action"),
                      "customers", "predicted_churn", "churned")


class GateRefused(RuntimeError):
    """The candidate version's holdout F1 is below the gate."""


def promote_version(spark: SparkSession, root: str, min_f1: float = S.MIN_F1,
                    out_dir: str | None = None, raise_on_refusal: bool = False) -> DataFrame:
    """Gate every registered version on validation F1; mark the newest as candidate and the newest
    passing one as current.  The candidate's decision is appended to ``<out_dir>/promotions``."""
    out_dir = out_dir or run_folder(spark, "promotion")
    registry = read_table(spark, root, "model_registry").select("model_version", "registered_at")
    val = holdout_scores(spark, root).filter(F.col("split") == "validation")
    counts = metrics.confusion_counts(val, ["model_version"])
    f1 = counts.select("model_version", metrics.f1_expr(*(F.col(c).cast("double") for c in ("tp", "fp", "fn")))
                       .alias("val_f1"))
    # The registry is one row per version: a small table, ordered in a single window.
    joined = registry.join(f1, "model_version", "left").withColumn(
        "passed", F.coalesce(F.col("val_f1") >= F.lit(min_f1), F.lit(False)))
    newest = Window.orderBy(F.col("registered_at").desc(), F.col("model_version").desc())
    newest_passed = Window.partitionBy("passed").orderBy(F.col("registered_at").desc(), F.col("model_version").desc())
    out = joined.select(
        "model_version", "registered_at", "val_f1", "passed",
        (F.row_number().over(newest) == 1).alias("is_candidate"),
        (F.col("passed") & (F.row_number().over(newest_passed) == 1)).alias("is_current"))
    out = written(out, f"{run_folder(spark, 'promotion')}/gated")
    decision = out.filter("is_candidate").select(
        "model_version", "val_f1", "passed", F.lit(min_f1).alias("min_f1"), F.current_timestamp().alias("decided_at"))
    write_table(decision, f"{out_dir}/promotions", mode="append")
    candidate = decision.first()
    if raise_on_refusal and candidate and not candidate["passed"]:
        raise GateRefused(f"version {candidate['model_version']} has F1 {candidate['val_f1']} < {min_f1}")
    return out


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
CONFUSION_MATRIX_SQL = """
WITH g AS (SELECT DISTINCT model_version, split FROM holdout_scores),
c AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT g.model_version, g.split, CAST(c.actual AS BIGINT) AS actual, CAST(c.predicted AS BIGINT) AS predicted,
       (SELECT count(*) FROM holdout_scores h WHERE h.model_version = g.model_version AND h.split = g.split
          AND h.churn = c.actual AND h.churn_prediction = c.predicted) AS rows
FROM g, c
"""

_COUNTS_SQL = """
SELECT model_version, split, count(*) AS n,
       count(*) FILTER (WHERE churn = 1 AND churn_prediction = 1)::DOUBLE AS tp,
       count(*) FILTER (WHERE churn = 0 AND churn_prediction = 1)::DOUBLE AS fp,
       count(*) FILTER (WHERE churn = 1 AND churn_prediction = 0)::DOUBLE AS fn,
       count(*) FILTER (WHERE churn = 0 AND churn_prediction = 0)::DOUBLE AS tn
FROM holdout_scores GROUP BY model_version, split
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
m AS (SELECT *, ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n::DOUBLE * n) AS pe FROM c)
SELECT model_version, split, n, (tp + tn) / n AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END)
         / CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN 2.0 ELSE 1.0 END AS balanced_accuracy,
       coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
       CASE WHEN pe = 1 THEN NULL ELSE ((tp + tn) / n - pe) / (1 - pe) END AS cohen_kappa
FROM m
"""

PROBABILITY_METRICS_SQL = """
SELECT model_version, split, count(*) AS n, avg(pow(churn_probability - churn, 2)) AS brier_score,
       -avg(churn * ln(least(greatest(churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
            + (1 - churn) * ln(1 - least(greatest(churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16)))
         AS log_loss
FROM holdout_scores GROUP BY model_version, split
"""

ROC_AUC_SQL = """
WITH p AS (SELECT model_version, split, churn_probability AS t,
                  count(*) FILTER (WHERE churn = 1) AS pos, count(*) FILTER (WHERE churn = 0) AS neg
           FROM holdout_scores GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER (PARTITION BY model_version, split ORDER BY t DESC) - pos AS above,
             sum(pos) OVER (PARTITION BY model_version, split) AS P, sum(neg) OVER (PARTITION BY model_version, split) AS N
      FROM p)
SELECT model_version, split, sum(neg * (above + pos / 2.0)) / nullif(max(P) * max(N), 0)::DOUBLE AS roc_auc
FROM r GROUP BY model_version, split
"""

AVERAGE_PRECISION_SQL = """
WITH p AS (SELECT model_version, split, churn_probability AS t,
                  count(*) FILTER (WHERE churn = 1) AS pos, count(*) FILTER (WHERE churn = 0) AS neg
           FROM holdout_scores GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_version, split) AS P
      FROM p WINDOW w AS (PARTITION BY model_version, split ORDER BY t DESC))
SELECT model_version, split, CASE WHEN max(P) > 0 THEN sum(pos / P::DOUBLE * tp / (tp + fp)) END AS average_precision
FROM r GROUP BY model_version, split
"""

EVALUATION_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFICATION_METRICS_SQL}) WHERE split = 'validation'),
a AS (SELECT * FROM ({ROC_AUC_SQL}) WHERE split = 'validation')
SELECT c.model_version, c.n, c.f1 AS test_f1, c.accuracy AS test_accuracy, c.precision AS test_precision,
       c.recall AS test_recall, a.roc_auc AS test_roc_auc
FROM c JOIN a USING (model_version)
"""

RISK_TIER_OUTCOMES_SQL = """
SELECT model_version, tier,
       CASE tier WHEN 'High' THEN 'urgent action' WHEN 'Medium' THEN 'monitor' ELSE 'cross-sell' END AS action,
       count(*) AS customers, count(*) FILTER (WHERE churn_prediction = 1) AS predicted_churn,
       count(*) FILTER (WHERE churn = 1) AS churned
FROM (SELECT *, CASE WHEN churn_probability >= 0.6 THEN 'High' WHEN churn_probability >= 0.35 THEN 'Medium'
                     ELSE 'Low' END AS tier FROM holdout_scores WHERE split = 'validation')
GROUP BY model_version, tier
"""

OVERFIT_GAP_SQL = f"""
WITH q AS (SELECT c.model_version, c.split, c.f1, c.accuracy, a.roc_auc
           FROM ({CLASSIFICATION_METRICS_SQL}) c JOIN ({ROC_AUC_SQL}) a USING (model_version, split))
SELECT t.model_version, round_even((t.f1 - v.f1) * 10000, 0) / 10000 AS f1_gap,
       round_even((t.accuracy - v.accuracy) * 10000, 0) / 10000 AS accuracy_gap,
       round_even((t.roc_auc - v.roc_auc) * 10000, 0) / 10000 AS roc_auc_gap
FROM q t JOIN q v ON t.model_version = v.model_version AND t.split = 'train' AND v.split = 'validation'
"""

PROMOTE_VERSION_SQL = """
WITH f AS (SELECT model_version,
                  coalesce(2.0 * count(*) FILTER (WHERE churn = 1 AND churn_prediction = 1)
                    / nullif(2 * count(*) FILTER (WHERE churn = 1 AND churn_prediction = 1)
                             + count(*) FILTER (WHERE churn = 0 AND churn_prediction = 1)
                             + count(*) FILTER (WHERE churn = 1 AND churn_prediction = 0), 0), 0) AS val_f1
           FROM holdout_scores WHERE split = 'validation' GROUP BY model_version),
j AS (SELECT r.model_version, r.registered_at, f.val_f1, coalesce(f.val_f1 >= 0.72, false) AS passed
      FROM model_registry r LEFT JOIN f USING (model_version))
SELECT model_version, registered_at, val_f1, passed,
       row_number() OVER (ORDER BY registered_at DESC, model_version DESC) = 1 AS is_candidate,
       passed AND row_number() OVER (PARTITION BY passed ORDER BY registered_at DESC, model_version DESC) = 1 AS is_current
FROM j
"""

PROBABILITY_HISTOGRAM_SQL = """
WITH b AS (SELECT model_version, split, min(churn_probability) AS lo0, max(churn_probability) AS hi0
           FROM holdout_scores GROUP BY ALL),
e AS (SELECT model_version, split, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b),
bins AS (SELECT e.*, i AS bin, lo + (i - 1) * (hi - lo) / 50 AS bin_low, lo + i * (hi - lo) / 50 AS bin_high
         FROM e, range(1, 51) t(i))
SELECT bins.model_version, bins.split, CAST(bins.bin AS BIGINT) AS bin, bins.bin_low, bins.bin_high,
       (SELECT count(*) FROM holdout_scores h WHERE h.model_version = bins.model_version AND h.split = bins.split
          AND h.churn_probability >= bins.bin_low
          AND (h.churn_probability < bins.bin_high OR (bins.bin = 50 AND h.churn_probability <= bins.hi))) AS rows
FROM bins
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
k AS (SELECT *, tn + fn AS pred0, tn + fp AS act0, tp + fp AS pred1, tp + fn AS act1 FROM c),
m AS (SELECT *, coalesce(tn / nullif(pred0, 0), 0) AS p0, coalesce(tn / nullif(act0, 0), 0) AS r0,
             coalesce(tp / nullif(pred1, 0), 0) AS p1, coalesce(tp / nullif(act1, 0), 0) AS r1,
             (pred0 + act0 > 0) AS has0, (pred1 + act1 > 0) AS has1 FROM k),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             CAST(has0 AS INT) + CAST(has1 AS INT) AS nc FROM m)
SELECT model_version, split, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(act0 AS BIGINT) AS support FROM f WHERE has0
UNION ALL SELECT model_version, split, '1', p1, r1, f1, CAST(act1 AS BIGINT) FROM f WHERE has1
UNION ALL SELECT model_version, split, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT model_version, split, 'macro avg', (CASE WHEN has0 THEN p0 ELSE 0 END + CASE WHEN has1 THEN p1 ELSE 0 END) / nc,
                 (CASE WHEN has0 THEN r0 ELSE 0 END + CASE WHEN has1 THEN r1 ELSE 0 END) / nc,
                 (CASE WHEN has0 THEN f0 ELSE 0 END + CASE WHEN has1 THEN f1 ELSE 0 END) / nc, n FROM f
UNION ALL SELECT model_version, split, 'weighted avg', (p0 * act0 + p1 * act1) / n, (r0 * act0 + r1 * act1) / n,
                 (f0 * act0 + f1 * act1) / n, n FROM f
"""

ROC_CURVE_SQL = """
WITH p AS (SELECT model_version, split, churn_probability AS t,
                  count(*) FILTER (WHERE churn = 1) AS pos, count(*) FILTER (WHERE churn = 0) AS neg
           FROM holdout_scores GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS rk,
             count(*) OVER (PARTITION BY model_version, split) AS d,
             lead(pos) OVER w AS npos, lead(neg) OVER w AS nneg,
             sum(pos) OVER (PARTITION BY model_version, split) AS P, sum(neg) OVER (PARTITION BY model_version, split) AS N
      FROM p WINDOW w AS (PARTITION BY model_version, split ORDER BY t DESC)),
k AS (SELECT * FROM r WHERE rk = 1 OR rk = d OR NOT (pos = npos AND neg = nneg)),
n AS (SELECT model_version, split, row_number() OVER (PARTITION BY model_version, split ORDER BY t DESC) AS point,
             t AS threshold, tp, fp, P, N FROM k
      UNION ALL SELECT DISTINCT model_version, split, 0, 'Infinity'::DOUBLE, 0, 0, P, N FROM r)
SELECT model_version, split, CAST(point AS BIGINT) AS point, threshold,
       fp / nullif(N, 0)::DOUBLE AS fpr, tp / nullif(P, 0)::DOUBLE AS tpr
FROM n
"""

PR_CURVE_SQL = """
WITH p AS (SELECT model_version, split, churn_probability AS t,
                  count(*) FILTER (WHERE churn = 1) AS pos, count(*) FILTER (WHERE churn = 0) AS neg
           FROM holdout_scores GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model_version, split) AS P,
             row_number() OVER (PARTITION BY model_version, split ORDER BY t) - 1 AS point,
             count(*) OVER (PARTITION BY model_version, split) AS d
      FROM p WINDOW w AS (PARTITION BY model_version, split ORDER BY t DESC))
SELECT model_version, split, CAST(point AS BIGINT) AS point, t AS threshold, tp / (tp + fp)::DOUBLE AS precision,
       tp / nullif(P, 0)::DOUBLE AS recall FROM r
UNION ALL SELECT DISTINCT model_version, split, CAST(d AS BIGINT), NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE FROM r
"""
