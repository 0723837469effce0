"""Scoring monthly populations with the fixed scorer and explaining each prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.numeric import is_missing
from churnkit.operators import explain
from churnkit.operators.scoring import fixed_probability, predicted_class
from churnkit.plans.registry import means_of, version_row
from churnkit.session import run_folder
from churnkit.sources.tables import read_table, written

KEYS = ["batch_month", "subscriber_id"]


def eligible_batches(spark: SparkSession, root: str, batch_month: str | None = None) -> DataFrame:
    """Scoring rows with all 13 features present and not NaN, one per (batch_month, subscriber_id)."""
    df = read_table(spark, root, "scoring_batches")
    if batch_month is not None:
        df = df.filter(F.col("batch_month") == batch_month)
    complete = None
    for f in S.RAW_FEATURES:
        ok = ~is_missing(F.col(f), f in S.DOUBLE_FEATURES or dict(df.dtypes)[f] == "double")
        complete = ok if complete is None else complete & ok
    # Rows equal in the key are copies, so one per key is kept (partial aggregation absorbs hot keys).
    return df.filter(complete).dropDuplicates(KEYS)


def _scored(df: DataFrame, means: dict[str, float]) -> DataFrame:
    raw = explain.raw_as_double()
    cols = explain.feature_columns(raw)
    p = fixed_probability(cols)
    return df.select(*KEYS, *[raw[f].alias(f) for f in S.RAW_FEATURES],
                     p.alias("churn_probability"),
                     explain.contributions_array(raw, means, fixed_probability).alias("__all"))


def leave_one_out_contributions(spark: SparkSession, root: str, batch_month: str | None = None,
                                version: str | None = None) -> DataFrame:
    means = means_of(version_row(spark, root, version))
    scored = _scored(eligible_batches(spark, root, batch_month), means)
    return scored.select(*KEYS, F.inline("__all")).select(*KEYS, "feature", "value", "contribution")


def top_contributions(spark: SparkSession, root: str, batch_month: str | None = None,
                      version: str | None = None) -> DataFrame:
    means = means_of(version_row(spark, root, version))
    scored = _scored(eligible_batches(spark, root, batch_month), means)
    top = explain.top_contributions(F.col("__all"))
    return scored.select(*KEYS, top.alias("contributions")).select(
        *KEYS, "contributions", F.size("contributions").cast("long").alias("n_contributions"),
        explain.top_feature(F.col("contributions")).alias("top_feature"))


def explained_batches(spark: SparkSession, root: str, batch_month: str | None = None,
                      version: str | None = None) -> DataFrame:
    """Class, probability, baseline churn rate and top contributions of every complete scoring row."""
    row = version_row(spark, root, version)
    means = means_of(row)
    baseline = row["churn_rate"]
    if baseline is None or baseline != baseline:
        baseline = S.DEFAULT_BASELINE_CHURN_RATE
    scored = _scored(eligible_batches(spark, root, batch_month), means)
    return scored.select(
        *KEYS, predicted_class(F.col("churn_probability")).alias("churn_prediction"), "churn_probability",
        F.lit(float(baseline)).alias("churn_rate_baseline"),
        explain.top_contributions(F.col("__all")).alias("feature_contributions"))


def predict_explained_batch(spark: SparkSession, root: str, batch_month: str | None = None,
                            version: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score and explain the monthly populations and write them to ``<out_dir>/scored_batches`` by month."""
    return written(explained_batches(spark, root, batch_month, version),
                   f"{out_dir or run_folder(spark, 'scored')}/scored_batches", partition_by=["batch_month"])


def key_drivers(spark: SparkSession, root: str, batch_month: str | None = None,
                version: str | None = None) -> DataFrame:
    return explain.key_drivers(explained_batches(spark, root, batch_month, version), KEYS)


def top_driver_counts(spark: SparkSession, root: str, batch_month: str | None = None,
                      version: str | None = None) -> DataFrame:
    top = top_contributions(spark, root, batch_month, version)
    counts = top.groupBy("batch_month", "top_feature").agg(F.count(F.lit(1)).alias("subscribers"))
    # At most one row per feature and month: a bounded table, so that customers are explained only once.
    total = F.sum("subscribers").over(Window.partitionBy("batch_month"))
    return counts.select("batch_month", "top_feature", "subscribers", (F.col("subscribers") / total.cast("double")).alias("share"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above, latest version, every month.
def _logit_sql(c: dict) -> str:
    return (f"(-1.5 + 1.8 * CAST({c['contract_type']} = 0 AS DOUBLE) - 1.2 * CAST({c['contract_type']} = 2 AS DOUBLE)"
            f" + 0.018 * {c['monthly_charges']} - 0.05 * {c['tenure_months']}"
            f" + 0.9 * CAST({c['internet_service']} = 2 AS DOUBLE) - 0.7 * {c['online_security']}"
            f" - 0.6 * {c['tech_support']} + 0.7 * CAST({c['payment_method']} = 2 AS DOUBLE)"
            f" + 0.35 * {c['paperless_billing']} - 0.4 * {c['partner']} - 0.35 * {c['dependents']}"
            f" + 0.25 * {c['num_tickets']} + 0.2 * {c['senior_citizen']})")


def _probability_sql(raw: dict) -> str:
    c = dict(raw)
    c["senior_citizen"] = f"CAST({raw['age']} >= 65 AS DOUBLE)"
    return f"(1.0 / (1.0 + exp(-{_logit_sql(c)})))"


_RAW = {f: f"x.{f}" for f in S.RAW_FEATURES}
_VARIANTS = " UNION ALL ".join(
    f"SELECT x.batch_month, x.subscriber_id, '{f}' AS feature, {i} AS ord, x.{f} AS value, "
    f"{_probability_sql(_RAW)} - {_probability_sql({**_RAW, f: 'm.mean'})} AS contribution "
    f"FROM x JOIN means m ON m.feature = '{f}'"
    for i, f in enumerate(S.RAW_FEATURES))

LEAVE_ONE_OUT_SQL = f"""
WITH v AS (SELECT * FROM model_registry ORDER BY registered_at DESC, model_version DESC LIMIT 1),
means AS (SELECT m.feature, m.mean FROM (SELECT unnest(feature_means) AS m FROM v) WHERE m.mean IS NOT NULL),
x AS (SELECT DISTINCT ON (batch_month, subscriber_id) batch_month, subscriber_id,
             {", ".join(f"{f}::DOUBLE AS {f}" for f in S.RAW_FEATURES)}
      FROM scoring_batches
      WHERE {" AND ".join(f"{f} IS NOT NULL" for f in S.RAW_FEATURES)} AND NOT isnan(monthly_charges)),
c AS ({_VARIANTS})
SELECT batch_month, subscriber_id, feature, value, contribution FROM c
"""

TOP_CONTRIBUTIONS_SQL = f"""
WITH v AS (SELECT * FROM model_registry ORDER BY registered_at DESC, model_version DESC LIMIT 1),
means AS (SELECT m.feature, m.mean FROM (SELECT unnest(feature_means) AS m FROM v) WHERE m.mean IS NOT NULL),
x AS (SELECT DISTINCT ON (batch_month, subscriber_id) batch_month, subscriber_id,
             {", ".join(f"{f}::DOUBLE AS {f}" for f in S.RAW_FEATURES)}
      FROM scoring_batches
      WHERE {" AND ".join(f"{f} IS NOT NULL" for f in S.RAW_FEATURES)} AND NOT isnan(monthly_charges)),
c AS ({_VARIANTS}),
k AS (SELECT *, round_even(contribution * 10000, 0) / 10000 AS rounded FROM c WHERE abs(contribution) > 0.003),
l AS (SELECT batch_month, subscriber_id,
             list(struct_pack(feature := feature, value := value, contribution := rounded)
                  ORDER BY abs(rounded) DESC, ord)[1:8] AS contributions
      FROM k GROUP BY batch_month, subscriber_id)
SELECT x.batch_month, x.subscriber_id, coalesce(l.contributions, []) AS contributions,
       CAST(len(coalesce(l.contributions, [])) AS BIGINT) AS n_contributions,
       coalesce(l.contributions[1].feature, 'N/A') AS top_feature
FROM x LEFT JOIN l USING (batch_month, subscriber_id)
"""
