"""Where a model version's probabilities or classes can be trusted: calibration and customer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.cumulative import running_totals
from churnkit.operators import metrics
from churnkit.sources.tables import read_table

SPLITS = ["model_version", "split"]
CODED_FEATURES = ["gender", "partner", "dependents", "contract_type", "payment_method", "paperless_billing",
                  "internet_service", "online_security", "tech_support"]


def churn_probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted against observed churn in each tenth of the rows by predicted probability.

    Rows with the same probability share a tenth, so ties can leave one larger than others, or empty."""
    scores = read_table(spark, root, "holdout_scores").groupBy(*SPLITS, "churn_probability").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("churned"))
    ranked = running_totals(scores, SPLITS, "churn_probability", ["customers"])
    sized = ranked.join(scores.groupBy(*SPLITS).agg(F.sum("customers").alias("n")), SPLITS)
    p, rows = F.col("churn_probability"), F.sum("customers")
    return sized.groupBy(*SPLITS, F.expr("1 + 10 * (cum_customers - customers) div n").alias("decile")).agg(
        rows.alias("customers"), F.min(p).alias("min_probability"), F.max(p).alias("max_probability"),
        (F.sum(p * F.col("customers")) / rows).alias("mean_predicted"),
        (F.sum("churned") / rows).alias("observed_churn"))


def segment_performance(spark: SparkSession, root: str) -> DataFrame:
    """Validation quality of each model version per value of each coded customer feature.

    A customer's values are those of the latest export; they are null for a customer without one."""
    latest = read_table(spark, root, "subscriber_snapshots").groupBy("subscriber_id").agg(
        F.max_by(F.struct(*CODED_FEATURES), F.col("extracted_at")).alias("codes"))
    rows = read_table(spark, root, "holdout_scores").filter(F.col("split") == "validation")
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"codes.{f}").alias("value")) for f in CODED_FEATURES])
    segments = rows.join(latest, "subscriber_id", "left").select(
        "model_version", "churn", "churn_prediction", "churn_probability", F.inline(values))
    tp, fp, fn = (F.count_if((F.col("churn") == y) & (F.col("churn_prediction") == p)).cast("double")
                  for y, p in ((1, 1), (0, 1), (1, 0)))
    return segments.groupBy("model_version", "feature", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("churned"),
        F.avg("churn_probability").alias("mean_probability"), metrics.ratio_or_zero(tp, tp + fp).alias("precision"),
        metrics.ratio_or_zero(tp, tp + fn).alias("recall"), metrics.f1_expr(tp, fp, fn).alias("f1"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
CALIBRATION_SQL = """
SELECT model_version, split, 1 + (10 * (r - 1)) // n AS decile, count(*) AS customers,
       min(churn_probability) AS min_probability, max(churn_probability) AS max_probability,
       avg(churn_probability) AS mean_predicted, avg(churn) AS observed_churn
FROM (SELECT *, rank() OVER (PARTITION BY model_version, split ORDER BY churn_probability) AS r,
             count(*) OVER (PARTITION BY model_version, split) AS n FROM holdout_scores)
GROUP BY ALL
"""

SEGMENT_PERFORMANCE_SQL = f"""
WITH s AS (SELECT DISTINCT ON (subscriber_id) * FROM subscriber_snapshots ORDER BY subscriber_id, extracted_at DESC),
r AS (SELECT h.*, {", ".join("s." + f for f in CODED_FEATURES)}
      FROM holdout_scores h LEFT JOIN s USING (subscriber_id) WHERE split = 'validation'),
l AS ({" UNION ALL ".join(f"SELECT model_version, '{f}' AS feature, {f} AS value, churn, churn_prediction AS p, churn_probability FROM r" for f in CODED_FEATURES)})
SELECT model_version, feature, value, count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS churned,
       avg(churn_probability) AS mean_probability,
       coalesce(count(*) FILTER (WHERE churn = 1 AND p = 1) / nullif(count(*) FILTER (WHERE p = 1), 0), 0) AS precision,
       coalesce(count(*) FILTER (WHERE churn = 1 AND p = 1) / nullif(count(*) FILTER (WHERE churn = 1), 0), 0) AS recall,
       coalesce(2 * count(*) FILTER (WHERE churn = 1 AND p = 1)
                / nullif(count(*) FILTER (WHERE churn = 1) + count(*) FILTER (WHERE p = 1), 0), 0) AS f1
FROM l GROUP BY ALL
"""
