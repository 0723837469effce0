"""Jobs over the labelled training export: validation, features, splits and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import features as feat
from churnkit.operators import lineage, profile, splits, validation
from churnkit.session import run_folder
from churnkit.sources.tables import read_table, written

KEYS = ["subscriber_id", "extracted_at"]
SEED = 42
HOLDOUT_SHARE = 0.25
FOLDS = 5


def checked_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row with typed columns and its list of broken rules."""
    return validation.with_failures(read_table(spark, root, "subscriber_snapshots"))


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validated rows with the three derived features (repeats kept)."""
    passed = checked_snapshots(spark, root).filter(F.size("failures") == 0).drop("failures")
    return feat.engineer_features(passed)


def load_training_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the export, derive features, write the training table and the quarantined rows.

    Results go to ``out_dir``, by default a new folder below the session's checkpoint folder."""
    out_dir = out_dir or run_folder(spark, "training-table")
    rows = training_rows(spark, root).select(*KEYS, *S.RAW_FEATURES, S.LABEL, *S.DERIVED_FEATURES)
    validate_snapshots(spark, root, out_dir)
    return written(rows, f"{out_dir}/training_table")


def validate_snapshots(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the rows that break at least one rule, with the rules, in ``<out_dir>/quarantine``."""
    failed = checked_snapshots(spark, root).filter(F.size("failures") > 0).select(*KEYS, "failures")
    return written(failed, f"{out_dir or run_folder(spark, 'training-table')}/quarantine")


def snapshot_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each (column, rule), and their share of all snapshot rows."""
    checked = checked_snapshots(spark, root)
    total = checked.agg(F.count(F.lit(1)).alias("n"))
    exploded = checked.select(F.explode("failures").alias("entry"))
    parts = F.split("entry", ":")
    counts = exploded.groupBy(parts.getItem(0).alias("column_name"), parts.getItem(1).alias("rule")) \
        .agg(F.count(F.lit(1)).alias("failing_rows"))
    return counts.crossJoin(F.broadcast(total)).select(
        "column_name", "rule", "failing_rows", (F.col("failing_rows") / F.col("n").cast("double")).alias("share"))


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    """The three derived features of every scoring-batch row; nulls propagate, no rules."""
    batches = read_table(spark, root, "scoring_batches")
    return feat.engineer_features(batches).select("batch_month", "subscriber_id", *S.DERIVED_FEATURES)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, class counts, churn rate and class ratio of the training table."""
    def train_rows(n):
        return n - F.ceil(n.cast("double") * HOLDOUT_SHARE - 1e-9)
    return profile.class_balance(training_rows(spark, root), S.LABEL, train_rows,
                                 len(S.RAW_FEATURES), len(S.TABLE_FEATURES))


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary of the 16 features."""
    return profile.describe_features(training_rows(spark, root), S.TABLE_FEATURES)


def describe_features_approx(spark: SparkSession, root: str, relative_error: float = 0.001) -> DataFrame:
    """Summary of the 16 features with sketch quartiles."""
    return profile.describe_features(training_rows(spark, root), S.TABLE_FEATURES, approximate=True,
                                     relative_error=relative_error)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(training_rows(spark, root), S.TABLE_FEATURES)


def feature_means(spark: SparkSession, root: str) -> DataFrame:
    return profile.feature_means(training_rows(spark, root), S.RAW_FEATURES)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    scaled = feat.standard_scale(training_rows(spark, root))
    return scaled.select(*KEYS, *[f"{c}_z" for c in S.SCALED_FEATURES])


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    scaled = feat.standard_scale(training_rows(spark, root))
    return feat.assemble_features(scaled, KEYS)


def split_rows(spark: SparkSession, root: str, seed: int = SEED, holdout_share: float = HOLDOUT_SHARE,
               folds: int | None = FOLDS) -> DataFrame:
    """Training rows with ``split`` and, for training rows, ``fold``."""
    return splits.stratified_split(training_rows(spark, root), S.LABEL, holdout_share, seed, folds=folds)


def stratified_holdout_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return split_rows(spark, root, seed, folds=None).select(*KEYS, S.LABEL, "split")


def stratified_folds(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return split_rows(spark, root, seed).filter(F.col("split") == "train").select(*KEYS, S.LABEL, "fold")


def random_split(spark: SparkSession, root: str, seed: int = SEED, current_share: float = 0.25) -> DataFrame:
    return splits.random_split(training_rows(spark, root), current_share, seed).select(*KEYS, "side")


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return lineage.dataset_fingerprint(training_rows(spark, root))


def generate_customers(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """One seeded synthetic labelled subscriber per distinct subscriber of the export."""
    from churnkit.operators.synthetic import generate_customers as generate
    keys = read_table(spark, root, "subscriber_snapshots").select("subscriber_id").distinct()
    return generate(keys, "subscriber_id", seed)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
_RULES_SQL = """
    list_filter([
      CASE WHEN gender IS NULL THEN 'gender:missing' WHEN gender NOT IN (0, 1) THEN 'gender:domain' END,
      CASE WHEN age IS NULL THEN 'age:missing' WHEN NOT (age BETWEEN 18 AND 100) THEN 'age:domain' END,
      CASE WHEN partner IS NULL THEN 'partner:missing' WHEN partner NOT IN (0, 1) THEN 'partner:domain' END,
      CASE WHEN dependents IS NULL THEN 'dependents:missing' WHEN dependents NOT IN (0, 1) THEN 'dependents:domain' END,
      CASE WHEN tenure_months IS NULL THEN 'tenure_months:missing'
           WHEN NOT (tenure_months BETWEEN 0 AND 120) THEN 'tenure_months:domain' END,
      CASE WHEN monthly_charges IS NULL OR isnan(monthly_charges) THEN 'monthly_charges:missing'
           WHEN NOT (monthly_charges > 0 AND monthly_charges < 500) THEN 'monthly_charges:domain' END,
      CASE WHEN contract_type IS NULL THEN 'contract_type:missing'
           WHEN contract_type NOT IN (0, 1, 2) THEN 'contract_type:domain' END,
      CASE WHEN payment_method IS NULL THEN 'payment_method:missing'
           WHEN payment_method NOT IN (0, 1, 2, 3) THEN 'payment_method:domain' END,
      CASE WHEN paperless_billing IS NULL THEN 'paperless_billing:missing'
           WHEN paperless_billing NOT IN (0, 1) THEN 'paperless_billing:domain' END,
      CASE WHEN internet_service IS NULL THEN 'internet_service:missing'
           WHEN internet_service NOT IN (0, 1, 2) THEN 'internet_service:domain' END,
      CASE WHEN online_security IS NULL THEN 'online_security:missing'
           WHEN online_security NOT IN (0, 1) THEN 'online_security:domain' END,
      CASE WHEN tech_support IS NULL THEN 'tech_support:missing' WHEN tech_support NOT IN (0, 1) THEN 'tech_support:domain' END,
      CASE WHEN num_tickets IS NULL OR isnan(num_tickets) THEN 'num_tickets:missing'
           WHEN num_tickets <> round_even(num_tickets, 0) THEN 'num_tickets:fraction'
           WHEN NOT (num_tickets BETWEEN 0 AND 50) THEN 'num_tickets:domain' END,
      CASE WHEN churn IS NULL THEN 'churn:missing' WHEN churn NOT IN (0, 1) THEN 'churn:domain' END
    ], lambda x: x IS NOT NULL)"""

VALIDATE_SNAPSHOTS_SQL = f"""
SELECT subscriber_id, extracted_at, failures FROM (
  SELECT subscriber_id, extracted_at, {_RULES_SQL} AS failures FROM subscriber_snapshots
) WHERE len(failures) > 0
"""

TRAINING_ROWS_SQL = f"""
SELECT subscriber_id, extracted_at, gender, age, partner, dependents, tenure_months, monthly_charges,
       contract_type, payment_method, paperless_billing, internet_service, online_security, tech_support,
       CAST(num_tickets AS BIGINT) AS num_tickets, churn,
       CAST(age >= 65 AS BIGINT) AS senior_citizen,
       round_even(CAST(tenure_months AS DOUBLE) * monthly_charges * 100, 0) / 100 AS total_charges,
       round_even(num_tickets / (CASE WHEN tenure_months < 1 THEN 1.0 ELSE CAST(tenure_months AS DOUBLE) END) * 12 * 10000, 0) / 10000 AS ticket_rate
FROM (SELECT *, {_RULES_SQL} AS failures FROM subscriber_snapshots) WHERE len(failures) = 0
"""

SNAPSHOT_RULE_VIOLATIONS_SQL = f"""
WITH f AS (SELECT unnest(failures) AS entry FROM ({VALIDATE_SNAPSHOTS_SQL}))
SELECT split_part(entry, ':', 1) AS column_name, split_part(entry, ':', 2) AS rule,
       count(*) AS failing_rows,
       count(*) / (SELECT count(*) FROM subscriber_snapshots)::DOUBLE AS share
FROM f GROUP BY 1, 2
"""

DERIVE_FEATURES_SQL = """
SELECT batch_month, subscriber_id, CAST(age >= 65 AS BIGINT) AS senior_citizen,
       round_even(CAST(tenure_months AS DOUBLE) * monthly_charges * 100, 0) / 100 AS total_charges,
       round_even(num_tickets / (CASE WHEN tenure_months < 1 THEN 1.0 ELSE CAST(tenure_months AS DOUBLE) END) * 12 * 10000, 0) / 10000 AS ticket_rate
FROM scoring_batches
"""

CLASS_BALANCE_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL})
SELECT count(*) AS total_samples, count(*) - CAST(ceil(count(*) * 0.25) AS BIGINT) AS train_samples,
       CAST(13 AS BIGINT) AS n_features_raw, CAST(16 AS BIGINT) AS n_features_total,
       count(*) FILTER (WHERE churn = 0) AS class_0_count, count(*) FILTER (WHERE churn = 1) AS class_1_count,
       round_even(avg(churn) * 10000, 0) / 10000 AS churn_rate,
       round_even(count(*) FILTER (WHERE churn = 1) / nullif(count(*) FILTER (WHERE churn = 0), 0)::DOUBLE * 10000, 0)
         / 10000 AS class_balance_ratio
FROM t
"""

FEATURE_MEANS_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
l AS (UNPIVOT (SELECT gender::DOUBLE AS gender, age::DOUBLE AS age, partner::DOUBLE AS partner,
                      dependents::DOUBLE AS dependents, tenure_months::DOUBLE AS tenure_months,
                      monthly_charges::DOUBLE AS monthly_charges, contract_type::DOUBLE AS contract_type,
                      payment_method::DOUBLE AS payment_method, paperless_billing::DOUBLE AS paperless_billing,
                      internet_service::DOUBLE AS internet_service, online_security::DOUBLE AS online_security,
                      tech_support::DOUBLE AS tech_support, num_tickets::DOUBLE AS num_tickets FROM t)
      ON COLUMNS(*) INTO NAME feature VALUE v)
SELECT feature, round_even(avg(v) * 10000, 0) / 10000 AS mean FROM l GROUP BY feature
"""

DESCRIBE_FEATURES_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
l AS (UNPIVOT (SELECT gender::DOUBLE AS gender, age::DOUBLE AS age, partner::DOUBLE AS partner,
                      dependents::DOUBLE AS dependents, tenure_months::DOUBLE AS tenure_months,
                      monthly_charges::DOUBLE AS monthly_charges, contract_type::DOUBLE AS contract_type,
                      payment_method::DOUBLE AS payment_method, paperless_billing::DOUBLE AS paperless_billing,
                      internet_service::DOUBLE AS internet_service, online_security::DOUBLE AS online_security,
                      tech_support::DOUBLE AS tech_support, num_tickets::DOUBLE AS num_tickets,
                      senior_citizen::DOUBLE AS senior_citizen, total_charges, ticket_rate FROM t)
      ON COLUMNS(*) INTO NAME feature VALUE v)
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY feature
"""

STANDARD_SCALE_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(tenure_months) mt, stddev_pop(tenure_months) st,
             avg(monthly_charges) mm, stddev_pop(monthly_charges) sm, avg(total_charges) mc, stddev_pop(total_charges) sc,
             avg(ticket_rate) mr, stddev_pop(ticket_rate) sr FROM t)
SELECT subscriber_id, extracted_at,
       (age - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS age_z,
       (tenure_months - mt) / CASE WHEN st = 0 THEN 1 ELSE st END AS tenure_months_z,
       (monthly_charges - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS monthly_charges_z,
       (total_charges - mc) / CASE WHEN sc = 0 THEN 1 ELSE sc END AS total_charges_z,
       (ticket_rate - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS ticket_rate_z
FROM t, s
"""
