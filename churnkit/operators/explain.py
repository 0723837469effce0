"""Leave-one-out attribution, top contributions and display-ready drivers.

For each raw feature with a training mean, the feature is set to its mean,
the derived features are recomputed and the row is rescored; the contribution
is the drop in probability.  With an expression scorer all variants are one
projection per row (no explode, no shuffle).  Means are a handful of numbers
read from one registry row and inlined as literals.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.numeric import round_half_even
from churnkit.operators.features import derived_columns
from churnkit.operators.scoring import Scorer

CONTRIB_TYPE = "array<struct<feature:string,value:double,contribution:double>>"


def feature_columns(raw: dict[str, Column]) -> dict[str, Column]:
    """The 16 feature expressions from 13 raw ones."""
    return {**raw, **derived_columns(raw)}


def raw_as_double(features: list[str] = S.RAW_FEATURES) -> dict[str, Column]:
    return {f: F.col(f).cast("double") for f in features}


def contributions_array(raw: dict[str, Column], means: dict, scorer: Scorer,
                        features: list[str] = S.RAW_FEATURES) -> Column:
    """Array of (feature, value, contribution) for every raw feature with a mean, in raw order.

    ``means`` maps features to numbers (inlined as literals) or to Columns (for
    means that vary by row, such as the serving version's); a null mean skips the feature.
    """
    p = scorer(feature_columns(raw))
    entries = []
    for f in features:
        mean = means.get(f)
        if mean is None:
            continue
        mean_col = mean if isinstance(mean, Column) else F.lit(float(mean))
        variant = dict(raw)
        variant[f] = mean_col
        p2 = scorer(feature_columns(variant))
        entry = F.struct(F.lit(f).alias("feature"), raw[f].alias("value"), (p - p2).alias("contribution"))
        entries.append(F.when(mean_col.isNotNull(), entry) if isinstance(mean, Column) else entry)
    if not entries:
        return F.array().cast(CONTRIB_TYPE)
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def explain_with_model(df: DataFrame, model: PipelineModel, means: dict[str, float],
                       features: list[str] = S.RAW_FEATURES) -> DataFrame:
    """``df`` with a fitted model's ``churn_probability`` and the ``feature_contributions`` behind it.

    The model scores each row once as it is and once per raw feature with a mean, with the feature set to
    its mean and the derived features computed again.  All of it stays in the row's own task: nothing is exploded
    or shuffled.  The columns the model adds do not reach the result.
    """
    whole, raw = F.struct(*df.columns), raw_as_double(features)
    rows = df.select(whole.alias("__row"), F.struct(*[c.alias(f) for f, c in raw.items()]).alias("__raw_features"))
    probability = vector_to_array(F.col("__probability"))[1]
    replaced = [None, *[f for f in features if means.get(f) is not None]]
    for feature in replaced:
        values = {f: F.lit(float(means[f])) if f == feature else F.col("__raw_features")[f] for f in features}
        variant = rows.select("*", *[c.alias(f) for f, c in feature_columns(values).items()])
        rows = model.transform(variant).select(*rows.columns, probability.alias(f"__p_{feature or 'whole'}"))
    entries = [F.struct(F.lit(f).alias("feature"), F.col("__raw_features")[f].alias("value"),
                        (F.col("__p_whole") - F.col(f"__p_{f}")).alias("contribution")) for f in replaced[1:]]
    contributions = F.array(*entries) if entries else F.array().cast(CONTRIB_TYPE)
    return rows.select("__row.*", F.col("__p_whole").alias("churn_probability"),
                       top_contributions(contributions, features=features).alias("feature_contributions"))


def top_contributions(contribs: Column, min_abs: float = S.CONTRIBUTION_MIN_ABS,
                      digits: int = S.CONTRIBUTION_DIGITS, top_k: int = S.CONTRIBUTION_TOP_K,
                      features: list[str] = S.RAW_FEATURES) -> Column:
    """Keep |c| > min_abs (unrounded), round, order by |rounded| descending with ties in raw order, keep top_k."""
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    kept = F.filter(contribs, lambda e: F.abs(e["contribution"]) > min_abs)
    keyed = F.transform(kept, lambda e: F.struct(
        (-F.abs(round_half_even(e["contribution"], digits))).alias("k1"),
        order[e["feature"]].alias("k2"),
        e["feature"].alias("feature"), e["value"].alias("value"),
        round_half_even(e["contribution"], digits).alias("contribution")))
    ordered = F.slice(F.sort_array(keyed), 1, top_k)
    return F.transform(ordered, lambda e: F.struct(e["feature"].alias("feature"), e["value"].alias("value"),
                                                   e["contribution"].alias("contribution"))).cast(CONTRIB_TYPE)


def top_feature(contributions: Column) -> Column:
    """The feature of the first contribution, 'N/A' in an empty list."""
    return F.coalesce(F.get(contributions, F.lit(0))["feature"], F.lit("N/A"))


def shortest_number(v: Column) -> Column:
    """12.0 as '12', 2.5 as '2.5'."""
    return F.when(v == F.rint(v), v.cast("bigint").cast("string")).otherwise(v.cast("string"))


def value_label(feature: Column, value: Column) -> Column:
    """Display text of a raw feature's value."""
    expr = F.when(feature == "monthly_charges", F.concat(F.lit("$"), F.floor(value + 0.5).cast("string"))) \
        .when(feature == "tenure_months", F.concat(shortest_number(value), F.lit(" mo"))) \
        .when(feature == "age", F.concat(shortest_number(value), F.lit(" yrs")))
    for f, labels in S.VALUE_LABELS.items():
        for code, text in labels.items():
            expr = expr.when((feature == f) & (value == float(code)), F.lit(text))
    return expr.otherwise(shortest_number(value))


def feature_label(feature: Column) -> Column:
    mapping = F.create_map(*[x for f, lbl in S.FEATURE_LABELS.items() for x in (F.lit(f), F.lit(lbl))])
    return F.coalesce(mapping[feature], feature)


def key_drivers(df: DataFrame, keys: list[str], contribs_col: str = "feature_contributions",
                count: int = S.KEY_DRIVER_COUNT) -> DataFrame:
    """The first ``count`` contributions of each row with rank, labels, direction and bar size."""
    max_abs = F.array_max(F.transform(F.col(contribs_col), lambda e: F.abs(e["contribution"])))
    exploded = df.select(*keys, max_abs.alias("__max"),
                         F.posexplode(F.slice(F.col(contribs_col), 1, count)).alias("__i", "__e"))
    c = F.col("__e.contribution")
    return exploded.select(
        *keys, (F.col("__i") + 1).cast("long").alias("rank"), F.col("__e.feature").alias("feature"),
        feature_label(F.col("__e.feature")).alias("label"),
        value_label(F.col("__e.feature"), F.col("__e.value")).alias("value_label"),
        F.when(c > 0, F.lit("Churn")).otherwise(F.lit("Retain")).alias("direction"),
        c.alias("contribution"),
        F.least(F.lit(100.0) * F.abs(c) / F.col("__max"), F.lit(100.0)).alias("bar_pct"))
