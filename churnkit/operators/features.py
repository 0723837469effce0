"""Derived features, scaling and the model input layout.

All of these are projections that stay inside whole-stage code generation.
The scaler's statistics come from one global aggregate whose result is a
single row, so applying it is a cross join with a one-row table (a broadcast
of bounded size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.numeric import round_half_even


def senior_citizen(age: Column) -> Column:
    """1 when age >= 65, else 0; null age gives null."""
    return (age >= 65).cast("long")


def total_charges(tenure: Column, monthly: Column) -> Column:
    """tenure * monthly charges, rounded half-to-even to 2 places."""
    return round_half_even(tenure.cast("double") * monthly.cast("double"), 2)


def ticket_rate(tickets: Column, tenure: Column) -> Column:
    """tickets / max(tenure, 1) * 12, divided first, rounded half-to-even to 4 places."""
    tenure_d = tenure.cast("double")
    floor_one = F.when(tenure_d < 1, F.lit(1.0)).otherwise(tenure_d)
    return round_half_even(tickets.cast("double") / floor_one * F.lit(12.0), 4)


def derived_columns(cols: dict[str, Column]) -> dict[str, Column]:
    """The three derived features from raw feature expressions."""
    return {
        "senior_citizen": senior_citizen(cols["age"]),
        "total_charges": total_charges(cols["tenure_months"], cols["monthly_charges"]),
        "ticket_rate": ticket_rate(cols["num_tickets"], cols["tenure_months"]),
    }


def engineer_features(df: DataFrame) -> DataFrame:
    """Append senior_citizen, total_charges and ticket_rate; nulls propagate."""
    derived = derived_columns({c: F.col(c) for c in ("age", "tenure_months", "monthly_charges", "num_tickets")})
    return df.withColumns(derived)


def select_features(df: DataFrame, keys: list[str], label: str | None = S.LABEL) -> DataFrame:
    """Keys, the 16 features in table order, and the label as a long."""
    cols = [*keys, *S.TABLE_FEATURES]
    if label:
        return df.select(*cols, F.col(label).cast("long").alias(label))
    return df.select(*cols)


def scaler_statistics(df: DataFrame, columns: list[str] = S.SCALED_FEATURES) -> DataFrame:
    """One row: mean and population deviation per column, a zero deviation taken as 1."""
    aggs = []
    for c in columns:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"{c}__mean"))
        aggs.append(F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__sd"))
    stats = df.agg(*aggs)
    return stats.select(*[
        x for c in columns for x in (
            F.col(f"{c}__mean"),
            F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias(f"{c}__sd"),
        )
    ])


def apply_scaler(df: DataFrame, stats: DataFrame, columns: list[str] = S.SCALED_FEATURES,
                 suffix: str = "_z") -> DataFrame:
    """Add ``<column>_z`` = (value - mean) / deviation with statistics from ``scaler_statistics``."""
    joined = df.crossJoin(F.broadcast(stats))
    z = {f"{c}{suffix}": (F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__sd") for c in columns}
    return joined.withColumns(z).drop(*stats.columns)


def standard_scale(df: DataFrame, columns: list[str] = S.SCALED_FEATURES) -> DataFrame:
    """Z-score ``columns`` with the table's own mean and population deviation."""
    return apply_scaler(df, scaler_statistics(df, columns), columns)


def assemble_features(df: DataFrame, keys: list[str], label: str = S.LABEL) -> DataFrame:
    """Keys, ``features`` (16 doubles in model order), ``feature_names`` and ``label``.

    ``df`` must already hold the ``_z`` columns of :func:`apply_scaler`.
    """
    feats = F.array(*[F.col(c).cast("double") for c in S.MODEL_FEATURES])
    names = F.array(*[F.lit(n) for n in S.MODEL_FEATURES])
    return df.select(*keys, feats.alias("features"), names.alias("feature_names"),
                     F.col(label).cast("long").alias("label"))
