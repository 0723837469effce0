"""Scorers: functions from feature expressions to a class-1 probability expression.

A scorer takes a mapping of the 16 feature names to Column expressions and
returns the probability as a Column, so scoring, leave-one-out attribution
and streaming all stay JVM-side projections.  :func:`fixed_probability` is the
project's fixed logistic scorer, useful as a stand-in model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Scorer = Callable[[dict], Column]


def _flag(cond: Column) -> Column:
    return cond.cast("double")


def fixed_logit(c: dict) -> Column:
    """Log-odds of the fixed logistic scorer."""
    return (F.lit(-1.5)
            + 1.8 * _flag(c["contract_type"] == 0) - 1.2 * _flag(c["contract_type"] == 2)
            + 0.018 * c["monthly_charges"] - 0.05 * c["tenure_months"]
            + 0.9 * _flag(c["internet_service"] == 2) - 0.7 * c["online_security"] - 0.6 * c["tech_support"]
            + 0.7 * _flag(c["payment_method"] == 2) + 0.35 * c["paperless_billing"]
            - 0.4 * c["partner"] - 0.35 * c["dependents"] + 0.25 * c["num_tickets"]
            + 0.2 * c["senior_citizen"])


def fixed_probability(c: dict) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-fixed_logit(c)))


def predicted_class(probability: Column, threshold: float = 0.5) -> Column:
    """1 when the probability exceeds the threshold, else 0."""
    return (probability > threshold).cast("long")
