"""Schema contract and row rules for the labelled training table.

``validate`` checks the column set, casts every column to its declared type and
lists, per row, the rules it breaks as ``'<column>:<rule>'`` entries, one per
column at most: ``missing`` (null, NaN or text that is not a number),
``fraction`` (a non-whole value in an integer column) or ``domain`` (outside
its set or range).  All checks are projections; failing rows are split off by
a filter, so the work is one pass over the table with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schema as S


@dataclass
class TableContract:
    """Declared columns, their types and the row rules of a labelled table."""

    key_columns: list[str] = field(default_factory=lambda: ["subscriber_id", "extracted_at"])
    checked_columns: list[str] = field(default_factory=lambda: S.RAW_FEATURES + [S.LABEL])
    double_columns: set[str] = field(default_factory=lambda: set(S.DOUBLE_FEATURES))
    domain_sets: dict = field(default_factory=lambda: dict(S.DOMAIN_SETS))
    domain_ranges: dict = field(default_factory=lambda: dict(S.DOMAIN_RANGES))

    @property
    def columns(self) -> list[str]:
        return self.key_columns + self.checked_columns


CHURN_CONTRACT = TableContract()


class SchemaError(ValueError):
    """The table's column set breaks the contract."""


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Fail naming the sorted missing columns."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise SchemaError(f"missing required columns: {missing}")


def reject_extra_columns(df: DataFrame, allowed: list[str]) -> None:
    """Fail naming the sorted columns the contract does not declare."""
    extra = sorted(set(df.columns) - set(allowed))
    if extra:
        raise SchemaError(f"undeclared columns: {extra}")


def _as_double(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.trim(c).try_cast("double")
    return c.cast("double")


def _rule_failure(name: str, value: Column, contract: TableContract) -> Column:
    """The failure entry of one column, or null when it passes."""
    is_missing = value.isNull() | F.isnan(value)
    checks = []
    if name not in contract.double_columns:
        checks.append((value != F.rint(value), "fraction"))
    in_domain = F.lit(True)
    if name in contract.domain_sets:
        in_domain = value.isin([float(v) for v in contract.domain_sets[name]])
    if name in contract.domain_ranges:
        lo, hi, lo_inc, hi_inc = contract.domain_ranges[name]
        lo_ok = value >= lo if lo_inc else value > lo
        hi_ok = value <= hi if hi_inc else value < hi
        in_domain = in_domain & lo_ok & hi_ok
    expr = F.when(is_missing, F.lit(f"{name}:missing"))
    for cond, rule in checks:
        expr = expr.when(cond, F.lit(f"{name}:{rule}"))
    return expr.when(~in_domain, F.lit(f"{name}:domain"))


def with_failures(df: DataFrame, contract: TableContract = CHURN_CONTRACT,
                  failures_col: str = "failures") -> DataFrame:
    """Check the column set, then add the array of broken rules and typed columns.

    Every checked column is read as a double first (text is cast, ``"30.0"``
    becomes 30), judged, and then cast to its declared type.
    """
    require_columns(df, contract.columns)
    reject_extra_columns(df, contract.columns)
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    as_double = {c: _as_double(F.col(c), dtypes[c]) for c in contract.checked_columns}
    entries = [_rule_failure(c, as_double[c], contract) for c in contract.checked_columns]
    failures = F.filter(F.array(*entries), lambda x: x.isNotNull())
    typed = [
        (as_double[c] if c in contract.double_columns else as_double[c].cast("long")).alias(c)
        for c in contract.checked_columns
    ]
    return df.select(*contract.key_columns, *typed, failures.alias(failures_col))


def validate(df: DataFrame, contract: TableContract = CHURN_CONTRACT) -> tuple[DataFrame, DataFrame]:
    """Split a table into (passing rows with declared types, failing rows with their rules)."""
    checked = with_failures(df, contract)
    passed = checked.filter(F.size("failures") == 0).drop("failures")
    failed = checked.filter(F.size("failures") > 0).select(*contract.key_columns, "failures")
    return passed, failed


def rule_violation_summary(failed: DataFrame, total_rows: Column | int,
                           failures_col: str = "failures") -> DataFrame:
    """Rows breaking each (column, rule): one partial-aggregated pass over the failures."""
    exploded = failed.select(F.explode(failures_col).alias("entry"))
    parts = F.split("entry", ":")
    counts = exploded.groupBy(parts.getItem(0).alias("column_name"), parts.getItem(1).alias("rule")) \
        .agg(F.count(F.lit(1)).alias("failing_rows"))
    total = total_rows if isinstance(total_rows, Column) else F.lit(int(total_rows))
    return counts.withColumn("share", F.col("failing_rows") / total.cast("double"))
