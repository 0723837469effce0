"""Rounding, safe division and hashing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double half-to-even the way NumPy does: ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` and ``bround`` work on the decimal value and disagree
    with this on many doubles.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c).cast("double") * F.lit(scale)) / F.lit(scale)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_missing(c: Column | str, is_double: bool) -> Column:
    """Null, or NaN for a double column."""
    c = col_of(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the columns, salted with ``seed``; stable across runs and partitionings."""
    return F.xxhash64(F.lit(int(seed)), *[col_of(c) for c in cols])


def canonical_double(c: Column | str) -> Column:
    """A double with -0.0 folded into 0.0, so that equal values hash alike."""
    c = col_of(c).cast("double")
    return F.when(c == 0, F.lit(0.0)).otherwise(c)
