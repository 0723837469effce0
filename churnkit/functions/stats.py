"""Tail probabilities for drift tests, as vectorized pandas UDFs.

They run on aggregated rows (one per feature and group), never per data row.
Implemented from the standard series and continued-fraction forms, since no
statistics library is assumed.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_sf(x: float) -> float:
    """Upper tail of the standard normal distribution."""
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def _gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    n = a
    for _ in range(100000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cont_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: float) -> float:
    """Upper tail of the chi-square distribution: the regularized upper incomplete gamma Q(dof/2, stat/2)."""
    if stat is None or dof is None or math.isnan(stat) or dof <= 0:
        return float("nan")
    if stat <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    if x < a + 1.0:
        return max(0.0, min(1.0, 1.0 - _gamma_series(a, x)))
    return max(0.0, min(1.0, _gamma_cont_fraction(a, x)))


def kolmogorov_sf(lam: float) -> float:
    """Q(L) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 L^2); 1 at L = 0, clipped to [0, 1].

    For small L the equivalent theta-function form converges faster and is used instead.
    """
    if lam is None or math.isnan(lam):
        return float("nan")
    if lam <= 0:
        return 1.0
    if lam < 1.18:
        y = math.exp(-(math.pi ** 2) / (8.0 * lam * lam))
        s = sum(y ** ((2 * k - 1) ** 2) for k in range(1, 50))
        value = 1.0 - math.sqrt(2.0 * math.pi) / lam * s
    else:
        value = 2.0 * sum((-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam) for k in range(1, 101))
    return max(0.0, min(1.0, value))


def _vectorize(fn, *series: pd.Series) -> pd.Series:
    out = [None if any(v is None or (isinstance(v, float) and np.isnan(v)) for v in vals) else fn(*vals)
           for vals in zip(*series)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorize(lambda s, d: chi2_sf(float(s), float(d)), stat, dof)


@F.pandas_udf(T.DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return _vectorize(lambda v: min(1.0, 2.0 * normal_sf(abs(float(v)))), z)


@F.pandas_udf(T.DoubleType())
def kolmogorov_sf_udf(lam: pd.Series) -> pd.Series:
    return _vectorize(lambda v: kolmogorov_sf(float(v)), lam)
