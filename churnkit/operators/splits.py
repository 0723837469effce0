"""Exact, reproducible train/holdout splits and cross-validation folds.

Sizes are exact (``ceil(share * n)`` held out, class quotas by largest
remainder) and the assignment depends only on the seed and row content.
Positions come from :func:`churnkit.operators.ranking.exact_positions`; the
per-class quotas are a handful of numbers computed on the driver from class
counts, and applied as a literal lookup.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ranking import exact_positions, stratum_counts


def holdout_size(n: int, share: float) -> int:
    return int(math.ceil(share * n - 1e-9))


def stratified_train_quotas(class_counts: dict, holdout_share: float) -> dict:
    """Training rows per class: floor of the proportional share, leftovers by largest remainder."""
    n = sum(class_counts.values())
    n_train = n - holdout_size(n, holdout_share)
    quotas, remainders = {}, []
    for c, n_c in class_counts.items():
        quotas[c], remainder = divmod(n_train * n_c, n) if n else (0, 0)
        remainders.append((remainder, c))
    short = n_train - sum(quotas.values())
    for _, c in sorted(remainders, key=lambda t: (-t[0], str(t[1])))[:max(short, 0)]:
        quotas[c] += 1
    return quotas


def _lookup(col: Column, mapping: dict, default=None) -> Column:
    expr = None
    for k, v in mapping.items():
        cond = col.isNull() if k is None else (col == F.lit(k))
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def stratified_split(df: DataFrame, label: str, holdout_share: float = 0.25, seed: int = 42,
                     split_col: str = "split", folds: int | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'holdout') keeping each class's share; optionally ``fold`` for train rows.

    Folds number the training positions with all rows of the smallest class
    value first, and fold = position mod ``folds``, so per class and overall
    fold sizes differ by at most one.
    """
    counts = {k[0]: v for k, v in stratum_counts(df, [label]).items()}
    quotas = stratified_train_quotas(counts, holdout_share)
    ranked = exact_positions(df, [label], seed, total_rows=sum(counts.values()), n_strata=len(counts))
    quota = _lookup(F.col(label), quotas, 0)
    out = ranked.withColumn(split_col, F.when(F.col("position") < quota, "train").otherwise("holdout"))
    if folds:
        offsets, running = {}, 0
        for c in sorted(quotas, key=lambda v: (v is None, v)):
            offsets[c] = running
            running += quotas[c]
        global_pos = _lookup(F.col(label), offsets, 0) + F.col("position")
        out = out.withColumn("fold", F.when(F.col(split_col) == "train",
                                            F.pmod(global_pos, F.lit(folds)).cast("long")))
    return out


def random_split(df: DataFrame, current_share: float = 0.25, seed: int = 42,
                 side_col: str = "side", names: tuple[str, str] = ("baseline", "current")) -> DataFrame:
    """Add ``side``: exactly ``ceil(share * n)`` rows 'current', the rest 'baseline'; no stratification."""
    n = df.count()
    n_current = holdout_size(n, current_share)
    ranked = exact_positions(df.withColumn("__one", F.lit(1)), ["__one"], seed, total_rows=n, n_strata=1).drop("__one")
    return ranked.withColumn(side_col, F.when(F.col("position") < n_current, names[1]).otherwise(names[0]))
