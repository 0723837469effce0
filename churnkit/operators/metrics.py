"""Classification quality per group (model version, split, ...) in one aggregation pass.

The confusion counts of every group come from a single partial/final hash
aggregate; all class-based metrics are arithmetic on that one row per group.
The positive class is 1; a zero denominator gives 0 unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.numeric import ratio_or_zero, round_half_even

# Smallest probability gap used to clip log loss: machine epsilon of a double.
LOG_LOSS_EPS = 2.220446049250313e-16


def confusion_counts(df: DataFrame, groups: list[str], label: str = "churn",
                     prediction: str = "churn_prediction") -> DataFrame:
    """One row per group: n, tp, fp, fn, tn."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def confusion_matrix(counts: DataFrame, groups: list[str]) -> DataFrame:
    """All four (actual, predicted) cells per group, empty ones included."""
    cells = F.array(*[
        F.struct(F.lit(a).cast("long").alias("actual"), F.lit(p).cast("long").alias("predicted"),
                 F.col(c).alias("rows"))
        for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ])
    return counts.select(*groups, F.inline(cells))


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def accuracy_expr(tp: Column, tn: Column, n: Column) -> Column:
    return ratio_or_zero(tp + tn, n)


def classification_metrics(counts: DataFrame, groups: list[str]) -> DataFrame:
    """accuracy, precision, recall, f1, balanced accuracy, MCC and Cohen's kappa per group."""
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))
    recall1 = ratio_or_zero(tp, tp + fn)
    recall0 = ratio_or_zero(tn, tn + fp)
    has1, has0 = (tp + fn) > 0, (tn + fp) > 0
    balanced = (F.when(has1, recall1).otherwise(0.0) + F.when(has0, recall0).otherwise(0.0)) / \
        F.when(has1 & has0, F.lit(2.0)).otherwise(F.lit(1.0))
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    pe = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n)
    po = accuracy_expr(tp, tn, n)
    return counts.select(
        *groups, F.col("n"),
        po.alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        recall1.alias("recall"),
        f1_expr(tp, fp, fn).alias("f1"),
        balanced.alias("balanced_accuracy"),
        ratio_or_zero(tp * tn - fp * fn, mcc_den).alias("mcc"),
        F.when(pe == 1, F.lit(None).cast("double")).otherwise((po - pe) / (1 - pe)).alias("cohen_kappa"),
    )


def probability_metrics(df: DataFrame, groups: list[str], label: str = "churn",
                        probability: str = "churn_probability") -> DataFrame:
    """Brier score and log loss (probabilities clipped by machine epsilon) per group."""
    y, p = F.col(label).cast("double"), F.col(probability).cast("double")
    q = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(p - y, 2)).alias("brier_score"),
        (-F.avg(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("log_loss"),
    )


def classification_report(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Classes are those present in the truth or the prediction.
    """
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))
    per_class = {
        # class: (correct, predicted, actual)
        0: (tn, tn + fn, tn + fp),
        1: (tp, tp + fp, tp + fn),
    }
    rows, present, stats = [], {}, {}
    for c, (correct, predicted, actual) in per_class.items():
        prec = ratio_or_zero(correct, predicted)
        rec = ratio_or_zero(correct, actual)
        f1 = ratio_or_zero(2 * prec * rec, prec + rec)
        present[c] = (predicted + actual) > 0
        stats[c] = (prec, rec, f1, actual)
        rows.append(F.when(present[c], F.struct(
            F.lit(str(c)).alias("label"), prec.alias("precision"), rec.alias("recall"),
            f1.alias("f1"), actual.cast("long").alias("support"))))
    k = present[0].cast("double") + present[1].cast("double")

    def macro(i: int) -> Column:
        return (F.when(present[0], stats[0][i]).otherwise(0.0)
                + F.when(present[1], stats[1][i]).otherwise(0.0)) / k

    def weighted(i: int) -> Column:
        return ratio_or_zero(stats[0][i] * stats[0][3] + stats[1][i] * stats[1][3], n)

    null = F.lit(None).cast("double")
    rows.append(F.struct(F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
                         accuracy_expr(tp, tn, n).alias("f1"), F.col("n").alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("label"), macro(0).alias("precision"),
                         macro(1).alias("recall"), macro(2).alias("f1"), F.col("n").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted(0).alias("precision"),
                         weighted(1).alias("recall"), weighted(2).alias("f1"), F.col("n").alias("support")))
    kept = F.filter(F.array(*rows), lambda r: r.isNotNull())
    return counts.select(*groups, F.inline(kept))


def probability_histogram(df: DataFrame, groups: list[str], probability: str = "churn_probability",
                          bins: int = 50) -> DataFrame:
    """Equal bins between the group's extremes (widened by 0.5 when equal); all bins, empty ones too.

    Edges are ``lo + i * (hi - lo) / bins``; a value on an inner edge goes to the upper bin and the
    largest value to the last bin.
    """
    p = F.col(probability).cast("double")
    bounds = df.groupBy(*groups).agg(F.min(p).alias("lo"), F.max(p).alias("hi")).select(
        *groups,
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))

    def edge(i: Column) -> Column:
        return F.col("lo") + i.cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    guess = F.least(F.greatest(
        F.floor((p - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins) + 1, F.lit(1)), F.lit(bins))
    binned = df.join(bounds, groups).select(*groups, p.alias("__p"), guess.alias("__g"), "lo", "hi")
    # Correct a guess that floating-point rounding put one bin off the literal edges.
    fixed = F.when((F.col("__g") > 1) & (F.col("__p") < edge(F.col("__g") - 1)), F.col("__g") - 1) \
        .when((F.col("__g") < bins) & (F.col("__p") >= edge(F.col("__g"))), F.col("__g") + 1) \
        .otherwise(F.col("__g"))
    counts = binned.groupBy(*groups, fixed.cast("long").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    all_bins = bounds.select(*groups, "lo", "hi",
                             F.explode(F.sequence(F.lit(1).cast("long"), F.lit(bins).cast("long"))).alias("bin"))
    return (all_bins.join(counts, [*groups, "bin"], "left")
            .select(*groups, "bin", edge(F.col("bin") - 1).alias("bin_low"), edge(F.col("bin")).alias("bin_high"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def overfit_gap(train: DataFrame, validation: DataFrame, keys: list[str], digits: int = 4) -> DataFrame:
    """Train minus validation f1, accuracy and roc_auc per key, rounded half-to-even."""
    t = train.select(*keys, *[F.col(c).alias(f"t_{c}") for c in ("f1", "accuracy", "roc_auc")])
    v = validation.select(*keys, *[F.col(c).alias(f"v_{c}") for c in ("f1", "accuracy", "roc_auc")])
    return t.join(v, keys).select(*keys, *[
        round_half_even(F.col(f"t_{c}") - F.col(f"v_{c}"), digits).alias(f"{c}_gap")
        for c in ("f1", "accuracy", "roc_auc")])

