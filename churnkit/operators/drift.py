"""Feature drift between a baseline and a current table.

Everything reads one long table of counts, ``(groups..., feature, value,
n_baseline, n_current)``, built by stacking both sides and one partially
aggregated ``groupBy``; a hot value costs nothing.  Each test is then an
aggregate per (groups, feature); the KS and Wasserstein tests need running
counts over sorted values, from :func:`churnkit.functions.cumulative.running_totals`.
Thresholds and the test-choice rule are parameters with the usual defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions import stats
from churnkit.functions.cumulative import running_totals


@dataclass(frozen=True)
class DriftRules:
    small_baseline: int = 1000
    many_values: int = 5
    few_values: int = 3
    ks_alpha: float = 0.05
    chi_square_alpha: float = 0.05
    z_alpha: float = 0.05
    wasserstein_threshold: float = 0.1
    jensen_shannon_threshold: float = 0.1
    min_scale: float = 0.001
    dataset_share: float = 0.5


DEFAULT_RULES = DriftRules()


def _stack(df: DataFrame, groups: list[str], features: list[str], side: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*groups, F.explode(cells).alias("__fv")).select(
        *groups, "__fv.feature", "__fv.value", F.lit(side).alias("__side"))


def value_counts(baseline: DataFrame, current: DataFrame, features: list[str],
                 groups: list[str] | None = None, group_values: DataFrame | None = None) -> DataFrame:
    """(groups, feature, value, n_baseline, n_current).

    With ``groups`` (columns of ``current``, such as the month), the baseline is
    compared with each group; ``group_values`` lists the groups (one row each)
    and is crossed with the baseline's counts, which are aggregated first.
    """
    groups = list(groups or [])
    if groups:
        base_counts = _stack(baseline, [], features, "b").groupBy("feature", "value").agg(
            F.count(F.lit(1)).alias("n_baseline"), F.lit(0).cast("long").alias("n_current"))
        base_counts = base_counts.crossJoin(F.broadcast(group_values))
        cur_counts = _stack(current, groups, features, "c").groupBy(*groups, "feature", "value").agg(
            F.lit(0).cast("long").alias("n_baseline"), F.count(F.lit(1)).alias("n_current"))
        both = base_counts.unionByName(cur_counts)
        return both.groupBy(*groups, "feature", "value").agg(
            F.sum("n_baseline").alias("n_baseline"), F.sum("n_current").alias("n_current"))
    stacked = _stack(baseline, [], features, "b").unionByName(_stack(current, [], features, "c"))
    return stacked.groupBy("feature", "value").agg(
        F.count_if(F.col("__side") == "b").alias("n_baseline"), F.count_if(F.col("__side") == "c").alias("n_current"))


def side_totals(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per (groups, feature): n_b, n_c and the number of distinct values over both sides."""
    return counts.groupBy(*groups, "feature").agg(
        F.sum("n_baseline").alias("n_b"), F.sum("n_current").alias("n_c"), F.count(F.lit(1)).alias("n_distinct"))


def choose_test(n_b: Column, n_distinct: Column, rules: DriftRules = DEFAULT_RULES) -> Column:
    small = n_b <= rules.small_baseline
    return (F.when(small & (n_distinct > rules.many_values), F.lit("ks"))
            .when(small & (n_distinct >= rules.few_values), F.lit("chi_square"))
            .when(small, F.lit("proportion_z"))
            .when(n_distinct > rules.many_values, F.lit("wasserstein"))
            .otherwise(F.lit("jensen_shannon")))


def test_choice(counts: DataFrame, groups: list[str], rules: DriftRules = DEFAULT_RULES) -> DataFrame:
    t = side_totals(counts, groups)
    return t.select(*groups, "feature", F.col("n_b").alias("n_baseline"), F.col("n_c").alias("n_current"),
                    "n_distinct", choose_test(F.col("n_b"), F.col("n_distinct"), rules).alias("test"))


def _with_totals(counts: DataFrame, groups: list[str]) -> DataFrame:
    return counts.join(side_totals(counts, groups), [*groups, "feature"])


def _side_rows() -> tuple[Column, Column]:
    """Rows of the baseline and of the current side, null for a side without rows, so that no test divides by zero."""
    return F.nullif(F.col("n_b"), F.lit(0)).cast("double"), F.nullif(F.col("n_c"), F.lit(0)).cast("double")


def drift_statistics(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Every test's raw statistics per (groups, feature) in one aggregate over the counts table.

    The counts get their running CDFs, side totals and baseline mean joined once;
    one ``groupBy`` then yields the KS gap, Wasserstein area, baseline variance,
    chi-square sum, Jensen-Shannon divergence and the larger value's counts.  If a side has
    no rows, what compares the sides is null: no test then gives a score, or reports drift.
    """
    keys = [*groups, "feature"]
    totals = side_totals(counts, groups)
    mean = counts.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col("n_baseline") * F.col("value")), F.sum("n_baseline")).alias("__mean"))
    run = running_totals(counts, keys, "value", ["n_baseline", "n_current"], next_cols=["value"])
    t = run.join(totals, keys).join(mean, keys)
    nb, nc = _side_rows()
    gap = F.col("cum_n_baseline") / nb - F.col("cum_n_current") / nc
    expected = nc * F.col("n_baseline") / nb
    sb, sc = F.col("n_baseline") / nb, F.col("n_current") / nc
    m = (sb + sc) / 2
    js_term = F.when(sb > 0, sb * F.log(sb / m)).otherwise(0.0) + F.when(sc > 0, sc * F.log(sc / m)).otherwise(0.0)
    return t.groupBy(*keys).agg(
        F.first("n_b").alias("n_b"), F.first("n_c").alias("n_c"), F.first("n_distinct").alias("n_distinct"),
        F.max(F.abs(gap)).alias("ks_statistic"),
        F.sum(F.abs(gap) * F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0))).alias("w_distance"),
        F.try_divide(F.sum(F.col("n_baseline") * F.pow(F.col("value") - F.col("__mean"), 2)), F.first("n_b")).alias("base_var"),
        F.sum(F.when(F.col("n_baseline") > 0, F.pow(F.col("n_current") - expected, 2) / expected)).alias("chi_sum"),
        F.count_if(F.col("n_baseline") == 0).alias("unseen_values"),
        (F.sum(js_term) * 0.5).alias("js_divergence"),
        F.max_by(F.struct("n_baseline", "n_current"), F.col("value")).alias("top_value"))


def _ks(s: DataFrame, keys: list[str], rules: DriftRules) -> DataFrame:
    nb, nc = _side_rows()
    lam = F.col("ks_statistic") * F.sqrt(nb * nc / (nb + nc))
    out = s.select(*keys, F.col("ks_statistic").alias("statistic"), stats.kolmogorov_sf_udf(lam).alias("p_value"))
    return out.withColumn("drifted", F.col("p_value") <= rules.ks_alpha)


def _wasserstein(s: DataFrame, keys: list[str], rules: DriftRules) -> DataFrame:
    scale = F.greatest(F.coalesce(F.sqrt(F.greatest(F.col("base_var"), F.lit(0.0))), F.lit(0.0)), F.lit(rules.min_scale))
    score = F.col("w_distance") / scale
    return s.select(*keys, F.col("w_distance").alias("distance"), score.alias("score"),
                    (score >= rules.wasserstein_threshold).alias("drifted"))


def _chi_square(s: DataFrame, keys: list[str], rules: DriftRules) -> DataFrame:
    unseen = F.col("unseen_values") > 0
    dof = (F.col("n_distinct") - 1).cast("long")
    stat = F.when(unseen, F.lit(None).cast("double")).when(dof == 0, F.lit(0.0)).otherwise(F.col("chi_sum"))
    out = s.select(*keys, stat.alias("statistic"), dof.alias("dof"), unseen.alias("__u"))
    p = F.when(F.col("__u"), F.lit(None).cast("double")).when(F.col("dof") == 0, F.lit(1.0)) \
        .otherwise(stats.chi2_sf_udf(F.col("statistic"), F.col("dof").cast("double")))
    out = out.withColumn("p_value", p)
    return out.select(*keys, "statistic", "dof", "p_value",
                      (F.col("__u") | (F.col("p_value") < rules.chi_square_alpha)).alias("drifted"))


def _proportion_z(s: DataFrame, keys: list[str], rules: DriftRules) -> DataFrame:
    two = s.filter(F.col("n_distinct") == 2)
    nb, nc = _side_rows()
    pb, pc = F.col("top_value.n_baseline") / nb, F.col("top_value.n_current") / nc
    pooled = (F.col("top_value.n_baseline") + F.col("top_value.n_current")) / (nb + nc)
    z = (pc - pb) / F.sqrt(pooled * (1 - pooled) * (1.0 / nb + 1.0 / nc))
    out = two.select(*keys, pb.alias("share_baseline"), pc.alias("share_current"), z.alias("z"))
    out = out.withColumn("p_value", stats.normal_two_sided_udf(F.col("z")))
    return out.withColumn("drifted", F.col("p_value") < rules.z_alpha)


def _jensen_shannon(s: DataFrame, keys: list[str], rules: DriftRules) -> DataFrame:
    score = F.sqrt(F.greatest(F.col("js_divergence"), F.lit(0.0)))
    return s.select(*keys, score.alias("score"), (score >= rules.jensen_shannon_threshold).alias("drifted"))


def ks_test(counts: DataFrame, groups: list[str], rules: DriftRules = DEFAULT_RULES) -> DataFrame:
    """Largest gap between the empirical CDFs and its asymptotic p-value."""
    return _ks(drift_statistics(counts, groups), [*groups, "feature"], rules)


def wasserstein_test(counts: DataFrame, groups: list[str], rules: DriftRules = DEFAULT_RULES) -> DataFrame:
    """Area between the CDFs over max(baseline population deviation, min_scale)."""
    return _wasserstein(drift_statistics(counts, groups), [*groups, "feature"], rules)


def chi_square_test(counts: DataFrame, groups: list[str], rules: DriftRules = DEFAULT_RULES) -> DataFrame:
    """Current counts against baseline shares; a value unseen in the baseline means drift."""
    return _chi_square(drift_statistics(counts, groups), [*groups, "feature"], rules)


def proportion_z_test(counts: DataFrame, groups: list[str], rules: DriftRules = DEFAULT_RULES) -> DataFrame:
    """Pooled two-proportion z-test of the larger value, for features with exactly two values."""
    return _proportion_z(drift_statistics(counts, groups), [*groups, "feature"], rules)


def jensen_shannon_test(counts: DataFrame, groups: list[str], rules: DriftRules = DEFAULT_RULES) -> DataFrame:
    """Square root of the Jensen-Shannon divergence of value shares, natural log."""
    return _jensen_shannon(drift_statistics(counts, groups), [*groups, "feature"], rules)


def drift_report(counts: DataFrame, groups: list[str], n_features: int,
                 rules: DriftRules = DEFAULT_RULES) -> DataFrame:
    """Chosen test, its score (p-value or distance) and flag per feature, with dataset drift per group.

    All tests are evaluated from the one statistics row per feature and the
    chosen one is picked by a projection, so the counts are read once.
    """
    keys = [*groups, "feature"]
    s = drift_statistics(counts, groups)
    test = choose_test(F.col("n_b"), F.col("n_distinct"), rules)
    nb, nc = _side_rows()
    lam = F.col("ks_statistic") * F.sqrt(nb * nc / (nb + nc))
    pb, pc = F.col("top_value.n_baseline") / nb, F.col("top_value.n_current") / nc
    pooled = (F.col("top_value.n_baseline") + F.col("top_value.n_current")) / (nb + nc)
    z = (pc - pb) / F.sqrt(pooled * (1 - pooled) * (1.0 / nb + 1.0 / nc))
    scale = F.greatest(F.coalesce(F.sqrt(F.greatest(F.col("base_var"), F.lit(0.0))), F.lit(0.0)), F.lit(rules.min_scale))
    unseen = F.col("unseen_values") > 0
    dof = F.col("n_distinct") - 1
    with_test = s.withColumn("test", test)
    t = F.col("test")
    p_ks = stats.kolmogorov_sf_udf(F.when(t == "ks", lam))
    p_chi = F.when(unseen, F.lit(None).cast("double")).when(dof == 0, F.lit(1.0)).otherwise(
        stats.chi2_sf_udf(F.when(t == "chi_square", F.col("chi_sum")), dof.cast("double")))
    p_z = stats.normal_two_sided_udf(F.when((t == "proportion_z") & (F.col("n_distinct") == 2), z))
    js = F.sqrt(F.greatest(F.col("js_divergence"), F.lit(0.0)))
    score = (F.when(t == "ks", p_ks).when(t == "chi_square", p_chi).when(t == "proportion_z", p_z)
             .when(t == "wasserstein", F.col("w_distance") / scale).otherwise(js))
    drifted = (F.when(t == "ks", F.col("score") <= rules.ks_alpha)
               .when(t == "chi_square", unseen | (F.col("score") < rules.chi_square_alpha))
               .when(t == "proportion_z", F.col("score") < rules.z_alpha)
               .when(t == "wasserstein", F.col("score") >= rules.wasserstein_threshold)
               .otherwise(F.col("score") >= rules.jensen_shannon_threshold))
    chosen = with_test.select(*keys, "test", score.alias("score"), "unseen_values") \
        .select(*keys, "test", "score", F.coalesce(drifted, F.lit(False)).alias("drifted"))
    per_group = chosen.groupBy(*groups).agg(F.count_if(F.col("drifted")).alias("n_drifted")) if groups else \
        chosen.agg(F.count_if(F.col("drifted")).alias("n_drifted"))
    share = F.col("n_drifted") / F.lit(float(n_features))
    per_group = per_group.select(*groups, "n_drifted", share.alias("share_drifted"),
                                 (share >= rules.dataset_share).alias("dataset_drift"))
    joined = chosen.join(per_group, groups) if groups else chosen.crossJoin(per_group)
    return joined.select(*keys, "test", "score", "drifted", "n_drifted", "share_drifted", "dataset_drift")


def distributions(counts: DataFrame, groups: list[str], bins: int = 10) -> DataFrame:
    """Histograms of each side on shared equal bins over both sides' range; empty bins included."""
    keys = [*groups, "feature"]
    t = _with_totals(counts, groups)
    rng = t.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.first("n_b").alias("n_b"),
                               F.first("n_c").alias("n_c"))
    nb = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins))

    def edge(i: Column) -> Column:
        return F.when(F.col("lo") == F.col("hi"), F.when(i == 0, F.col("lo")).otherwise(F.col("hi"))) \
            .otherwise(F.col("lo") + i.cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    guess = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.least(F.greatest(
        F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins) + 1, F.lit(1)), F.lit(bins)))
    located = t.select(*keys, "value", "n_baseline", "n_current").join(rng, keys).withColumn("__g", guess.cast("long"))
    fixed = F.when((F.col("__g") > 1) & (F.col("value") < edge(F.col("__g") - 1)), F.col("__g") - 1) \
        .when((F.col("__g") < nb) & (F.col("value") >= edge(F.col("__g"))), F.col("__g") + 1).otherwise(F.col("__g"))
    binned = located.groupBy(*keys, fixed.alias("bin")).agg(
        F.sum("n_baseline").alias("b_rows"), F.sum("n_current").alias("c_rows"))
    all_bins = rng.select(*keys, "lo", "hi", "n_b", "n_c",
                          F.explode(F.sequence(F.lit(1).cast("long"), nb.cast("long"))).alias("bin"))
    full = all_bins.join(binned, [*keys, "bin"], "left")
    sides = F.array(
        F.struct(F.lit("baseline").alias("side"), F.coalesce(F.col("b_rows"), F.lit(0)).cast("long").alias("rows"),
                 F.col("n_b").alias("n")),
        F.struct(F.lit("current").alias("side"), F.coalesce(F.col("c_rows"), F.lit(0)).cast("long").alias("rows"),
                 F.col("n_c").alias("n")))
    return full.select(*keys, "bin", edge(F.col("bin") - 1).alias("bin_low"), edge(F.col("bin")).alias("bin_high"),
                       F.inline(sides)).select(
        *keys, "side", "bin", "bin_low", "bin_high", "rows", F.try_divide(F.col("rows"), F.col("n").cast("double")).alias("share"))
