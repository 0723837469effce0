"""Scoring-API monitoring as aggregates over the request log.

The log is reduced to three small fact tables of additive counts, keyed by a
15-second pane (the scrape interval):

* ``traffic``: (pane, method, endpoint, status) with request counts, whole-request
  and model latency histogram buckets, verdict counts and probability sums;
* ``feature_values``: (pane, feature) with histogram buckets, count and sum of
  the parsed request features;
* ``category_values``: (pane, feature, value) counts of category codes.

Every panel is a query over these: running totals sum all panes, sliding
windows sum the panes they cover, and quantiles are interpolated from the
summed buckets.  The facts are mergeable, so a stream can append them per
micro-batch and each row of the log is counted once, not once per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.sources import requests as rq

PANE_SECONDS = 15
INF = float("inf")

HTTP_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, INF]
MODEL_BOUNDS = [0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, INF]
FEATURE_BOUNDS = {
    "age": [float(v) for v in range(20, 71, 5)] + [INF],
    "tenure_months": [float(v) for v in range(6, 61, 6)] + [INF],
    "monthly_charges": [float(v) for v in range(20, 101, 10)] + [INF],
    "num_tickets": [float(v) for v in range(0, 9)] + [INF],
}
CATEGORY_FEATURES = ["contract_type", "internet_service"]
WINDOWED_FEATURES = ["age", "tenure_months", "monthly_charges"]


def is_success() -> Column:
    return (F.col("endpoint") == "/predict") & (F.col("status") == 200)


def is_error() -> Column:
    return (F.col("endpoint") == "/predict") & (F.col("status") == 400)


def pane_start(ts: Column, seconds: int = PANE_SECONDS) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def _bucket_counts(x: Column, bounds: list[float], name: str, only: Column | None = None) -> list[Column]:
    cond = x.isNotNull() if only is None else (only & x.isNotNull())
    return [F.count_if(cond & (x <= F.lit(b))).alias(f"{name}_le_{i}") for i, b in enumerate(bounds)]


def traffic_facts(log: DataFrame) -> DataFrame:
    """Per (pane, method, endpoint, status): counts, latency buckets, verdicts and probability sums."""
    ok = is_success()
    model = F.col("model_latency_s")
    prob = F.col("churn_probability")
    return log.groupBy(pane_start(F.col("ts")).alias("pane"), "method", "endpoint", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        *_bucket_counts(F.col("http_latency_s"), HTTP_BOUNDS, "http"),
        F.sum("http_latency_s").alias("http_sum"),
        *_bucket_counts(model, MODEL_BOUNDS, "model", ok),
        F.count_if(ok & model.isNotNull()).alias("model_count"),
        F.sum(F.when(ok, model)).alias("model_sum"),
        F.count_if(ok & (F.col("churn_prediction") == 1)).alias("churn_1"),
        F.count_if(ok & (F.col("churn_prediction") == 0)).alias("churn_0"),
        F.count_if(ok & prob.isNotNull()).alias("prob_count"),
        F.sum(F.when(ok, prob)).alias("prob_sum"),
    )


def observed_requests(log: DataFrame) -> DataFrame:
    """/predict rows answered 200 or 400 (features are observed before scoring), with the features that panels show."""
    rows = log.filter((F.col("endpoint") == "/predict") & F.col("status").isin(200, 400))
    if not log.isStreaming:
        rows = rq.spread_for_parsing(rows.select("ts", "body"))
    shown = list(dict.fromkeys([*FEATURE_BOUNDS, *CATEGORY_FEATURES]))
    return rq.parse_bodies(rows.select("ts", "body"), fields=shown).select("ts", *shown)


def feature_facts(parsed: DataFrame) -> DataFrame:
    """Per (pane, feature): cumulative bucket counts (as an array), count and sum of non-null values."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in FEATURE_BOUNDS])
    long = parsed.select(pane_start(F.col("ts")).alias("pane"), F.inline(cells)).filter(F.col("value").isNotNull())
    max_bounds = max(len(b) for b in FEATURE_BOUNDS.values())
    bound_of = {f: b + [INF] * (max_bounds - len(b)) for f, b in FEATURE_BOUNDS.items()}
    aggs = []
    for i in range(max_bounds):
        bound = None
        for f, b in bound_of.items():
            bound = F.when(F.col("feature") == f, F.lit(b[i])) if bound is None else bound.when(F.col("feature") == f, F.lit(b[i]))
        aggs.append(F.count_if(F.col("value") <= bound).alias(f"le_{i}"))
    return long.groupBy("pane", "feature").agg(
        *aggs, F.count(F.lit(1)).alias("value_count"), F.sum("value").alias("value_sum"))


def category_facts(parsed: DataFrame) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("long").alias("code"))
                      for f in CATEGORY_FEATURES])
    long = parsed.select(pane_start(F.col("ts")).alias("pane"), F.inline(cells)).filter(F.col("code").isNotNull())
    return long.groupBy("pane", "feature", F.col("code").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("requests"))


def all_facts(log: DataFrame, parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The fact tables of a log; ``parsed`` holds its :func:`observed_requests` if the caller keeps them."""
    parsed = observed_requests(log) if parsed is None else parsed
    return {"traffic": traffic_facts(log), "feature_values": feature_facts(parsed),
            "category_values": category_facts(parsed)}


# Panels: running totals -------------------------------------------------------------------------

def _sum_cols(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def _histogram_rows(bounds: list[float], prefix: str, count_col: str, sum_col: str) -> Column:
    return F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"{prefix}_le_{i}").cast("long").alias("bucket_count"),
                              F.col(count_col).cast("long").alias("total_count"),
                              F.coalesce(F.col(sum_col), F.lit(0.0)).alias("total_seconds"))
                     for i, b in enumerate(bounds)])


def request_counts(traffic: DataFrame) -> DataFrame:
    return _sum_cols(traffic, ["method", "endpoint", "status"], ["requests"]) \
        .select("method", "endpoint", "status", F.col("requests").cast("long"))


def http_latency_histogram(traffic: DataFrame) -> DataFrame:
    cols = [f"http_le_{i}" for i in range(len(HTTP_BOUNDS))] + ["requests", "http_sum"]
    s = _sum_cols(traffic, ["method", "endpoint"], cols)
    return s.select("method", "endpoint", F.inline(_histogram_rows(HTTP_BOUNDS, "http", "requests", "http_sum")))


def prediction_counts(traffic: DataFrame) -> DataFrame:
    t = traffic.agg(
        F.sum(F.when((F.col("endpoint") == "/predict") & (F.col("status") == 200), F.col("requests"))).alias("ok"),
        F.sum("churn_1").alias("c1"), F.sum("churn_0").alias("c0"),
        F.sum(F.when((F.col("endpoint") == "/predict") & (F.col("status") == 400), F.col("requests"))).alias("err"))
    return t.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(n) for c, n in (
        ("ok", "predict_total"), ("c1", "predict_churn_total"), ("c0", "predict_no_churn_total"),
        ("err", "predict_errors_total"))])


def model_latency_histogram(traffic: DataFrame) -> DataFrame:
    cols = [f"model_le_{i}" for i in range(len(MODEL_BOUNDS))] + ["model_count", "model_sum"]
    s = traffic.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols])
    return s.select(F.inline(_histogram_rows(MODEL_BOUNDS, "model", "model_count", "model_sum")))


def probability_summary(traffic: DataFrame) -> DataFrame:
    s = traffic.agg(F.sum("prob_count").alias("c"), F.sum("prob_sum").alias("s"))
    return s.select(F.coalesce(F.col("c"), F.lit(0)).cast("long").alias("probability_count"),
                    F.coalesce(F.col("s"), F.lit(0.0)).alias("probability_sum"))


def cumulative_churn_rate(traffic: DataFrame) -> DataFrame:
    p = prediction_counts(traffic)
    return p.select(F.col("predict_total").alias("predictions"),
                    F.try_divide(F.col("predict_churn_total").cast("double"), F.col("predict_total")).alias("churn_rate"))


def request_feature_histograms(features: DataFrame) -> DataFrame:
    n = max(len(b) for b in FEATURE_BOUNDS.values())
    s = _sum_cols(features, ["feature"], [f"le_{i}" for i in range(n)] + ["value_count", "value_sum"])
    rows = []
    for f, bounds in FEATURE_BOUNDS.items():
        for i, b in enumerate(bounds):
            rows.append(F.when(F.col("feature") == f, F.struct(
                F.lit(b).alias("le"), F.col(f"le_{i}").cast("long").alias("bucket_count"),
                F.col("value_count").cast("long").alias("total_count"), F.col("value_sum").alias("total_sum"))))
    return s.select("feature", F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull())).alias("r")) \
        .select("feature", "r.*")


def request_category_counts(categories: DataFrame) -> DataFrame:
    return _sum_cols(categories, ["feature", "value"], ["requests"]).select(
        "feature", "value", F.col("requests").cast("long"))


# Panels: sliding windows ------------------------------------------------------------------------

def windows_of(facts: DataFrame, length_s: int, slide_s: int = PANE_SECONDS) -> DataFrame:
    """Each pane row repeated for every window (start on the slide grid) that contains it."""
    k = length_s // slide_s
    starts = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                         lambda i: F.timestamp_micros(F.unix_micros("pane") - i.cast("long") * (slide_s * 1_000_000)))
    return facts.withColumn("window_start", F.explode(starts)).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_s * 1_000_000)))


def request_rate(traffic: DataFrame, length_s: int = 60) -> DataFrame:
    w = windows_of(traffic, length_s).groupBy("window_start", "window_end").agg(
        F.sum("requests").alias("r"),
        F.sum(F.when((F.col("endpoint") == "/predict") & (F.col("status") == 200), F.col("requests"))).alias("ok"))
    return w.select("window_start", "window_end", (F.col("r") / float(length_s)).alias("requests_per_s"),
                    (F.coalesce(F.col("ok"), F.lit(0)) / float(length_s)).alias("predict_per_s"))


def status_rate(traffic: DataFrame, length_s: int = 60) -> DataFrame:
    w = windows_of(traffic, length_s).groupBy("window_start", "window_end", "status").agg(F.sum("requests").alias("r"))
    return w.select("window_start", "window_end", "status", (F.col("r") / float(length_s)).alias("rate"))


def _predict_panes(traffic: DataFrame) -> DataFrame:
    return traffic.filter(F.col("endpoint") == "/predict").groupBy("pane").agg(
        F.sum(F.when(F.col("status") == 200, F.col("requests")).otherwise(0)).alias("successes"),
        F.sum(F.when(F.col("status") == 400, F.col("requests")).otherwise(0)).alias("errors"),
        F.sum("churn_1").alias("churn_1"), F.sum("prob_count").alias("prob_count"), F.sum("prob_sum").alias("prob_sum"),
        *[F.sum(f"model_le_{i}").alias(f"model_le_{i}") for i in range(len(MODEL_BOUNDS))],
        F.sum("model_count").alias("model_count"))


def error_rate(traffic: DataFrame, length_s: int = 300) -> DataFrame:
    panes = _predict_panes(traffic).filter((F.col("successes") + F.col("errors")) > 0)
    w = windows_of(panes, length_s).groupBy("window_start", "window_end").agg(
        F.sum("errors").cast("long").alias("errors"), F.sum("successes").cast("long").alias("successes"))
    return w.select("window_start", "window_end", "errors", "successes",
                    F.try_divide(100.0 * F.col("errors"), F.col("successes").cast("double")).alias("error_rate_pct"))


def windowed_churn_rate(traffic: DataFrame, length_s: int = 300) -> DataFrame:
    panes = _predict_panes(traffic).filter(F.col("successes") > 0)
    w = windows_of(panes, length_s).groupBy("window_start", "window_end").agg(
        F.sum("successes").cast("long").alias("predictions"), F.sum("churn_1").alias("c1"))
    return w.select("window_start", "window_end", "predictions",
                    (100.0 * F.col("c1") / F.col("predictions").cast("double")).alias("churn_rate_pct"))


# Warning levels of the panels: from which value, and below which one.
ALERT_LEVELS = {"error_rate": [("red", 5.0, None)], "churn_rate": [("red", 60.0, None), ("yellow", 30.0, 60.0)]}


def alerts(traffic: DataFrame) -> DataFrame:
    """Spells of consecutive windows in which a panel stood at one warning level.

    A window that is missing, or at another level, ends a spell.  Consecutive windows start one slide apart, so
    a session gap between one and two slides joins them; tasks merge their own windows before the shuffle.
    """
    panels = (error_rate(traffic).select(F.lit("error_rate").alias("panel"), "window_start", F.col("error_rate_pct").alias("value"))
              .union(windowed_churn_rate(traffic).select(F.lit("churn_rate"), "window_start", "churn_rate_pct")))
    level = F.lit(None).cast("string")
    for panel, levels in ALERT_LEVELS.items():
        for name, low, high in levels:
            inside = (F.col("panel") == panel) & (F.col("value") >= low)
            level = F.when(inside if high is None else inside & (F.col("value") < high), name).otherwise(level)
    warned = panels.withColumn("level", level).where(F.col("level").isNotNull())
    spells = warned.groupBy("panel", "level", F.session_window("window_start", f"{PANE_SECONDS * 3 // 2} seconds")).agg(
        F.min("window_start").alias("started_at"), F.max("window_start").alias("__last"),
        F.count(F.lit(1)).alias("windows"), F.max("value").alias("peak"))
    ended = F.timestamp_micros(F.unix_micros("__last") + F.lit(300 * 1_000_000))
    return spells.select("panel", "level", "started_at", ended.alias("ended_at"), "windows", "peak")


def windowed_mean_probability(traffic: DataFrame, length_s: int = 300) -> DataFrame:
    panes = _predict_panes(traffic).filter(F.col("prob_count") > 0)
    w = windows_of(panes, length_s).groupBy("window_start", "window_end").agg(
        F.sum("prob_count").cast("long").alias("predictions"), F.sum("prob_sum").alias("s"))
    return w.select("window_start", "window_end", "predictions",
                    (F.col("s") / F.col("predictions").cast("double")).alias("mean_probability"))


def bucket_quantile(cumulative: Column, bounds: list[float], q: float) -> Column:
    """Quantile interpolated in the first bucket whose cumulative count reaches q * total.

    In the +Inf bucket the largest finite bound is returned.
    """
    total = F.element_at(cumulative, -1).cast("double")
    rank = total * F.lit(q)
    idx = F.array_position(F.transform(cumulative, lambda c: c.cast("double") >= rank), True)
    b = F.array(*[F.lit(x) for x in bounds])
    upper = F.element_at(b, idx.cast("int"))
    lower = F.when(idx > 1, F.element_at(b, (idx - 1).cast("int"))).otherwise(F.lit(0.0))
    below = F.when(idx > 1, F.element_at(cumulative, (idx - 1).cast("int"))).otherwise(F.lit(0)).cast("double")
    in_bucket = F.element_at(cumulative, idx.cast("int")).cast("double") - below
    finite = [x for x in bounds if x != INF]
    return F.when(upper == F.lit(INF), F.lit(finite[-1])).otherwise(
        lower + (upper - lower) * (rank - below) / in_bucket)


def model_latency_quantiles(traffic: DataFrame, length_s: int = 300) -> DataFrame:
    panes = _predict_panes(traffic).filter(F.col("model_count") > 0)
    n = len(MODEL_BOUNDS)
    w = windows_of(panes, length_s).groupBy("window_start", "window_end").agg(
        *[F.sum(f"model_le_{i}").alias(f"m{i}") for i in range(n)])
    cum = F.array(*[F.col(f"m{i}") for i in range(n)])
    return w.select("window_start", "window_end", *[
        bucket_quantile(cum, MODEL_BOUNDS, q).alias(name) for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99"))])


def endpoint_latency_p95(traffic: DataFrame, length_s: int = 300) -> DataFrame:
    n = len(HTTP_BOUNDS)
    per_endpoint = traffic.groupBy("pane", "endpoint").agg(*[F.sum(f"http_le_{i}").alias(f"h{i}") for i in range(n)])
    w = windows_of(per_endpoint, length_s).groupBy("window_start", "window_end", "endpoint").agg(
        *[F.sum(f"h{i}").alias(f"h{i}") for i in range(n)])
    cum = F.array(*[F.col(f"h{i}") for i in range(n)])
    return w.select("window_start", "window_end", "endpoint", bucket_quantile(cum, HTTP_BOUNDS, 0.95).alias("p95"))


def windowed_feature_histograms(features: DataFrame, length_s: int = 1800) -> DataFrame:
    n = max(len(b) for b in FEATURE_BOUNDS.values())
    panes = features.filter(F.col("feature").isin(*WINDOWED_FEATURES) & (F.col("value_count") > 0))
    w = windows_of(panes, length_s).groupBy("window_start", "window_end", "feature").agg(
        *[F.sum(f"le_{i}").alias(f"le_{i}") for i in range(n)])
    rows = []
    for f in WINDOWED_FEATURES:
        for i, b in enumerate(FEATURE_BOUNDS[f]):
            rows.append(F.when(F.col("feature") == f, F.struct(F.lit(b).alias("le"),
                                                               F.col(f"le_{i}").cast("long").alias("bucket_count"))))
    return w.select("window_start", "window_end", "feature",
                    F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull())).alias("r")) \
        .select("window_start", "window_end", "feature", "r.le", "r.bucket_count")


PANELS = {
    "request_counts": ("traffic", request_counts),
    "http_latency_histogram": ("traffic", http_latency_histogram),
    "prediction_counts": ("traffic", prediction_counts),
    "model_latency_histogram": ("traffic", model_latency_histogram),
    "probability_summary": ("traffic", probability_summary),
    "cumulative_churn_rate": ("traffic", cumulative_churn_rate),
    "request_rate": ("traffic", request_rate),
    "status_rate": ("traffic", status_rate),
    "error_rate": ("traffic", error_rate),
    "windowed_churn_rate": ("traffic", windowed_churn_rate),
    "windowed_mean_probability": ("traffic", windowed_mean_probability),
    "model_latency_quantiles": ("traffic", model_latency_quantiles),
    "endpoint_latency_p95": ("traffic", endpoint_latency_p95),
    "request_feature_histograms": ("feature_values", request_feature_histograms),
    "request_category_counts": ("category_values", request_category_counts),
    "windowed_feature_histograms": ("feature_values", windowed_feature_histograms),
}
