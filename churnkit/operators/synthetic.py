"""A seeded synthetic labelled subscriber table, generated as Column expressions.

Every random draw is a uniform number hashed from (seed, column, row key), so
rows are independent of partitioning and any number of rows can be made in
parallel.  Normals come from Box-Muller, exponentials and Poisson counts from
inverse CDFs; the churn label is a Bernoulli draw of a logistic score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.scoring import fixed_logit


def uniform(seed: int, tag: str, key: Column) -> Column:
    """A uniform number in (0, 1) from the seed, a tag and the row key."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), key)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def normal(seed: int, tag: str, key: Column, mean: float, sd: float) -> Column:
    u1, u2 = uniform(seed, tag + ":a", key), uniform(seed, tag + ":b", key)
    return F.lit(mean) + F.lit(sd) * F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * math.pi * u2)


def choice(u: Column, probs: list[float]) -> Column:
    """Index of the first cumulative probability above u."""
    expr, acc = None, 0.0
    for i, p in enumerate(probs[:-1]):
        acc += p
        expr = F.when(u < acc, F.lit(i)) if expr is None else expr.when(u < acc, F.lit(i))
    return expr.otherwise(F.lit(len(probs) - 1)).cast("long")


def poisson(u: Column, lam: float | Column, cap: int = 30) -> Column:
    """Inverse-CDF Poisson draw (capped), as a fold over the first ``cap`` terms."""
    lam = lam if isinstance(lam, Column) else F.lit(float(lam))
    init = F.struct(F.lit(0).cast("long").alias("k"), F.exp(-lam).alias("p"), F.exp(-lam).alias("c"))
    steps = F.sequence(F.lit(1), F.lit(cap))

    def step(acc, i):
        nxt_p = acc["p"] * lam / i.cast("double")
        moved = u > acc["c"]
        return F.struct(F.when(moved, i.cast("long")).otherwise(acc["k"]).alias("k"),
                        F.when(moved, nxt_p).otherwise(acc["p"]).alias("p"),
                        F.when(moved, acc["c"] + nxt_p).otherwise(acc["c"]).alias("c"))

    return F.aggregate(steps, init, step)["k"]


def generate_customers(keys: DataFrame, key_col: str, seed: int = 42) -> DataFrame:
    """One synthetic labelled subscriber per row of ``keys``, with correlated features and a logistic label."""
    k = F.col("customer_id")

    def u(tag: str) -> Column:
        return uniform(seed, tag, k)

    df = keys.select(F.col(key_col).alias("customer_id"))
    df = df.select(
        "customer_id",
        (u("gender") < 0.5).cast("long").alias("gender"),
        F.least(F.greatest(normal(seed, "age", k, 45, 14), F.lit(18.0)), F.lit(80.0)).cast("long").alias("age"),
        (u("partner") < 0.52).cast("long").alias("partner"),
        choice(u("tenure_mix"), [1 / 3, 1 / 3, 1 / 3]).alias("__mix"),
        (-8.0 * F.log(u("tenure_exp"))).alias("__t0"), normal(seed, "tenure_mid", k, 35, 12).alias("__t1"),
        normal(seed, "tenure_long", k, 58, 10).alias("__t2"),
        choice(u("internet"), [0.22, 0.34, 0.44]).alias("internet_service"),
        choice(u("payment"), [0.22, 0.22, 0.34, 0.22]).alias("payment_method"),
        (u("paperless") < 0.60).cast("long").alias("paperless_billing"))
    tenure = F.when(F.col("__mix") == 0, F.col("__t0")).when(F.col("__mix") == 1, F.col("__t1")).otherwise(F.col("__t2"))
    df = df.withColumn("tenure_months", F.least(F.greatest(tenure, F.lit(1.0)), F.lit(72.0)).cast("long"))
    df = df.withColumn("dependents", (u("dependents") < F.when(F.col("partner") == 1, 0.55).otherwise(0.15)).cast("long"))
    ct = u("contract")
    short, mid = F.col("tenure_months") < 12, F.col("tenure_months") < 36
    df = df.withColumn("contract_type", F.when(short, choice(ct, [0.70, 0.20, 0.10]))
                       .when(mid, choice(ct, [0.40, 0.35, 0.25])).otherwise(choice(ct, [0.20, 0.30, 0.50])))
    charge = F.when(F.col("internet_service") == 0, normal(seed, "charge0", k, 25, 5)) \
        .when(F.col("internet_service") == 1, normal(seed, "charge1", k, 55, 12)).otherwise(normal(seed, "charge2", k, 85, 14))
    df = df.withColumn("monthly_charges", F.rint(F.least(F.greatest(charge, F.lit(18.25)), F.lit(118.75)) * 100) / 100)
    has_net = F.col("internet_service") > 0
    df = df.withColumn("online_security", (has_net & (u("security") < 0.5)).cast("long")) \
        .withColumn("tech_support", (has_net & (u("support") < 0.5)).cast("long"))
    tickets = poisson(u("tickets"), 1.5) \
        + F.when((F.col("internet_service") == 2) & (F.col("tech_support") == 0), poisson(u("tickets_fiber"), 2.0)).otherwise(0) \
        + F.when(F.col("contract_type") == 0, poisson(u("tickets_monthly"), 0.5)).otherwise(0)
    df = df.withColumn("num_tickets", F.least(tickets, F.lit(10)).cast("long"))
    cols = {c: F.col(c).cast("double") for c in ("gender", "age", "partner", "dependents", "tenure_months",
                                                  "monthly_charges", "contract_type", "payment_method",
                                                  "paperless_billing", "internet_service", "online_security",
                                                  "tech_support", "num_tickets")}
    cols["senior_citizen"] = (F.col("age") >= 65).cast("double")
    z = fixed_logit(cols) + normal(seed, "noise", k, 0.0, 0.25)
    churn = (u("churn") < F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).cast("long")
    return df.withColumn("churn", churn).select(
        "customer_id", "gender", "age", "partner", "dependents", "tenure_months", "monthly_charges", "contract_type",
        "payment_method", "paperless_billing", "internet_service", "online_security", "tech_support", "num_tickets",
        "churn")
