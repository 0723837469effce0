"""As-of joins: each event with the latest state of its key that is not after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more events than this is dealt over several tasks.
HOT_KEY_EVENTS = 1_000_000


def asof_join(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str,
              hot_events: int = HOT_KEY_EVENTS) -> DataFrame:
    """The columns of ``events`` with ``state``, a struct of the other columns of ``states``.

    Events without an earlier or equally old state of their key, or without a key or time, are left out.  Of
    several states of a key at one time the greatest counts.  Each state holds until the next one, so an event
    meets one state.  Keys of more than ``hot_events`` events (at most the number of events divided by it) have
    their events dealt over parts, and their states copied to each part.
    """
    others = [c for c in states.columns if c not in (key, state_time)]
    latest = states.groupBy(key, state_time).agg(F.max(F.struct(*others)).alias("state"))
    until = F.lead(state_time).over(Window.partitionBy(key).orderBy(state_time))
    spans = latest.select(F.col(key).alias("__key"), F.col(state_time).alias("__from"), until.alias("__until"), "state")
    hot = events.groupBy(F.col(key).alias("__key")).count().where(F.col("count") > hot_events) \
        .select("__key", F.ceil(F.col("count") / hot_events).cast("int").alias("__parts"))

    def parts_of(df: DataFrame, name: str) -> tuple[DataFrame, Column]:
        found = hot.withColumnRenamed("__key", "__hot")
        return df.join(F.broadcast(found), F.col(name) == F.col("__hot"), "left").drop("__hot"), F.coalesce("__parts", F.lit(1))

    dealt, parts = parts_of(events, key)
    dealt = dealt.withColumn("__part", F.pmod(F.xxhash64(*events.columns), parts).cast("int")).drop("__parts")
    copied, parts = parts_of(spans, "__key")
    copied = copied.withColumn("__copy", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
    holds = (F.col(event_time) >= F.col("__from")) & (F.col("__until").isNull() | (F.col(event_time) < F.col("__until")))
    return (dealt.join(copied, (F.col(key) == F.col("__key")) & (F.col("__part") == F.col("__copy")) & holds)
            .select(*events.columns, "state"))
