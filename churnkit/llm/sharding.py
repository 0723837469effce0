"""Assignment of documents to shards by jump consistent hashing, without a table of ranges.

A key starts in shard 0 and jumps ahead: from shard b it moves to floor((b + 1) / r), where
r is a random number in (0, 1] that depends on the key and b alone.  Its shard is the last
one it reaches below the number of shards.  With one more shard, a key either stays or jumps
into the new one, which takes one key in (n + 1).  All work is done by DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import number_rows


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of each key; keys of equal value share it, null included."""
    def jump(state: Column, step: Column) -> Column:
        # 53 random bits, never 0: the quotient is at least b + 1, so each step moves ahead.
        r = (F.shiftrightunsigned(F.xxhash64(key, state["ahead"]), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.least(F.floor((state["ahead"] + 1) / r), F.lit(shards).cast("long"))
        return F.when(state["ahead"] >= shards, state).otherwise(
            F.struct(state["ahead"].alias("shard"), ahead.alias("ahead")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("ahead"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"]).cast("int")


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` shards by its id, and a slot in it.

    Returns the id, ``size`` (UTF-8 bytes of the text, plus 1), ``text_crc32``, ``law`` (``key``: id
    and number of shards decide), ``shard``, ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard`` (the shard if there were one more).  A null text counts as empty; documents that
    share an id share a shard; other columns are left out; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                       jump_shard(F.col(id_col), shards).alias("shard"),
                       jump_shard(F.col(id_col), shards + 1).alias("grown_shard"))
    slots = number_rows(rows, "shard", [id_col, "text_crc32", "size"], "slot")
    return slots.select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
