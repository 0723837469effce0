"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row for every distinct
text met so far.  A new batch is reduced to one candidate per digest and anti-joined with
the index by a sort-merge join that reads the index's buckets as they lie; candidates that
remain are appended.  All work is done by DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shared import partitions, saved, small
from churnkit.session import run_folder

WHITE_SPACE = "\t\n\x0b\f\r "


def text_digest(text) -> F.Column:
    """SHA-256, in lowercase hex, of a text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def digest_index(spark: SparkSession, name: str, folder: str, buckets: int | None = None) -> str:
    """Open the index table ``name`` kept in ``folder``, which is made if it is new.

    ``buckets`` must stay the same for one folder; the default is the session's number of shuffle
    partitions.  A later application opens the same folder under any free name.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` (digest STRING, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets or partitions(spark)} BUCKETS "
              f"LOCATION '{folder}'")
    return name


def add_to_index(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """De-duplicate a batch of documents against ``index`` and itself, and append its new texts.

    Texts are equal when they are identical without white space (space and characters 9 to 13);
    null counts as empty.  A text already in the index keeps the document indexed first; else
    the document with the most characters stays, then the one with the smallest id.  Returns a
    saved table with one row per document: ``doc_id``, ``keep_id`` (the document that stays),
    ``group_size`` (equal texts in this batch), ``kept`` and ``text_sha256``.  Of equal rows, all
    have ``kept`` true; a document without an id stays only if no equal text has one; other
    columns are left out; an empty batch adds nothing.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    rows = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(text).alias("digest"),
                             F.coalesce(F.length(text), F.lit(0)).alias("size")), "digests")
    best = F.min_by("doc_id", F.struct(F.col("doc_id").isNull(), -F.col("size"), F.col("doc_id")))
    groups = saved(rows.groupBy("digest").agg(best.alias("first_id"), F.count(F.lit(1)).alias("group_size")), "groups")

    known = spark.table(index)
    groups.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id")) \
        .write.insertInto(index)
    # Saved, so that the next join shuffles both sides and can split the rows of a text with many copies.
    decided = saved(groups.join(spark.table(index).hint("merge"), "digest").select("digest", "keep_id", "group_size"), "decided")
    return saved(rows.join(decided, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256")), "decisions")


def drop_duplicates(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`add_to_index` keeps, with all their columns.

    Rows that share both id and text are taken for one document, and all of them stay or go.
    """
    decisions = add_to_index(docs, index, id_col, text_col)
    dropped = decisions.where(~F.col("kept")).select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest"))
    same = docs[id_col].cast("long").eqNullSafe(F.col("__id")) & (text_digest(docs[text_col]) == F.col("__digest"))
    return docs.join(small(saved(dropped, "dropped")), same, "left_anti")


def new_index(spark: SparkSession) -> str:
    """An empty index in a fresh folder of the shared checkpoint folder, for a corpus judged on its own."""
    folder = run_folder(spark, "digest-index")
    return digest_index(spark, f"digests_{folder.rsplit('/', 1)[1]}", folder)
