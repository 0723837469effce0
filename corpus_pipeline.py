"""From raw documents to packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept.  Each result is written to the
shared checkpoint folder and read from there, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import exact_dedup, jaccard_join, language_id, packing, repeats
from churnkit.llm.queries import documents, tokenizer_file
from churnkit.llm.shared import saved

# A text whose n-grams are nearly all strange to every profile is in none of the languages.
LEAST_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those in none of the labelled languages.

    Without any labelled document no language is known, and all documents stay.
    """
    profiles = language_id.fit_profiles(docs)
    if not profiles:
        return docs
    judged = language_id.identify_languages(docs.select(F.struct("*").alias("doc")), profiles, text_col="doc.text")
    return judged.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere; other texts stay as they are."""
    # The documents travel as one struct, so that no column of theirs meets one that the cut adds.
    cut = repeats.remove_repeated_passages(docs.select(F.struct("*").alias("doc")), id_col="doc.doc_id", text_col="doc.text")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text)}
    return cut.select(*[(changed[f.name].cast(f.dataType) if f.name in changed else F.col("doc")[f.name]).alias(f.name)
                        for f in docs.schema])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1,024."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
