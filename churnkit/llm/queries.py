"""The corpus jobs with their production settings: each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import (bpe, embedding_dedup, exact_dedup, jaccard_join, language_id, packing, quality_rules, repeats,
                          sharding, token_files)
from churnkit.session import run_folder


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the passages of 35 words or more that occur elsewhere."""
    cut = repeats.remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of each group of equal documents stays, found by filling a new digest index."""
    return exact_dedup.add_to_index(documents(spark, tables_dir), exact_dedup.new_index(spark))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_file())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones; the rest,
    marked ``held_out``, measure the accuracy."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language_id.fit_profiles(docs.where(~held_out))
    found = language_id.identify_languages(docs, profiles, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share four fifths or more of their five-word runs, and each one's links."""
    return jaccard_join.jaccard_join(documents(spark, tables_dir))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and the one of each that stays."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document among eight, and among nine."""
    return sharding.assign_shards(documents(spark, tables_dir))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files of equal-length sequences, and list what the files hold."""
    files = token_files.write_token_files(documents(spark, tables_dir), run_folder(spark, "token-sequences"), tokenizer_file())
    return token_files.read_token_files(files)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(documents(spark, tables_dir), tokenizer_file())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether it stays: a document of few words, or one that is
    more than three tenths repetition, fails at once; the others are held against the table of rules."""
    judged = quality_rules.judge_quality(documents(spark, tables_dir).select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "failed")
