"""Preparation of text corpora for language-model training: de-duplication, language
identification, tokenization, packing and sharding, each as a Spark job over DataFrames."""
