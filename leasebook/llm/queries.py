"""The operators with production parameters, each over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leasebook.llm import (decontamination, exact_copies, fingerprints, language_model, lines, near_duplicates,
                           packing, quality, repeats, secrets, token_counts)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4,096 tokens."""
    return packing.pack(_documents(spark, folder))


def exact_copies_by_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them, the latest, stays."""
    return exact_copies.exact_copies(_documents(spark, folder), keep=F.max)


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines shared by three or more documents are dropped."""
    return lines.drop_repeated_lines(_documents(spark, folder)).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary of 32,000 pieces."""
    return token_counts.count_tokens(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, folder), words=4, percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How fit each document is for training, learned from the labelled ones."""
    return quality.score_quality(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, word for word or nearly so."""
    return decontamination.benchmark_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up when a third of the text changes."""
    return fingerprints.compare_with_edits(_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under a model learned from four fifths of them."""
    return language_model.score_texts(_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, by place and kind."""
    return secrets.find_secrets(_documents(spark, folder)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return repeats.drop_repeated_strings(_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
