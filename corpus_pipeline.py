"""Turn raw documents into packed training sequences, one stage after another.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on all rows the one before it
kept. All but the last return the columns of ``documents``. ``run`` writes every stage's result
to the shared folder as Parquet, so a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leasebook.llm.decontamination import drop_leaks
from leasebook.llm.lines import drop_repeated_lines
from leasebook.llm.near_duplicates import keep_first
from leasebook.llm.packing import pack
from leasebook.llm.quality import keep_fit
from leasebook.session import stage


def keep_fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, with or without an id."""
    return keep_fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents; ``n_chars`` follows the new text."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return drop_repeated_lines(docs).select(
        *(changed.get(name, F.col(f"document.`{name}`")) for name in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents alike in at least 80% of their five-word shingles, keep the smallest ``doc_id``.

    Different texts under one id, or under none, are documents of their own.
    """
    return keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; others with the same id, or none, stay."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed into sequences of 4,096 tokens."""
    return pack(docs, keep_ids=True)


STAGES = [
    ("quality classifier", keep_fit_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
