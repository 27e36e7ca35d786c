"""Reading the lease book from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasebook.model import BOOK_TABLES, STORED, Book, conform_table, typed_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table with its declared types.

    The read schema is given, not inferred, so the scan lists only the columns
    a plan uses and pushes its filters into the Parquet reader.
    """
    df = spark.read.schema(STORED[name]).parquet(table_path(root, name))
    return typed_table(df, name)


def load_book(spark: SparkSession, root: str, manifest_only: bool = False) -> Book:
    """The six source tables under ``root``.

    With ``manifest_only`` each table keeps just the columns the borrowing base
    reads; otherwise all stored columns (record times, ids) stay available.
    """
    tables = {}
    for field, name in BOOK_TABLES.items():
        df = read_table(spark, root, name)
        tables[field] = conform_table(df, name) if manifest_only else df
    return Book(**tables)
