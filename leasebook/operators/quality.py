"""Data-quality building blocks: repeated keys and rows, dangling links, profiles.

Counting copies never gathers a group in one task. Repeated rows are counted
where they are read, so only one row per group and task meets in the shuffle,
however large a group of copies is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, with how many rows carry each."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


COPIES_AT_ONCE = 10_000


def _times(df: DataFrame, column: str, n: Column) -> DataFrame:
    """``column`` of each row ``n`` times, at least once; a few thousand copies are made at a time."""
    whole, rest = F.floor((n - 1) / COPIES_AT_ONCE), (n - 1) % COPIES_AT_ONCE + 1
    sizes = F.concat(F.array_repeat(F.lit(COPIES_AT_ONCE), whole.cast("int")), F.array(rest.cast("int")))
    return df.select(column, F.explode(sizes).alias("_size")) \
        .select(column, F.explode(F.array_repeat(F.lit(True), F.col("_size"))).alias("_copy")).select(column)


def keys_of_repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """The key of every row whose key occurs more than once, once per row; NULL is no key."""
    return _times(repeated_keys(df, key).where(F.col(key).isNotNull()), key, F.col("rows"))


def extra_copies(df: DataFrame, key: str) -> DataFrame:
    """One row (its ``key`` value) per copy of a row beyond the first identical one."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _times(groups, key, F.col("_n") - 1)


def dangling(df: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` has no match in ``parent`` (NULL keys included)."""
    pk = parent_key or key
    ids = parent.select(F.col(pk).alias(key)).distinct()
    return df.join(ids, key, "left_anti")


def mismatched(df: DataFrame, via: str, parent: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` differs from that of the parent row they reference by ``via``.

    Rows without a parent are not counted here.
    """
    ref = parent.select(F.col(via), F.col(column).alias("_parent"))
    return df.join(ref, via).where(~F.col(column).eqNullSafe(F.col("_parent"))).drop("_parent")


def bad_flag(c: Column) -> Column:
    """True when a 0/1 flag is NULL or any other value."""
    return c.isNull() | ~c.isin(0, 1)


def profile(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every column, in one pass.

    Returns one row per column. Distinct counts use HyperLogLog++ with
    relative standard deviation ``rsd``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_d{i}").cast("double").alias("distinct_values"))
        for i, c in enumerate(df.columns)
    ])
    return wide.select(F.col("_rows").alias("row_count"), F.explode(entries).alias("e")).select(
        F.lit(table).alias("table_name"), F.col("e.column_name").alias("column_name"),
        F.col("row_count"), F.col("e.null_count").alias("null_count"),
        F.col("e.distinct_values").alias("distinct_values"))
