"""A table replaced atomically by publishing whole new versions.

Each write goes to a new folder ``<root>/v=<number>``. Spark's job commit
writes ``_SUCCESS`` into it last, so readers take the highest-numbered folder
that has one: a reader never sees a half-written table, and a write that
stops part way is simply ignored. Old versions stay for audit.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the fully written versions under ``root``, ascending."""
    fs, jvm = _fs(spark, root)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/v=*/_SUCCESS"))
    numbers = []
    for status in found or []:
        name = status.getPath().getParent().getName()
        numbers.append(int(name.split("=", 1)[1]))
    return sorted(numbers)


def write_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as a new version of the table at ``root``; return its number."""
    spark = df.sparkSession
    existing = committed_versions(spark, root)
    number = max([int(time.time() * 1000), *(n + 1 for n in existing)])
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/v={number}")
    return number


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest fully written version, or None if there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/v={versions[-1]}")
