"""Exact deduplication, computed with SQL functions only.

Texts are grouped by a 128-bit hash of their content and, inside it, by their bytes, so two texts
that happen to share a hash stay apart. One document of each group is kept.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)) \
        .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def content_hash(text: Column) -> Column:
    """128 bits of a text: two 64-bit hashes that start from different seeds."""
    return F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text))


def exact_copies(docs: DataFrame, keep: Callable[[str], Column] = F.min,
                 key: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Tell, for each row, which document stays in place of all those with the same text.

    ``keep`` picks the ``doc_id`` that stays from a group: ``F.min`` or ``F.max``. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row; the digest is that
    of the compared text. Texts are compared with A-Z in lower case.

    A null text is empty, and all empty texts are copies of each other. A row without an id only
    stays where its whole group has none. Of repeated rows with one id and text, one stays. Texts
    may be of any length, other columns are ignored, and an empty table gives no rows.

    Groups are counted where they are read, so a text that a third of all rows share travels once
    per task. Only hashes and ids are joined back to the rows.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    groups = docs.groupBy(key(F.col("text")).alias("key"), "text") \
        .agg(keep("doc_id").alias("keep_id"), F.count("*").alias("group_size")) \
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    # Rows alike in id and text are interchangeable: count them, then give each its row again.
    rows = docs.groupBy("doc_id", key(F.col("text")).alias("key"), F.sha2("text", 256).alias("text_sha256")) \
        .agg(F.count("*").alias("n"))
    return rows.join(groups, ["key", "text_sha256"]) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))) \
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
