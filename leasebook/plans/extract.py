"""The spreadsheet extract of lease parameters: parse, reconcile, merge into the book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebook.model import EXTRACT_COLUMNS, STORED
from leasebook.session import stage

# Attributes the extract carries besides the lease id, in lease-table order.
ATTRIBUTES = [c for c in EXTRACT_COLUMNS.values() if c != "lease_id"]
LEASE_COLUMNS = ["lease_id", *ATTRIBUTES]
_TYPES = {f.name: f.dataType for f in STORED["leases"].fields}


def _parsed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DateType):
        return F.try_to_date(F.trim(raw), "dd/MM/yy")
    return F.trim(raw).try_cast(dtype)


def parse_extract(extract: DataFrame) -> DataFrame:
    """Typed lease rows with a ``reject_reason`` naming the fields that did not parse.

    Empty strings are NULL. Text keeps its exact value; numbers are trimmed
    first; dates are ``dd/MM/yy`` in 2000 to 2099. A non-empty field that does
    not parse (``N/A``, ``31/02/21``) rejects the whole row.
    """
    cols, failures = [], []
    for src, ours in EXTRACT_COLUMNS.items():
        raw = F.when(F.col(src) == "", None).otherwise(F.col(src))
        value = _parsed(raw, _TYPES[ours])
        cols.append(value.alias(ours))
        failures.append(F.when(raw.isNotNull() & value.isNull(), F.lit(ours)))
    reason = F.concat_ws(",", *failures)
    return extract.select(*cols, F.when(reason != "", F.concat(F.lit("unparseable:"), reason))
                          .alias("reject_reason"))


def lease_extract_load(extract: DataFrame, quarantine_path: str | None = None,
                       materialize: bool = True) -> DataFrame:
    """Parsed extract rows, identical rows once; rejected rows go to quarantine.

    With ``materialize`` the parsed rows are staged in the shared checkpoint
    folder: plans built on them (reconciliation, merge) then start
    from a small stored table instead of re-deriving fifteen parse expressions.
    """
    parsed = parse_extract(extract)
    if quarantine_path is not None:
        rejected_rows(extract).write.mode("overwrite").parquet(quarantine_path)
    out = parsed.where(F.col("reject_reason").isNull()).select(*LEASE_COLUMNS).distinct()
    if materialize:
        out = stage(out, "extract-parsed")
    return out


def rejected_rows(extract: DataFrame) -> DataFrame:
    """The original text of every rejected row, with its reason."""
    failures = []
    for src, ours in EXTRACT_COLUMNS.items():
        raw = F.when(F.col(src) == "", None).otherwise(F.col(src))
        failures.append(F.when(raw.isNotNull() & _parsed(raw, _TYPES[ours]).isNull(), F.lit(ours)))
    reason = F.concat_ws(",", *failures)
    return extract.select(*extract.columns,
                          F.concat(F.lit("unparseable:"), reason).alias("reject_reason")) \
        .where(reason != "")


def _as_text(column: str, attribute: str) -> Column:
    """A value as text: plain decimals at their declared scale, dates as yyyy-MM-dd."""
    if isinstance(_TYPES[attribute], T.DateType):
        return F.date_format(F.col(column), "yyyy-MM-dd")
    return F.col(column).cast("string")


def _long_text(df: DataFrame, value_name: str) -> DataFrame:
    """One row per lease and attribute, the value as text."""
    wide = df.select("lease_id", *[_as_text(c, c).alias(c) for c in ATTRIBUTES])
    return wide.unpivot("lease_id", ATTRIBUTES, "column_name", value_name)


def extract_reconciliation(parsed: DataFrame, lease: DataFrame) -> DataFrame:
    """Every attribute where the extract and the book disagree, one row each.

    NULL differs from a value and equals NULL; text is compared exactly. An
    extract id absent from the book gives one ``missing_in_book`` row. Both
    sides are compared in long form (lease, attribute, text): the text form of
    a value is unique to it, so comparing texts is comparing values.
    """
    ids = parsed.select("lease_id").distinct()
    book = lease.join(ids, "lease_id", "left_semi")
    present = _long_text(parsed, "extract_value") \
        .join(_long_text(book, "book_value"), ["lease_id", "column_name"]) \
        .where(~F.col("extract_value").eqNullSafe(F.col("book_value")))
    missing = ids.join(lease.select("lease_id"), "lease_id", "left_anti").select(
        "lease_id", F.lit("missing_in_book").alias("column_name"),
        F.lit(None).cast("string").alias("extract_value"),
        F.lit(None).cast("string").alias("book_value"))
    return present.unionByName(missing)


def ambiguous_ids(parsed: DataFrame) -> DataFrame:
    """Extract ids whose parsed rows are not all identical."""
    return parsed.distinct().groupBy("lease_id").agg(F.count(F.lit(1)).alias("versions")) \
        .where(F.col("versions") > 1).select("lease_id")


def merge_extract(lease: DataFrame, parsed: DataFrame, run_time: Column) -> tuple[DataFrame, DataFrame]:
    """Leases with the extract merged in, and the ids rejected as ambiguous.

    Known ids take every non-NULL extract value; unknown ids are inserted.
    ``updated_at`` moves to ``run_time`` only for leases whose values change.
    """
    rejected = ambiguous_ids(parsed)
    updates = parsed.distinct().join(rejected, "lease_id", "left_anti")
    u = updates.select("lease_id", *[F.col(c).alias(f"x_{c}") for c in ATTRIBUTES],
                       F.lit(True).alias("_update"))
    merged = lease.withColumn("_in_book", F.lit(True)).join(u, "lease_id", "full")
    new_values = {c: F.when(F.col("_update").isNotNull(), F.coalesce(F.col(f"x_{c}"), F.col(c)))
                  .otherwise(F.col(c)) for c in ATTRIBUTES}
    changed = ~F.struct(*[new_values[c].alias(c) for c in ATTRIBUTES]) \
        .eqNullSafe(F.struct(*[F.col(c) for c in ATTRIBUTES]))
    inserted = F.col("_in_book").isNull()
    updated_at = F.when(changed | inserted, run_time).otherwise(F.col("updated_at"))
    out = merged.select(
        "lease_id", *[new_values[c].cast(_TYPES[c]).alias(c) for c in ATTRIBUTES],
        updated_at.cast("timestamp").alias("updated_at"))
    order = [f.name for f in STORED["leases"].fields]
    return out.select(*order), rejected
