"""Table schemas, the :class:`Book` of source tables, and typing at the boundary.

Money is ``decimal(18,4)`` in the lease's own currency, rates are
``decimal(10,4)`` (local currency per dollar) and ratios ``decimal(9,6)``.
Keeping money decimal makes every sum independent of how Spark partitions it.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(10, 4)
RATIO = T.DecimalType(9, 6)
TOTAL = T.DecimalType(38, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Columns each source table stores, in stored order.
STORED = {
    "leases": _schema(
        ("lease_id", T.LongType()), ("lease_name", T.StringType()),
        ("status_detail", T.StringType()), ("funder", T.StringType()),
        ("product", T.StringType()), ("status", T.StringType()), ("draw", MONEY),
        ("currency", T.StringType()), ("closing_fx", RATE), ("industry", T.StringType()),
        ("equipment_type", T.StringType()), ("coupon", RATIO),
        ("first_payment_date", T.DateType()), ("term_months", T.IntegerType()),
        ("closing_date", T.DateType()), ("updated_at", T.TimestampType()),
    ),
    "lease_metrics": _schema(
        ("metric_id", T.LongType()), ("lease_id", T.LongType()), ("ltv", RATIO),
        ("irr", RATIO), ("deleted_at", T.TimestampType()), ("updated_at", T.TimestampType()),
    ),
    "cashflows": _schema(
        ("cashflow_id", T.LongType()), ("lease_id", T.LongType()), ("period", T.IntegerType()),
        ("interest", MONEY), ("principal", MONEY), ("instalment", MONEY),
        ("residual_value", MONEY), ("buyout", MONEY), ("is_residual", T.IntegerType()),
        ("sync_status", T.StringType()), ("is_initial", T.IntegerType()),
        ("due_date", T.DateType()),
    ),
    "instalment_vat": _schema(
        ("vat_id", T.LongType()), ("cashflow_id", T.LongType()), ("lease_id", T.LongType()),
        ("vat_kept", MONEY),
    ),
    "invoices": _schema(
        ("invoice_id", T.LongType()), ("cashflow_id", T.LongType()), ("lease_id", T.LongType()),
        ("status_id", T.IntegerType()), ("is_initial", T.IntegerType()),
        ("issue_date", T.DateType()),
    ),
    "payments": _schema(
        ("payment_id", T.LongType()), ("invoice_id", T.LongType()), ("status_id", T.IntegerType()),
        ("payment_date", T.DateType()), ("amount", MONEY), ("amount_vat", MONEY),
        ("recorded_at", T.TimestampType()), ("bank_reference", T.StringType()),
    ),
    "lease_extract": _schema(
        *[(c, T.StringType()) for c in (
            "idLeaseParameters", "status_detail", "LeaseName", "funder", "Product", "status",
            "DRAW", "Currency", "FX", "Industry", "EquipmentType", "Coupon",
            "FirstPaymentDate", "Duration", "ClosingDate",
        )]
    ),
}

# The columns the borrowing base reads from each table: its manifest.
MANIFEST = {
    "leases": ["lease_id", "status_detail", "lease_name", "funder", "product", "status", "draw",
               "currency", "closing_fx", "industry", "equipment_type", "coupon",
               "first_payment_date", "term_months", "closing_date"],
    "lease_metrics": ["lease_id", "ltv", "irr", "deleted_at"],
    "cashflows": ["cashflow_id", "lease_id", "period", "interest", "principal", "instalment",
                  "residual_value", "buyout", "is_residual", "sync_status", "is_initial",
                  "due_date"],
    "instalment_vat": ["cashflow_id", "lease_id", "vat_kept"],
    "invoices": ["invoice_id", "cashflow_id", "lease_id", "status_id", "is_initial"],
    "payments": ["invoice_id", "status_id", "payment_date", "amount", "amount_vat"],
}

# The six tables a run needs, with the Book field holding each.
BOOK_TABLES = {
    "lease": "leases",
    "metrics": "lease_metrics",
    "cashflow": "cashflows",
    "vat": "instalment_vat",
    "invoice": "invoices",
    "payment": "payments",
}

# Names the source system's export uses for the lease columns, in export order.
EXTRACT_COLUMNS = {
    "idLeaseParameters": "lease_id", "status_detail": "status_detail",
    "LeaseName": "lease_name", "funder": "funder", "Product": "product",
    "status": "status", "DRAW": "draw", "Currency": "currency", "FX": "closing_fx",
    "Industry": "industry", "EquipmentType": "equipment_type", "Coupon": "coupon",
    "FirstPaymentDate": "first_payment_date", "Duration": "term_months",
    "ClosingDate": "closing_date",
}


@dataclass(frozen=True)
class Book:
    """The six source tables of one lease book, typed."""

    lease: DataFrame
    metrics: DataFrame
    cashflow: DataFrame
    vat: DataFrame
    invoice: DataFrame
    payment: DataFrame

    def replace(self, **tables: DataFrame) -> "Book":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(tables)
        return Book(**values)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, field) for field, name in BOOK_TABLES.items()}


def field_type(table: str, column: str) -> T.DataType:
    return STORED[table][column].dataType


def conform_table(df: DataFrame, table: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Keep a table's manifest columns, renamed and cast to their declared types.

    ``renames`` maps source column names to ours, for sources that name them
    differently. Casting is explicit, so a wrongly typed source fails here
    rather than deep inside the report.
    """
    inverse = {ours: theirs for theirs, ours in (renames or {}).items()}
    return df.select(*[
        F.col(inverse.get(c, c)).cast(field_type(table, c)).alias(c) for c in MANIFEST[table]
    ])


def typed_table(df: DataFrame, table: str) -> DataFrame:
    """All stored columns of ``table`` with their declared types, in stored order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED[table].fields])


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) == "", None).otherwise(c)


def parse_text(c: Column, dtype: T.DataType) -> Column:
    """Parse one text field leniently: blanks are NULL, unparseable values NULL.

    Numbers are trimmed first. Dates are ``dd/MM/yy`` in the years 2000 to 2099;
    impossible dates such as 31/02/21 do not parse.
    """
    value = _blank_to_null(c)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(F.trim(value), "dd/MM/yy")
    if isinstance(dtype, T.StringType):
        return F.when(c == "", None).otherwise(c)
    return F.trim(value).try_cast(dtype)


def parse_types(df: DataFrame, table: str) -> DataFrame:
    """Type an all-text copy of ``table`` (for example a CSV extract) leniently."""
    return df.select(*[parse_text(F.col(f.name), f.dataType).alias(f.name)
                       for f in STORED[table].fields if f.name in df.columns])
