"""The lease book as text files for tests, with the customers' names replaced.

Files are headed CSV under the source system's column names, each after its table's letter, as
in ``l.DRAW``. Dates are ``dd/MM/yy`` and NULL is an empty field.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebook.model import BOOK_TABLES, EXTRACT_COLUMNS, MANIFEST, Book, field_type
from leasebook.sources.files import COMMIT_OPTIONS, CSV_OPTIONS, scan_csv

# The letter of each table, and the source system's names of its manifest columns, in their order.
SOURCE_COLUMNS = {
    "leases": ("l", list(EXTRACT_COLUMNS)),
    "lease_metrics": ("k", ["idLease", "LTVFacilityDE", "IRR", "deleted_at"]),
    "cashflows": ("t", ["idTotalLeaseCF", "idLease", "dMonth", "IPMT", "PPMT", "PMT", "ResidualVal", "BuyOut",
                        "is_residualvalue", "re_sync_status", "is_initial", "dDate"]),
    "instalment_vat": ("v", ["idCF", "idLease", "VATKept"]),
    "invoices": ("i", ["id", "cashflow_id", "lease_id", "status_id", "is_initial"]),
    "payments": ("p", ["invoice_id", "status_id", "payment_date", "amount", "amount_vat"]),
}


def same_name(name: Column) -> Column:
    """A name in the form in which equal names are equal: white space reduced, in upper case."""
    return F.upper(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text, in hexadecimal."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def mask_name(name: Column, secret: str) -> Column:
    """A stand-in for a customer's name: the same for equal names, another for others.

    It is a digest keyed with ``secret``, so it tells nothing about the name, not even its length,
    to who does not know the secret, and needs no table of names given out.
    """
    return keyed_digest(same_name(name), secret)


def export_fixtures(book: Book, root: str, secret: str) -> DataFrame:
    """Write the six tables, whole, to ``<root>/<table>``; return ``lease_id, masked_name``.

    Only ``lease_name`` differs from the source.
    """
    masked = book.lease.withColumn("lease_name", mask_name(F.col("lease_name"), secret))
    options = {**CSV_OPTIONS, **COMMIT_OPTIONS, "dateFormat": "dd/MM/yy"}
    for name, table in book.replace(lease=masked).tables().items():
        letter, theirs = SOURCE_COLUMNS[name]
        table.select(*[F.col(ours).alias(f"{letter}.{column}") for ours, column in zip(MANIFEST[name], theirs)]) \
            .write.mode("overwrite").options(**options).csv(f"{root.rstrip('/')}/{name}")
    return masked.select("lease_id", F.col("lease_name").alias("masked_name"))


def read_fixtures(spark: SparkSession, root: str) -> Book:
    """The six tables of :func:`export_fixtures`, typed, under our column names."""
    def typed(name: str) -> DataFrame:
        letter, theirs = SOURCE_COLUMNS[name]
        text = scan_csv(spark, f"{root.rstrip('/')}/{name}")
        return text.select(*[_parse(F.col(f"`{letter}.{column}`"), name, ours).alias(ours)
                             for ours, column in zip(MANIFEST[name], theirs)])
    return Book(**{field: typed(name) for field, name in BOOK_TABLES.items()})


def _parse(text: Column, table: str, column: str) -> Column:
    kind = field_type(table, column)
    return F.to_date(text, "dd/MM/yy") if isinstance(kind, T.DateType) else text.cast(kind)
