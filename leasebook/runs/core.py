"""The report's stages and the month-end job, run over a folder of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.config import CORRECTED, Params
from leasebook.plans import balances, job, ledger, report
from leasebook.session import scratch_path
from leasebook.sources import files
from leasebook.sources.tables import load_book

DEFAULT = Params()
CORRECTED_PARAMS = Params(policy=CORRECTED)


def instalment_ledger(spark: SparkSession, book_dir: str) -> DataFrame:
    return ledger.instalment_ledger(load_book(spark, book_dir), DEFAULT)


def instalment_ledger_corrected(spark: SparkSession, book_dir: str) -> DataFrame:
    return ledger.instalment_ledger(load_book(spark, book_dir), CORRECTED_PARAMS)


def outstanding_balance(spark: SparkSession, book_dir: str) -> DataFrame:
    return balances.outstanding_balance(load_book(spark, book_dir), DEFAULT)


def outstanding_balance_corrected(spark: SparkSession, book_dir: str) -> DataFrame:
    return balances.outstanding_balance(load_book(spark, book_dir), CORRECTED_PARAMS)


def contractual_principal(spark: SparkSession, book_dir: str) -> DataFrame:
    return balances.contractual_principal(load_book(spark, book_dir), DEFAULT)


def collateral_report(spark: SparkSession, book_dir: str) -> DataFrame:
    return report.collateral_report(load_book(spark, book_dir), params=DEFAULT)


def collateral_report_corrected(spark: SparkSession, book_dir: str) -> DataFrame:
    return report.collateral_report(load_book(spark, book_dir), params=CORRECTED_PARAMS)


POINT_IN_TIME = DEFAULT.with_(
    payments_recorded_before=datetime(2023, 12, 1, tzinfo=timezone.utc),
    metrics_as_of=datetime(2023, 11, 30, 23, 59, 59, 999999, tzinfo=timezone.utc),
)


def collateral_report_point_in_time(spark: SparkSession, book_dir: str) -> DataFrame:
    """The November 2023 report as the data stood then: later-recorded cash and metrics ignored."""
    return report.collateral_report(load_book(spark, book_dir), params=POINT_IN_TIME)


def negative_balances(spark: SparkSession, book_dir: str) -> DataFrame:
    """Leases with a due component below zero: overpaid or misapplied cash."""
    out = balances.outstanding_balance(load_book(spark, book_dir), DEFAULT)
    return out.where((F.col("principal_due") < 0) | (F.col("vat_due") < 0)
                     | (F.col("residual_due") < 0) | (F.col("outstanding") < 0))


def interest_arrears(spark: SparkSession, book_dir: str) -> DataFrame:
    return balances.interest_arrears(load_book(spark, book_dir), DEFAULT)


def report_preview(spark: SparkSession, book_dir: str) -> DataFrame:
    return report.preview(report.collateral_report(load_book(spark, book_dir), params=DEFAULT))


def _roots(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/csv", f"{base}/parquet"


def borrowing_base_run(spark: SparkSession, book_dir: str) -> DataFrame:
    """The month-end job with no id list: publishes every eligible lease."""
    book = load_book(spark, book_dir, manifest_only=True)
    csv_root, parquet_root = _roots(spark, "borrowing-base")
    return job.run(book, DEFAULT, csv_root, parquet_root)


def borrowing_base_subset_run(spark: SparkSession, book_dir: str) -> DataFrame:
    """A full run, then a rerun for the lease ids divisible by 7.

    The rerun refreshes only those leases' Parquet partitions; its CSV still
    lists every eligible lease. The id list is taken from the lease table.
    """
    book = load_book(spark, book_dir, manifest_only=True)
    csv_root, parquet_root = _roots(spark, "borrowing-base-subset")
    job.run(book, DEFAULT, csv_root, parquet_root)
    ids = book.lease.where(F.col("lease_id") % 7 == 0).select("lease_id")
    return job.run(book, DEFAULT, csv_root, parquet_root, lease_ids=ids)


def monthly_report_csv(spark: SparkSession, book_dir: str) -> DataFrame:
    """The report written to ``<root>/2023-11`` as one headed CSV file, read back."""
    rep = report.collateral_report(load_book(spark, book_dir), params=DEFAULT)
    root, _ = _roots(spark, "monthly-csv")
    path = files.sink_monthly_csv(rep, root, DEFAULT.as_of)
    return files.read_report_csv(spark, path, rep.schema)


def report_parquet_by_lease(spark: SparkSession, book_dir: str) -> DataFrame:
    """The report written partitioned by lease id and closing date, read back."""
    rep = report.collateral_report(load_book(spark, book_dir), params=DEFAULT)
    _, root = _roots(spark, "parquet-by-lease")
    files.sink_partitioned_parquet(rep, root)
    return files.read_partitioned_parquet(spark, root, rep.schema)
