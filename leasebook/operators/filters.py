"""Row filters of the borrowing base.

Each is a ``where`` Catalyst can push into the table scan. Matching is exact:
case and blanks are part of a status text.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebook.config import utc_micros


def is_live(cashflow_status: Column, is_initial: Column) -> Column:
    return (cashflow_status == "Active") & (is_initial == 0)


def live_cashflows(cashflow: DataFrame) -> DataFrame:
    """Instalments of the current schedule version, initial rent excluded.

    Past and future instalments both count: there is no due-date limit.
    """
    return cashflow.where(is_live(F.col("sync_status"), F.col("is_initial")))


def valid_invoices(invoice: DataFrame, statuses: Iterable[int] = (1, 3, 4)) -> DataFrame:
    return invoice.where(F.col("status_id").isin(list(statuses)))


def recorded_before(moment: datetime) -> Column:
    """``recorded_at`` strictly before an instant, whatever the session time zone."""
    return F.col("recorded_at") < F.timestamp_micros(F.lit(utc_micros(moment)))


def payments_as_of(payment: DataFrame, as_of: date | None,
                   statuses: Iterable[int] = (1, 3),
                   recorded_by: datetime | None = None) -> DataFrame:
    """Valid payments dated on or before the cut-off; NULL dates drop.

    ``as_of=None`` keeps every date. ``recorded_by`` additionally keeps only
    rows that had entered the system before that instant, for point-in-time runs.
    """
    cond = F.col("status_id").isin(list(statuses))
    if as_of is not None:
        cond = cond & (F.col("payment_date") <= F.lit(as_of))
    if recorded_by is not None:
        cond = cond & recorded_before(recorded_by)
    return payment.where(cond)


def current_metrics(metrics: DataFrame) -> DataFrame:
    """Live metrics versions: those not soft-deleted."""
    return metrics.where(F.col("deleted_at").isNull())


def metrics_in_force(metrics: DataFrame, moment: datetime) -> DataFrame:
    """Metrics versions in force at an instant: written by then, not yet deleted."""
    t = F.timestamp_micros(F.lit(utc_micros(moment)))
    return metrics.where((F.col("updated_at") <= t)
                         & (F.col("deleted_at").isNull() | (F.col("deleted_at") > t)))


def allowed_status(lease: DataFrame, statuses: Iterable[str]) -> DataFrame:
    """Leases whose status is listed; an empty list keeps nothing."""
    return lease.where(F.col("status").isin(list(statuses)))


def excluded_detail(lease: DataFrame, details: Iterable[str], keep_null: bool = False) -> DataFrame:
    """Drop listed status details. ``NOT IN`` also drops NULL unless ``keep_null``."""
    cond = ~F.col("status_detail").isin(list(details))
    if keep_null:
        cond = F.col("status_detail").isNull() | cond
    return lease.where(cond)


def closing_window(lease: DataFrame, floor: date, as_of: date) -> DataFrame:
    """Leases closed from the floor to the cut-off, both inclusive."""
    return lease.where(F.col("closing_date").between(F.lit(floor), F.lit(as_of)))


def select_leases(report: DataFrame, ids: Iterable[int] | DataFrame | None) -> DataFrame:
    """Narrow to the given lease ids; None, an empty list or an empty table keeps all.

    A DataFrame of ids is applied as a left semi join, so a long list never
    travels through the driver.
    """
    if ids is None:
        return report
    if isinstance(ids, DataFrame):
        if ids.isEmpty():
            return report
        return report.join(ids.select("lease_id").distinct(), "lease_id", "left_semi")
    ids = list(ids)
    if not ids:
        return report
    return report.where(F.col("lease_id").isin(ids))
