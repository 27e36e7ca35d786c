"""Equi-joins of the borrowing base.

No join carries a hint: Catalyst broadcasts a side only when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merges otherwise,
and AQE splits the partitions of a lease that holds a large share of all
instalments. Joins between instalment-level tables key on ``cashflow_id``,
which is unique, so their shuffles are even however skewed leases are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_schedule(lease: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Leases with their instalments: inner, one to many, on lease id."""
    return lease.join(cashflow, "lease_id")


def join_vat(schedule: DataFrame, vat: DataFrame) -> DataFrame:
    """VAT rows on instalment id and lease id; an instalment may have none or several."""
    return schedule.join(vat.select("cashflow_id", "lease_id", "vat_kept"),
                         ["cashflow_id", "lease_id"], "left")


def join_invoices(schedule: DataFrame, invoice: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Invoices on instalment id and lease id (pass valid invoices only). Can fan out.

    ``carry`` names further invoice columns to keep, such as the cash of each invoice.
    """
    inv = invoice.select("cashflow_id", "lease_id", "invoice_id",
                         invoice["is_initial"].alias("invoice_is_initial"), *carry)
    return schedule.join(inv, ["cashflow_id", "lease_id"], "left")


def join_payments(invoiced: DataFrame, payment: DataFrame) -> DataFrame:
    """Payments (or per-invoice payment totals) on invoice id.

    Every payment up to the cut-off matches; this is not a latest-row join.
    """
    return invoiced.join(payment, "invoice_id", "left")


def join_vat_by_cashflow(cashflow: DataFrame, vat: DataFrame) -> DataFrame:
    """VAT on instalment id only: a row carrying another lease's id still matches."""
    return cashflow.join(vat.select("cashflow_id", "vat_kept"), "cashflow_id", "left")


def join_metrics(lease: DataFrame, metrics: DataFrame) -> DataFrame:
    """Inner: a lease without metrics drops, two live rows duplicate it."""
    return lease.join(metrics.select("lease_id", "ltv", "irr"), "lease_id")


def join_contractual(leases: DataFrame, contractual: DataFrame) -> DataFrame:
    """Inner: a lease with no live instalment drops."""
    return leases.join(contractual, "lease_id")


def join_outstanding(leases: DataFrame, outstanding: DataFrame) -> DataFrame:
    """Left: without a ledger row the current balances stay NULL."""
    return leases.join(outstanding.drop("currency", "closing_fx"), "lease_id", "left")
