"""Aggregations of the borrowing base.

Cash is reduced to one row per invoice before it meets the schedule. The
ledger then joins a handful of rows per instalment instead of every payment,
and the per-invoice counts it carries reproduce row-by-row sums exactly,
NULLs included. Every ``groupBy`` here plans as a partial aggregate before the
shuffle, so a lease holding many rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebook.functions import allocation as al
from leasebook.model import TOTAL

# Ledger grain: the value of these columns identifies a ledger row, so
# identical instalments of one lease merge into one row.
LEDGER_KEYS = [
    "lease_id", "lease_name", "draw", "period", "interest", "principal", "instalment",
    "scheduled_vat", "currency", "closing_fx", "terminal_value", "is_residual",
    "invoice_is_initial", "due_date",
]
# The keys that come from the instalment side; the lease's attributes follow
# from lease_id, which is unique in the lease table.
SCHEDULE_KEYS = [k for k in LEDGER_KEYS
                 if k not in ("lease_name", "draw", "currency", "closing_fx")]


def payment_totals(payment: DataFrame) -> DataFrame:
    """Per invoice: payment rows, rows with an amount and VAT amount, and their sums."""
    return payment.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("pay_rows"),
        F.count("amount").alias("amount_rows"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount_vat").alias("vat_rows"),
        F.sum("amount_vat").alias("vat_sum"),
    )


def _replicated(rows: Column, nonnull_rows: Column, value: Column) -> Column:
    """Sum of ``value`` over ``nonnull_rows`` of ``rows`` payment rows, 0 over the rest.

    Equals summing row by row: NULL only when every row would give NULL.
    """
    return (F.when(F.coalesce(nonnull_rows, F.lit(0)) == 0, F.lit(0))
            .when(value.isNull(), F.when(rows > nonnull_rows, F.lit(0)))
            .otherwise(nonnull_rows * value))


def paid_gross_part(initial: Column, instalment: Column) -> Column:
    """Cash received (VAT included) credited through one invoice.

    Each payment with an amount counts the amount, or the scheduled instalment
    when the invoice is an initial one; a payment without amount counts 0.
    """
    return F.when(initial == 1, _replicated(F.col("pay_rows"), F.col("amount_rows"), instalment)) \
        .otherwise(F.coalesce(F.col("amount_sum"), F.lit(0)))


def paid_vat_part(initial: Column, instalment: Column, vat_kept: Column) -> Column:
    """VAT received through one invoice; on an initial invoice, instalment plus VAT kept."""
    return F.when(initial == 1, _replicated(F.col("pay_rows"), F.col("vat_rows"),
                                            instalment + vat_kept)) \
        .otherwise(F.coalesce(F.col("vat_sum"), F.lit(0)))


def paid_gross(joined: DataFrame) -> Column:
    return F.sum(paid_gross_part(F.col("invoice_is_initial"), F.col("instalment"))) \
        .cast(TOTAL).alias("paid_gross")


def paid_vat(joined: DataFrame) -> Column:
    return F.sum(paid_vat_part(F.col("invoice_is_initial"), F.col("instalment"),
                               F.col("vat_kept"))).cast(TOTAL).alias("paid_vat")


def ledger_grain(joined: DataFrame, keys: list[str] = SCHEDULE_KEYS) -> DataFrame:
    """Collapse the payment fan-out to the ledger grain, summing cash received."""
    return joined.groupBy(*keys).agg(paid_gross(joined), paid_vat(joined))


def _rounded_sum(c: str) -> Column:
    return F.round(F.sum(c), 0).cast(TOTAL)


def due_components(dues: DataFrame, keys=("lease_id", "currency", "closing_fx")) -> DataFrame:
    """Per lease: principal, VAT and residual due, each summed and rounded to whole units."""
    return dues.groupBy(*keys).agg(
        _rounded_sum("principal_due").alias("principal_due"),
        _rounded_sum("vat_due").alias("vat_due"),
        _rounded_sum("residual_due").alias("residual_due"),
    )


def due_total(dues: DataFrame, keys=("lease_id", "currency", "closing_fx")) -> DataFrame:
    """Per lease: the three unrounded sums added, then rounded once. NULL if any is NULL."""
    return dues.groupBy(*keys).agg(_total_expr().alias("outstanding"))


def _total_expr() -> Column:
    return F.round(F.sum("principal_due") + F.sum("vat_due") + F.sum("residual_due"), 0) \
        .cast(TOTAL)


def dues_by_lease(dues: DataFrame, keys=("lease_id", "currency", "closing_fx")) -> DataFrame:
    """:func:`due_components` and :func:`due_total` in one aggregate."""
    return dues.groupBy(*keys).agg(
        _rounded_sum("principal_due").alias("principal_due"),
        _rounded_sum("vat_due").alias("vat_due"),
        _rounded_sum("residual_due").alias("residual_due"),
        _total_expr().alias("outstanding"),
    )


def contractual_totals(joined: DataFrame) -> DataFrame:
    """Per lease, unrounded: principal, residual and buy-out, plus VAT, and their total.

    A component NULL on all of a lease's rows makes every total containing it NULL.
    """
    ex_vat = F.sum("principal") + F.sum("residual_value") + F.sum("buyout")
    vat = F.sum("vat_kept")
    return joined.groupBy("lease_id").agg(
        (ex_vat + vat).cast(TOTAL).alias("contractual"),
        ex_vat.cast(TOTAL).alias("contractual_ex_vat"),
        vat.cast(TOTAL).alias("contractual_vat"),
    )


def dues_frame(ledger: DataFrame) -> DataFrame:
    """Each compat ledger row with its interest, principal, VAT and residual due."""
    g, v = F.col("paid_gross"), F.col("paid_vat")
    i, p = F.col("interest"), F.col("principal")
    return ledger.select(
        "*",
        al.interest_due(g, v, i).alias("interest_due"),
        al.principal_due(g, v, i, p, F.col("is_residual")).alias("principal_due"),
        al.vat_due(v, F.col("scheduled_vat")).alias("vat_due"),
        al.residual_due(g, v, F.col("terminal_value")).alias("residual_due"),
    )
