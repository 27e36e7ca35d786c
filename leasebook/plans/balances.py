"""What each lease still owes at the cut-off, and what it is contracted to repay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import COMPAT, Params
from leasebook.functions import allocation as al
from leasebook.model import TOTAL, Book
from leasebook.operators import aggregates as agg
from leasebook.operators import filters as flt
from leasebook.operators import joins as jn
from leasebook.plans import ledger as lg

BALANCE_KEYS = ("lease_id", "currency", "closing_fx")


def dues(book: Book, params: Params = Params(), cash: DataFrame | None = None) -> DataFrame:
    """Each ledger row with what is still due on it, without its lease's columns."""
    rows = lg.ledger_without_lease(book, params, cash)
    return corrected_dues_frame(rows) if params.corrected else agg.dues_frame(rows)


def of_known_leases(totals: DataFrame, lease: DataFrame) -> DataFrame:
    """Totals per lease id, after the currency and closing rate of the leases that exist."""
    return lease.select(*BALANCE_KEYS).join(totals, "lease_id")


def outstanding_balance(book: Book, params: Params = Params(),
                        cash: DataFrame | None = None) -> DataFrame:
    """Principal, VAT and residual still due per lease at the cut-off, and their total.

    Each due is summed and rounded to whole units; ``outstanding`` adds the
    unrounded sums and rounds once, so parts need not add up to it.
    """
    return of_known_leases(agg.dues_by_lease(dues(book, params, cash), ["lease_id"]), book.lease)


def corrected_dues_frame(ledger: DataFrame) -> DataFrame:
    dues = al.corrected_dues(
        F.col("paid_gross"), F.col("paid_vat"), F.col("interest"), F.col("principal"),
        F.col("scheduled_vat"), F.col("terminal_value"), F.col("is_residual"))
    return ledger.select(
        "*",
        dues["interest"].alias("interest_due"),
        dues["principal"].alias("principal_due"),
        dues["vat"].alias("vat_due"),
        dues["residual"].alias("residual_due"),
    )


def interest_arrears(book: Book, params: Params = Params()) -> DataFrame:
    """Interest still owed per lease by the historical allocation rule, rounded to units."""
    totals = dues(book, params.with_(policy=COMPAT)).groupBy("lease_id").agg(
        F.round(F.sum("interest_due"), 0).cast(TOTAL).alias("interest_due"))
    return of_known_leases(totals, book.lease)


def contractual_principal(book: Book, params: Params = Params()) -> DataFrame:
    """Scheduled principal, residual, buy-out and VAT per lease, ignoring payments.

    VAT matches on instalment id alone, so a VAT row carrying another lease's
    id still counts and two VAT rows count the instalment twice. Leases absent
    from the lease table still get a row.
    """
    if params.corrected:
        return contractual_principal_corrected(book)
    live = flt.live_cashflows(book.cashflow).select(
        "cashflow_id", "lease_id", "principal", "residual_value", "buyout")
    return agg.contractual_totals(jn.join_vat_by_cashflow(live, book.vat))


def contractual_principal_corrected(book: Book) -> DataFrame:
    """Contractual totals with the ledger's VAT rule, missing amounts counted as 0."""
    live = flt.live_cashflows(book.cashflow).select(
        "cashflow_id", "lease_id", "principal", "residual_value", "buyout", "is_residual")
    rows = live.join(lg.vat_by_instalment(book.vat), ["cashflow_id", "lease_id"], "left")
    zero = F.lit(0)
    ex_vat = F.sum(F.coalesce("principal", zero) + F.coalesce("residual_value", zero)
                   + F.coalesce("buyout", zero))
    vat = F.sum(F.coalesce(al.scheduled_vat(F.col("is_residual"), F.col("vat_kept")), zero))
    return rows.groupBy("lease_id").agg(
        (ex_vat + vat).cast(TOTAL).alias("contractual"),
        ex_vat.cast(TOTAL).alias("contractual_ex_vat"),
        vat.cast(TOTAL).alias("contractual_vat"),
    )
