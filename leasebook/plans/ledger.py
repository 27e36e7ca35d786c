"""The instalment ledger: each live scheduled instalment beside the cash received for it.

Plan shape. Payments are filtered to the cut-off and reduced to one row per
invoice (partial aggregation, so a heavily paid invoice is combined
map-side). Live instalments meet VAT and valid invoices on
``(cashflow_id, lease_id)``, which is unique per instalment, so those
shuffles are even however skewed a lease is. The per-invoice totals join the
invoices first: many instalments have no invoice, and joined on ``invoice_id``
they would all meet in one task. Only after grouping to the ledger grain are the lease's
attributes joined, on ``lease_id``: the lease table has one row per id, so
this join is either broadcast (when Spark measures it small) or sort-merged
with AQE splitting an oversized lease partition. Totals per lease start from
:func:`ledger_without_lease` instead and join the leases last, so a lease's rows
are summed where they are and never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import Params
from leasebook.functions import allocation as al
from leasebook.model import TOTAL, Book
from leasebook.operators import aggregates as agg
from leasebook.operators import filters as flt
from leasebook.operators import joins as jn

LEASE_ATTRS = ["lease_id", "lease_name", "draw", "currency", "closing_fx"]
SCHEDULE_COLS = ["cashflow_id", "lease_id", "period", "interest", "principal", "instalment",
                 "residual_value", "buyout", "is_residual", "due_date"]
CASH_COLS = ["pay_rows", "amount_rows", "amount_sum", "vat_rows", "vat_sum"]


def cash_by_invoice(book: Book, params: Params) -> DataFrame:
    """Valid payments up to the cut-off, as per-invoice row counts and sums."""
    payments = flt.payments_as_of(book.payment, params.as_of, params.payment_statuses,
                                  params.payments_recorded_before)
    return agg.payment_totals(payments)


def matched_instalments(book: Book, params: Params, cash: DataFrame | None = None) -> DataFrame:
    """Live instalments joined to their VAT rows, valid invoices and invoice cash.

    One row per instalment, VAT row and invoice, as the historical report
    matched them; the cash of each invoice arrives already summed.
    """
    cash = cash if cash is not None else cash_by_invoice(book, params)
    live = flt.live_cashflows(book.cashflow).select(*SCHEDULE_COLS)
    with_vat = jn.join_vat(live, book.vat)
    invoices = jn.join_payments(flt.valid_invoices(book.invoice, params.invoice_statuses), cash)
    return jn.join_invoices(with_vat, invoices, CASH_COLS)


def ledger_rows(matched: DataFrame) -> DataFrame:
    """Ledger columns of each matched row, before grouping."""
    return matched.select(
        "lease_id", "period", "interest", "principal", "instalment",
        al.scheduled_vat(F.col("is_residual"), F.col("vat_kept")).alias("scheduled_vat"),
        al.terminal_value(F.col("residual_value"), F.col("buyout")).alias("terminal_value"),
        "is_residual", "invoice_is_initial", "due_date", "vat_kept", *CASH_COLS,
    )


def with_lease_attrs(grouped: DataFrame, lease: DataFrame) -> DataFrame:
    """Attach lease name, draw, currency and closing rate; drops unknown leases."""
    return grouped.join(lease.select(*LEASE_ATTRS), "lease_id")


def ledger_without_lease(book: Book, params: Params = Params(), cash: DataFrame | None = None) -> DataFrame:
    """The ledger without its lease columns, and with the rows of unknown leases."""
    if params.corrected:
        return _corrected_rows(book, params, cash)
    return agg.ledger_grain(ledger_rows(matched_instalments(book, params, cash)))


def instalment_ledger(book: Book, params: Params = Params(),
                      cash: DataFrame | None = None) -> DataFrame:
    """Scheduled amounts beside the cash received up to the cut-off.

    One row per distinct value of the 14 ledger keys: identical instalments
    of a lease merge, and an instalment with both an initial and an ordinary
    invoice appears twice. Repeated payment or VAT rows count each time.
    Unpaid instalments stay, with sums of 0. ``cash`` may supply per-invoice
    totals computed elsewhere (for example by a stream).
    """
    if params.corrected:
        return instalment_ledger_corrected(book, params, cash)
    return with_lease_attrs(ledger_without_lease(book, params, cash), book.lease).select(
        *agg.LEDGER_KEYS, "paid_gross", "paid_vat")


def vat_by_instalment(vat: DataFrame) -> DataFrame:
    """VAT kept per instalment, rows matching on instalment and lease summed."""
    return vat.groupBy("cashflow_id", "lease_id").agg(F.sum("vat_kept").alias("vat_kept"))


def invoice_cash_by_instalment(book: Book, params: Params,
                               cash: DataFrame | None = None) -> DataFrame:
    """Per instalment: whether a valid invoice is initial, and the cash of all of them."""
    cash = cash if cash is not None else cash_by_invoice(book, params)
    invoices = flt.valid_invoices(book.invoice, params.invoice_statuses) \
        .select("invoice_id", "cashflow_id", "lease_id", "is_initial")
    return invoices.join(cash, "invoice_id", "left").groupBy("cashflow_id", "lease_id").agg(
        F.max(F.when(F.col("is_initial") == 1, 1).otherwise(0)).alias("invoice_is_initial"),
        F.coalesce(F.sum("pay_rows"), F.lit(0)).alias("pay_rows"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("vat_sum").alias("vat_sum"),
    )


def instalment_ledger_corrected(book: Book, params: Params = Params(),
                                cash: DataFrame | None = None) -> DataFrame:
    """One row per live instalment; VAT summed first; an initial invoice counted once.

    An instalment whose valid invoices include an initial one, and that has
    any valid payment by the cut-off, is paid its instalment plus scheduled
    VAT once. Otherwise it is credited the amounts of all its valid invoices'
    payments, repeated rows each time.
    """
    return with_lease_attrs(_corrected_rows(book, params, cash), book.lease).select(
        "cashflow_id", *agg.LEDGER_KEYS, "paid_gross", "paid_vat")


def _corrected_rows(book: Book, params: Params, cash: DataFrame | None) -> DataFrame:
    return credit_cash(live_with_vat(book).join(
        invoice_cash_by_instalment(book, params, cash), ["cashflow_id", "lease_id"], "left"))


def live_with_vat(book: Book) -> DataFrame:
    """One row per live instalment, with the VAT kept for it."""
    live = flt.live_cashflows(book.cashflow).select(*SCHEDULE_COLS)
    return live.join(vat_by_instalment(book.vat), ["cashflow_id", "lease_id"], "left")


def credit_cash(rows: DataFrame, *carry: str) -> DataFrame:
    """The corrected ledger's columns from instalments beside their invoices' cash.

    ``carry`` names further columns to keep.
    """
    t = al.scheduled_vat(F.col("is_residual"), F.col("vat_kept"))
    paid_once = (F.col("invoice_is_initial") == 1) & (F.col("pay_rows") > 0)
    return rows.select(
        "cashflow_id", "lease_id", "period", "interest", "principal", "instalment",
        t.alias("scheduled_vat"),
        al.terminal_value(F.col("residual_value"), F.col("buyout")).alias("terminal_value"),
        "is_residual", "invoice_is_initial", "due_date",
        F.when(paid_once, F.col("instalment") + t)
         .otherwise(F.coalesce(F.col("amount_sum"), F.lit(0))).cast(TOTAL).alias("paid_gross"),
        F.when(paid_once, t)
         .otherwise(F.coalesce(F.col("vat_sum"), F.lit(0))).cast(TOTAL).alias("paid_vat"), *carry,
    )
