"""Each building block of the report run on its own over the whole book.

These jobs expose the intermediate results a credit analyst checks the report by:
the filtered inputs, every join, the per-row allocation and the conversions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.config import Params
from leasebook.functions import ageing, allocation as al, money, upper_labels as _upper
from leasebook.model import EXTRACT_COLUMNS, conform_table as _conform, parse_types as _parse
from leasebook.operators import aggregates as agg
from leasebook.operators import filters as flt
from leasebook.operators import joins as jn
from leasebook.plans import balances, ledger, report
from leasebook.sources.tables import load_book, read_table

P = Params()


def conform_table(spark: SparkSession, book_dir: str) -> DataFrame:
    """The instalment table cut to its manifest columns, typed."""
    return _conform(read_table(spark, book_dir, "cashflows"), "cashflows")



def live_cashflows(spark: SparkSession, book_dir: str) -> DataFrame:
    return flt.live_cashflows(load_book(spark, book_dir, manifest_only=True).cashflow)


def valid_invoices(spark: SparkSession, book_dir: str) -> DataFrame:
    return flt.valid_invoices(load_book(spark, book_dir, manifest_only=True).invoice,
                              P.invoice_statuses)


def payments_as_of(spark: SparkSession, book_dir: str) -> DataFrame:
    return flt.payments_as_of(load_book(spark, book_dir, manifest_only=True).payment, P.as_of,
                              P.payment_statuses)


def current_metrics(spark: SparkSession, book_dir: str) -> DataFrame:
    return flt.current_metrics(load_book(spark, book_dir, manifest_only=True).metrics)


def allowed_status(spark: SparkSession, book_dir: str) -> DataFrame:
    return flt.allowed_status(load_book(spark, book_dir, manifest_only=True).lease, P.statuses)


def excluded_detail(spark: SparkSession, book_dir: str) -> DataFrame:
    return flt.excluded_detail(load_book(spark, book_dir, manifest_only=True).lease,
                               P.excluded_details)


def closing_window(spark: SparkSession, book_dir: str) -> DataFrame:
    return flt.closing_window(load_book(spark, book_dir, manifest_only=True).lease,
                              P.closing_floor, P.as_of)


def extract_lease_ids(spark: SparkSession, book_dir: str) -> DataFrame:
    """Lease ids listed in the text extract, as numbers."""
    ext = read_table(spark, book_dir, "lease_extract")
    return ext.select(F.trim("idLeaseParameters").try_cast("bigint").alias("lease_id")) \
        .where(F.col("lease_id").isNotNull()).distinct()


def select_leases(spark: SparkSession, book_dir: str) -> DataFrame:
    """The report narrowed to the leases the text extract lists."""
    rep = report.collateral_report(load_book(spark, book_dir), params=P)
    return flt.select_leases(rep, extract_lease_ids(spark, book_dir))


def report_columns(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir)
    joined = report.eligible_with_inputs(book, balances.contractual_principal(book, P),
                                         balances.outstanding_balance(book, P), P)
    return report.report_columns(joined, P)


def join_schedule(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir, manifest_only=True)
    return jn.join_schedule(book.lease, book.cashflow)


def _live_schedule(book):
    return flt.live_cashflows(book.cashflow).select(*ledger.SCHEDULE_COLS)


def join_vat(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir, manifest_only=True)
    return jn.join_vat(_live_schedule(book), book.vat)


def join_invoices(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir, manifest_only=True)
    return jn.join_invoices(_live_schedule(book), flt.valid_invoices(book.invoice))


def join_payments(spark: SparkSession, book_dir: str) -> DataFrame:
    """Live instalments, their valid invoices and every valid payment up to the cut-off.

    Payments meet the invoices first, else all instalments without an invoice would meet in one task.
    """
    book = load_book(spark, book_dir, manifest_only=True)
    payments = flt.payments_as_of(book.payment, P.as_of).withColumnRenamed("status_id", "payment_status_id")
    paid = jn.join_payments(flt.valid_invoices(book.invoice), payments)
    return jn.join_invoices(_live_schedule(book), paid, [c for c in payments.columns if c != "invoice_id"]) \
        .withColumnRenamed("payment_status_id", "status_id")


def join_vat_by_cashflow(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir, manifest_only=True)
    return jn.join_vat_by_cashflow(flt.live_cashflows(book.cashflow), book.vat)


def join_metrics(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir, manifest_only=True)
    return jn.join_metrics(book.lease, flt.current_metrics(book.metrics))


def join_contractual(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir, manifest_only=True)
    return jn.join_contractual(report.eligible_leases(book.lease, P),
                               balances.contractual_principal(book, P))


def join_outstanding(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir, manifest_only=True)
    return jn.join_outstanding(report.eligible_leases(book.lease, P),
                               balances.outstanding_balance(book, P))


def _matched_rows(book) -> DataFrame:
    return ledger.ledger_rows(ledger.matched_instalments(book, P))


def ledger_grain(spark: SparkSession, book_dir: str) -> DataFrame:
    """The ledger grain: one row per distinct key, with how many matched rows it merges."""
    book = load_book(spark, book_dir, manifest_only=True)
    rows = _matched_rows(book).withColumn(
        "rows", F.greatest(F.coalesce(F.col("pay_rows"), F.lit(1)), F.lit(1)))
    grouped = rows.groupBy(*agg.SCHEDULE_KEYS).agg(F.sum("rows").alias("matched_rows"))
    return ledger.with_lease_attrs(grouped, book.lease).select(*agg.LEDGER_KEYS, "matched_rows")


def paid_gross(spark: SparkSession, book_dir: str) -> DataFrame:
    return ledger.instalment_ledger(load_book(spark, book_dir), P).drop("paid_vat")


def paid_vat(spark: SparkSession, book_dir: str) -> DataFrame:
    return ledger.instalment_ledger(load_book(spark, book_dir), P).drop("paid_gross")


def due_components(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir)
    return balances.of_known_leases(agg.due_components(balances.dues(book, P), ["lease_id"]), book.lease)


def due_total(spark: SparkSession, book_dir: str) -> DataFrame:
    book = load_book(spark, book_dir)
    return balances.of_known_leases(agg.due_total(balances.dues(book, P), ["lease_id"]), book.lease)


def contractual_totals(spark: SparkSession, book_dir: str) -> DataFrame:
    return balances.contractual_principal(load_book(spark, book_dir), P)


def _vat_rows(book) -> DataFrame:
    return jn.join_vat(flt.live_cashflows(book.cashflow), book.vat)


def scheduled_vat(spark: SparkSession, book_dir: str) -> DataFrame:
    """VAT scheduled per live instalment and matching VAT row; none on residual rows."""
    rows = _vat_rows(load_book(spark, book_dir, manifest_only=True))
    return rows.select("cashflow_id", "lease_id", "is_residual", "vat_kept",
                       al.scheduled_vat(F.col("is_residual"), F.col("vat_kept"))
                       .alias("scheduled_vat"))


def terminal_value(spark: SparkSession, book_dir: str) -> DataFrame:
    live = flt.live_cashflows(load_book(spark, book_dir, manifest_only=True).cashflow)
    return live.select("cashflow_id", "lease_id", "residual_value", "buyout",
                       al.terminal_value(F.col("residual_value"), F.col("buyout"))
                       .alias("terminal_value"))


def _dues(spark, book_dir) -> DataFrame:
    return agg.dues_frame(ledger.instalment_ledger(load_book(spark, book_dir), P))


def interest_due(spark: SparkSession, book_dir: str) -> DataFrame:
    return _dues(spark, book_dir).select(*agg.LEDGER_KEYS, "paid_gross", "paid_vat", "interest_due")


def principal_due(spark: SparkSession, book_dir: str) -> DataFrame:
    return _dues(spark, book_dir).select(*agg.LEDGER_KEYS, "paid_gross", "paid_vat",
                                         "principal_due")


def vat_due(spark: SparkSession, book_dir: str) -> DataFrame:
    return _dues(spark, book_dir).select(*agg.LEDGER_KEYS, "paid_gross", "paid_vat", "vat_due")


def residual_due(spark: SparkSession, book_dir: str) -> DataFrame:
    return _dues(spark, book_dir).select(*agg.LEDGER_KEYS, "paid_gross", "paid_vat",
                                         "residual_due")


def _report_inputs(spark, book_dir) -> DataFrame:
    book = load_book(spark, book_dir)
    return report.eligible_with_inputs(book, balances.contractual_principal(book, P),
                                       balances.outstanding_balance(book, P), P)


def draw_usd(spark: SparkSession, book_dir: str) -> DataFrame:
    leases = report.eligible_leases(load_book(spark, book_dir).lease, P)
    return leases.select("lease_id", "currency", "closing_fx", "draw",
                    money.draw_usd(F.col("draw"), F.col("currency"), F.col("closing_fx"))
                    .alias("draw_usd"))


def value_at_spot(spark: SparkSession, book_dir: str) -> DataFrame:
    j = _report_inputs(spark, book_dir)
    return j.select("lease_id", "currency", "contractual", "outstanding",
                    money.value_at_spot(F.col("contractual"), F.col("currency"), P.spot_fx)
                    .alias("contractual_at_spot"),
                    money.value_at_spot(F.col("outstanding"), F.col("currency"), P.spot_fx)
                    .alias("outstanding_at_spot"))


def value_at_closing(spark: SparkSession, book_dir: str) -> DataFrame:
    j = _report_inputs(spark, book_dir)
    fx = F.col("closing_fx")
    return j.select("lease_id", "currency", "closing_fx", "contractual", "outstanding",
                    money.value_at_closing(F.col("contractual"), F.col("currency"), fx)
                    .alias("contractual_at_closing"),
                    money.value_at_closing(F.col("outstanding"), F.col("currency"), fx)
                    .alias("outstanding_at_closing"))


def reported_fx(spark: SparkSession, book_dir: str) -> DataFrame:
    lease = load_book(spark, book_dir, manifest_only=True).lease
    return lease.select("lease_id", "currency", "closing_fx",
                        money.reported_fx(F.col("currency"), F.col("closing_fx"))
                        .alias("reported_fx"))


def seasoning(spark: SparkSession, book_dir: str) -> DataFrame:
    lease = load_book(spark, book_dir, manifest_only=True).lease
    return lease.select("lease_id", "first_payment_date",
                        ageing.seasoning(F.col("first_payment_date"), P.valuation)
                        .alias("seasoning"))


def remaining_life(spark: SparkSession, book_dir: str) -> DataFrame:
    lease = load_book(spark, book_dir, manifest_only=True).lease
    return lease.select("lease_id", "first_payment_date", "term_months",
                        ageing.remaining_life(F.col("first_payment_date"), F.col("term_months"),
                                              P.valuation).alias("remaining_life"))


def upper_labels(spark: SparkSession, book_dir: str) -> DataFrame:
    lease = load_book(spark, book_dir, manifest_only=True).lease
    return _upper(lease.select("lease_id", "lease_name", "currency"))


def parse_types(spark: SparkSession, book_dir: str) -> DataFrame:
    """The text extract typed leniently: values that do not parse become NULL."""
    ext = read_table(spark, book_dir, "lease_extract")
    renamed = ext.select(*[F.col(src).alias(ours) for src, ours in EXTRACT_COLUMNS.items()])
    return _parse(renamed, "leases")
