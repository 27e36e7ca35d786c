"""Proposals for cash booked on invoices that do not exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import Params
from leasebook.model import TOTAL, Book
from leasebook.operators import filters as flt
from leasebook.plans.billing import billed_instalments
from leasebook.plans.quality import distinct_payments


def open_invoices(book: Book, params: Params = Params()) -> DataFrame:
    """Valid invoices of live instalments that never got a valid payment, with what they bill."""
    paid = flt.payments_as_of(book.payment, None, params.payment_statuses)
    return flt.valid_invoices(book.invoice, params.invoice_statuses) \
        .select("invoice_id", "cashflow_id", "lease_id") \
        .join(paid, "invoice_id", "left_anti") \
        .join(billed_instalments(book), ["cashflow_id", "lease_id"])


def unmatched_cash_proposals(book: Book, params: Params = Params()) -> DataFrame:
    """For each valid payment on an unknown invoice, the open invoice that it most likely settles.

    That is the one that bills exactly the payment's amount and falls due nearest to the payment
    date, before or after; ties go to the smaller ``invoice_id``. ``rivals`` counts the other
    payments with the same proposal.

    Payments and invoices are first reduced to one row for each amount and day. So however many
    share an amount, the search looks at no more rows of it than there are days in the book.
    """
    cash = distinct_payments(flt.payments_as_of(book.payment, None, params.payment_statuses)) \
        .join(book.invoice, "invoice_id", "left_anti").select("payment_id", "amount", "payment_date")
    paid = cash.where("amount is not null and payment_date is not null") \
        .groupBy(F.col("amount").cast(TOTAL).alias("bill"), F.col("payment_date").alias("day")) \
        .agg(F.count(F.lit(1)).alias("payments"))
    due = open_invoices(book, params).groupBy("bill", F.col("due_date").alias("day")) \
        .agg(F.min_by("lease_id", "invoice_id").alias("lease_id"), F.min("invoice_id").alias("invoice_id")) \
        .select("bill", "day", F.struct("day", "invoice_id", "lease_id").alias("invoice"))

    by_day = Window.partitionBy("bill").orderBy("day")
    before = F.last("invoice", ignorenulls=True).over(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("invoice", ignorenulls=True).over(by_day.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    near = paid.unionByName(due, allowMissingColumns=True) \
        .select("bill", "day", "payments", before.alias("before"), after.alias("after")) \
        .where("payments is not null")
    distance = [F.struct(F.abs(F.datediff("day", f"{side}.day")), F.col(f"{side}.invoice_id")) for side in ("before", "after")]
    first = F.when(F.col("before").isNull(), F.col("after")).when(F.col("after").isNull(), F.col("before")) \
        .when(distance[0] <= distance[1], F.col("before")).otherwise(F.col("after"))
    found = near.withColumn("invoice", first).where("invoice is not null").select(
        F.col("bill").alias("amount"), F.col("day").alias("payment_date"),
        F.col("invoice.invoice_id").alias("proposed_invoice_id"), "invoice.lease_id",
        F.datediff("day", "invoice.day").alias("days_late"),
        F.sum("payments").over(Window.partitionBy("invoice.invoice_id")).alias("same"))
    return cash.join(found, ["amount", "payment_date"], "left").select(
        "payment_id", "amount", "payment_date", "proposed_invoice_id", "lease_id", "days_late",
        F.coalesce(F.col("same") - 1, F.lit(0)).alias("rivals"))
