"""What each instalment bills: instalment, residual value, buy-out and VAT, missing parts 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.model import TOTAL, Book
from leasebook.operators import filters as flt
from leasebook.plans.ledger import vat_by_instalment


def billed_instalments(book: Book, with_initial: bool = False) -> DataFrame:
    """``cashflow_id, lease_id, due_date, bill`` of the current schedules' instalments.

    The VAT of all rows that match an instalment on both ids counts. ``with_initial`` adds the
    initial rents.
    """
    rows = book.cashflow.where(F.col("sync_status") == "Active") if with_initial else flt.live_cashflows(book.cashflow)
    parts = ["instalment", "residual_value", "buyout", "vat_kept"]
    bill = sum((F.coalesce(part, F.lit(0)) for part in parts[1:]), F.coalesce(parts[0], F.lit(0)))
    return rows.select("cashflow_id", "lease_id", "due_date", *parts[:3]) \
        .join(vat_by_instalment(book.vat), ["cashflow_id", "lease_id"], "left") \
        .select("cashflow_id", "lease_id", "due_date", bill.cast(TOTAL).alias("bill"))
