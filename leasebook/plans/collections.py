"""Cash and credit views over the instalment ledger: settlement, arrears, collections.

All start from the corrected ledger (one row per live instalment) with
``S``, the amount scheduled before VAT (interest plus principal, or the
terminal value on a residual row; missing parts 0) and ``N``, the net cash
received (paid gross minus paid VAT; missing amounts 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebook.config import CORRECTED, Params
from leasebook.functions.allocation import scheduled_before_vat
from leasebook.model import TOTAL, Book
from leasebook.operators import filters as flt
from leasebook.operators.prefix import running_sum
from leasebook.plans.ledger import instalment_ledger_corrected, ledger_without_lease
from leasebook.plans.quality import distinct_payments


def _zero() -> Column:
    return F.lit(0)


def settled_ledger(book: Book, params: Params = Params()) -> DataFrame:
    """The corrected ledger with ``scheduled`` (S) and ``net_paid`` (N)."""
    return with_settlement(instalment_ledger_corrected(book, params.with_(policy=CORRECTED)))


def settled_rows(book: Book, params: Params = Params()) -> DataFrame:
    """:func:`settled_ledger` before its leases are joined, for totals per lease."""
    return with_settlement(ledger_without_lease(book, params.with_(policy=CORRECTED)))


def _of_known_leases(totals: DataFrame, book: Book) -> DataFrame:
    return totals.join(book.lease.select("lease_id"), "lease_id", "left_semi")


def with_settlement(ledger: DataFrame) -> DataFrame:
    """Add what each row was scheduled to bring before VAT, and the net cash it got."""
    s = scheduled_before_vat(F.col("interest"), F.col("principal"), F.col("terminal_value"),
                             F.col("is_residual"))
    n = F.coalesce(F.col("paid_gross"), _zero()) - F.coalesce(F.col("paid_vat"), _zero())
    return ledger.select("*", s.cast(TOTAL).alias("scheduled"), n.cast(TOTAL).alias("net_paid"))


def instalment_settlement_status(book: Book, params: Params = Params()) -> DataFrame:
    """Each live instalment as unpaid, partial, paid or overpaid at the cut-off."""
    s, n = F.col("scheduled"), F.col("net_paid")
    status = (F.when(n <= 0, "unpaid").when(n < s, "partial").when(n == s, "paid")
              .otherwise("overpaid"))
    return settled_ledger(book, params).select(
        "cashflow_id", "lease_id", "due_date", "scheduled", "net_paid", status.alias("status"),
        (F.col("due_date") <= F.lit(params.as_of)).alias("past_due"))


def _pos(c: Column) -> Column:
    return F.when(c > 0, c).otherwise(_zero())


# Days past due, both ends included.
AGEING_BUCKETS = [("d1_30", 1, 30), ("d31_60", 31, 60), ("d61_90", 61, 90),
                  ("d91_180", 91, 180), ("d181_plus", 181, None)]


def arrears_ageing(book: Book, params: Params = Params()) -> DataFrame:
    """Unpaid scheduled amounts of past-due instalments, by days past due, per lease."""
    rows = settled_rows(book, params).where(F.col("due_date") < F.lit(params.as_of))
    unpaid = _pos(F.col("scheduled") - _pos(F.col("net_paid")))
    days = F.datediff(F.lit(params.as_of), F.col("due_date"))
    aggs = []
    for name, lo, hi in AGEING_BUCKETS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        aggs.append(F.coalesce(F.sum(F.when(cond, unpaid)), _zero()).cast(TOTAL).alias(name))
    per_lease = _of_known_leases(rows.groupBy("lease_id").agg(*aggs), book)
    total = sum((F.col(n) for n, _, _ in AGEING_BUCKETS), _zero()).cast(TOTAL)
    return per_lease.select("*", total.alias("total")).where(F.col("total") > 0)


def delinquency_days(book: Book, params: Params = Params()) -> DataFrame:
    """Days past due per lease, from its oldest instalment not fully paid."""
    open_rows = settled_rows(book, params).where(
        (F.col("due_date") < F.lit(params.as_of)) & (F.col("net_paid") < F.col("scheduled")))
    return _of_known_leases(open_rows.groupBy("lease_id").agg(
        F.min("due_date").alias("oldest_due"),
        F.count(F.lit(1)).cast("bigint").alias("open_instalments")), book).select(
        "lease_id", "oldest_due",
        F.datediff(F.lit(params.as_of), F.col("oldest_due")).cast("int").alias("days_past_due"),
        "open_instalments")


def overpaid_instalments(book: Book, params: Params = Params()) -> DataFrame:
    """Live instalments that received more net cash than scheduled."""
    rows = settled_ledger(book, params).where(F.col("net_paid") > F.col("scheduled"))
    return rows.select("cashflow_id", "lease_id", "scheduled", "net_paid",
                       (F.col("net_paid") - F.col("scheduled")).cast(TOTAL).alias("excess"))


def collection_rate_by_vintage(book: Book, params: Params = Params()) -> DataFrame:
    """Share of amounts already due that was collected, per closing year and currency."""
    rows = settled_ledger(book, params).where(F.col("due_date") <= F.lit(params.as_of))
    years = book.lease.select("lease_id", F.year("closing_date").alias("closing_year"))
    collected = F.least(_pos(F.col("net_paid")), F.col("scheduled"))
    out = rows.join(years, "lease_id").groupBy("closing_year", "currency").agg(
        F.sum("scheduled").cast(TOTAL).alias("due"), F.sum(collected).cast(TOTAL).alias("collected"))
    rate = F.when(F.col("due") != 0, F.col("collected").cast("double") / F.col("due").cast("double"))
    return out.select(F.col("closing_year").cast("int"), "currency", "due", "collected",
                      rate.alias("rate"))


def vat_reconciliation(book: Book, params: Params = Params()) -> DataFrame:
    """Per lease: VAT scheduled on live instalments against VAT received by the cut-off."""
    out = settled_rows(book, params).groupBy("lease_id").agg(
        F.sum(F.coalesce("scheduled_vat", _zero())).cast(TOTAL).alias("scheduled_vat"),
        F.sum(F.coalesce("paid_vat", _zero())).cast(TOTAL).alias("paid_vat"),
        F.count(F.when(F.col("scheduled_vat").isNull(), 1)).cast("bigint").alias("missing_vat_rows"))
    return _of_known_leases(out, book).select("lease_id", "scheduled_vat", "paid_vat",
                      (F.col("scheduled_vat") - F.col("paid_vat")).cast(TOTAL).alias("gap"),
                      "missing_vat_rows")


FIFO_ORDER = ["due_date", "period", "cashflow_id"]


def fifo_block() -> Column:
    """Consecutive runs of the FIFO order: one due date and period, at most 65,536 ids."""
    return F.struct(F.col("due_date"), F.col("period"),
                    F.floor(F.col("cashflow_id") / F.lit(65536)).alias("id_block"))


def fifo_cash_application(book: Book, params: Params = Params()) -> DataFrame:
    """Each lease's net cash applied to its instalments oldest first.

    Cash ``C`` is the lease's total positive net cash. With ``T`` the running
    total of scheduled amounts before an instalment, it takes
    ``min(S, max(C - T, 0))``; the running totals come from
    :func:`leasebook.operators.prefix.running_sum`, so no task sorts a whole lease.
    """
    rows = settled_ledger(book, params).select(
        "cashflow_id", "lease_id", "due_date", "period", "scheduled",
        _pos(F.col("net_paid")).alias("cash"))
    cash = rows.groupBy("lease_id").agg(F.sum("cash").alias("lease_cash"))
    ran = running_sum(rows, "lease_id", FIFO_ORDER, "scheduled", "through", fifo_block())
    before = F.col("through") - F.col("scheduled")
    applied = F.least(F.col("scheduled"), _pos(F.col("lease_cash") - before))
    return ran.join(cash, "lease_id").select(
        "cashflow_id", "lease_id", "due_date", "scheduled", applied.cast(TOTAL).alias("applied"),
        (F.col("scheduled") - applied).cast(TOTAL).alias("remaining"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def collections_by_month(book: Book, params: Params = Params()) -> DataFrame:
    """Valid cash collected per calendar month and lease currency, each payment once."""
    p = distinct_payments(book.payment).where(
        F.col("status_id").isin(list(params.payment_statuses)) & F.col("payment_date").isNotNull())
    inv = book.invoice.select("invoice_id", "lease_id")
    cur = book.lease.select("lease_id", "currency")
    rows = p.join(inv, "invoice_id", "left").join(cur, "lease_id", "left")
    return rows.groupBy(month_start(F.col("payment_date")).alias("month_start"), "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount"), _zero()).cast(TOTAL).alias("amount"),
        F.coalesce(F.sum("amount_vat"), _zero()).cast(TOTAL).alias("amount_vat"))


def channel(reference: Column) -> Column:
    """First blank-separated word of a bank reference, upper-cased; NULL when empty."""
    word = F.split(F.regexp_replace(reference, r"(?U)^\s+", ""), r"(?U)\s+").getItem(0)
    return F.when(word != "", F.upper(word))


def collections_by_channel(book: Book, params: Params = Params()) -> DataFrame:
    """Valid cash by payment channel and year, the channel read from the bank reference."""
    p = distinct_payments(book.payment).where(F.col("status_id").isin(list(params.payment_statuses)))
    return p.groupBy(channel(F.col("bank_reference")).alias("channel"),
                     F.year("payment_date").alias("payment_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount"), _zero()).cast(TOTAL).alias("amount"))


def expected_vs_received(book: Book, params: Params = Params()) -> DataFrame:
    """Cash the live schedules expected per month and currency against cash that arrived."""
    ledger = settled_ledger(book, params.with_(as_of=None))
    expected = ledger.groupBy(month_start(F.col("due_date")).alias("month_start"), "currency") \
        .agg(F.sum("scheduled").alias("expected"))
    live = ledger.select("cashflow_id", "lease_id", "currency")
    valid = flt.valid_invoices(book.invoice, params.invoice_statuses) \
        .select("invoice_id", "cashflow_id", "lease_id")
    p = distinct_payments(book.payment).where(
        F.col("status_id").isin(list(params.payment_statuses)) & F.col("amount").isNotNull()
        & F.col("amount_vat").isNotNull() & F.col("payment_date").isNotNull())
    received = p.join(valid, "invoice_id").join(live, ["cashflow_id", "lease_id"]) \
        .groupBy(month_start(F.col("payment_date")).alias("month_start"), "currency") \
        .agg(F.sum(F.col("amount") - F.col("amount_vat")).alias("received"))
    e, r = expected.alias("e"), received.alias("r")
    both = e.join(r, [F.col("e.month_start").eqNullSafe(F.col("r.month_start")),
                      F.col("e.currency").eqNullSafe(F.col("r.currency"))], "full")
    return both.select(
        F.coalesce(F.col("e.month_start"), F.col("r.month_start")).alias("month_start"),
        F.coalesce(F.col("e.currency"), F.col("r.currency")).alias("currency"),
        F.coalesce("expected", _zero()).cast(TOTAL).alias("expected"),
        F.coalesce("received", _zero()).cast(TOTAL).alias("received"))


def runoff_projection(book: Book, params: Params = Params()) -> DataFrame:
    """Scheduled cash flows after the cut-off, by month and lease currency."""
    live = flt.live_cashflows(book.cashflow).where(F.col("due_date") > F.lit(params.as_of))
    rows = live.join(book.lease.select("lease_id", "currency"), "lease_id")
    return rows.groupBy(month_start(F.col("due_date")).alias("month_start"), "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("instalments"),
        F.coalesce(F.sum("interest"), _zero()).cast(TOTAL).alias("interest"),
        F.coalesce(F.sum("principal"), _zero()).cast(TOTAL).alias("principal"),
        F.coalesce(F.sum(F.col("residual_value") + F.col("buyout")), _zero()).cast(TOTAL)
        .alias("terminal_value"))


def paid_invoices_by_month_approx(book: Book, params: Params = Params(),
                                  rsd: float = 0.01) -> DataFrame:
    """Approximate distinct invoices paid per month (HyperLogLog++, relative error ``rsd``)."""
    p = book.payment.where(F.col("status_id").isin(list(params.payment_statuses))
                           & F.col("payment_date").isNotNull())
    return p.groupBy(month_start(F.col("payment_date")).alias("month_start")).agg(
        F.approx_count_distinct("invoice_id", rsd).cast("double").alias("invoices"))


def audit_sample_payments(book: Book, fraction: float = 0.01, seed: int = 20231130) -> DataFrame:
    """A reproducible sample of payments: each id kept with probability ``fraction``.

    The draw is a hash of the id and the seed, so it is independent per id,
    the same on every rerun, and the same whichever status stratum the id is in.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("payment_id"), F.lit(seed)), F.lit(buckets))
    kept = book.payment.where(draw < F.lit(int(fraction * buckets)))
    return distinct_payments(kept).select("payment_id", "invoice_id", "status_id",
                                          "payment_date", "amount")

