"""The borrowing-base report: eligibility, currency conversion and ageing per lease.

Plan shape. The three per-lease inputs (live metrics, contractual totals,
outstanding balances) are each one row per lease, so joining them to the
eligible leases shuffles on ``lease_id`` once and reuses that partitioning
for all three joins. Eligibility filters on the lease table are pushed into
its scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebook.config import Params
from leasebook.functions import ageing, money
from leasebook.model import Book
from leasebook.operators import filters as flt
from leasebook.operators import joins as jn
from leasebook.plans import balances as bal

REPORT_COLUMNS = [
    "lease_id", "funder", "lease_name", "product", "status", "draw_usd",
    "contractual_at_spot", "outstanding_at_spot", "contractual_at_closing",
    "outstanding_at_closing", "currency", "reported_fx", "industry", "equipment_type",
    "ltv", "coupon", "irr", "first_payment_date", "term_months", "seasoning",
    "remaining_life", "closing_date",
]


def eligible_leases(lease: DataFrame, params: Params = Params()) -> DataFrame:
    """Leases the facility may count: listed status, allowed detail, closed in the window."""
    leases = flt.allowed_status(lease, params.statuses)
    leases = flt.excluded_detail(leases, params.excluded_details, keep_null=params.corrected)
    return flt.closing_window(leases, params.closing_floor, params.as_of)


def metrics_for(book: Book, params: Params) -> DataFrame:
    """Live metrics versions, or those in force at ``params.metrics_as_of``."""
    if params.metrics_as_of is not None:
        return flt.metrics_in_force(book.metrics, params.metrics_as_of)
    return flt.current_metrics(book.metrics)


def report_columns(joined: DataFrame, params: Params = Params(), by: str | None = None) -> DataFrame:
    """Project, name and order the 22 report columns.

    For reports of several cut-offs at once, ``by`` names the column that holds each row's: it is
    the valuation date and comes first in the result.
    """
    spot = params.spot_fx
    local, report = params.local_currency, params.report_currency
    fx = F.col("closing_fx")
    if params.corrected:
        code = money.normalised_currency(F.col("currency"))

        def at(amount: Column, rate) -> Column:
            return money.convert_known(amount, code, rate, local, report)

        draw = at(F.col("draw"), fx)
        currency = code
        shown_fx = money.reported_fx(code, fx, report)
    else:
        cur = F.col("currency")

        def at(amount: Column, rate) -> Column:
            return money.convert(amount, cur == local, rate).cast("double")

        draw = money.draw_usd(F.col("draw"), cur, fx, local)
        currency = F.upper(cur)
        shown_fx = money.reported_fx(cur, fx, report)
    valuation = F.col(by) if by else params.valuation
    return joined.select(
        *([by] if by else []), "lease_id", "funder",
        F.upper("lease_name").alias("lease_name"),
        "product", "status",
        draw.alias("draw_usd"),
        at(F.col("contractual"), spot).alias("contractual_at_spot"),
        at(F.col("outstanding"), spot).alias("outstanding_at_spot"),
        at(F.col("contractual"), fx).alias("contractual_at_closing"),
        at(F.col("outstanding"), fx).alias("outstanding_at_closing"),
        currency.alias("currency"),
        shown_fx.alias("reported_fx"),
        "industry", "equipment_type", "ltv", "coupon", "irr", "first_payment_date",
        "term_months",
        ageing.seasoning(F.col("first_payment_date"), valuation).alias("seasoning"),
        ageing.remaining_life(F.col("first_payment_date"), F.col("term_months"), valuation)
        .alias("remaining_life"),
        "closing_date",
    )


def eligible_with_inputs(book: Book, contractual: DataFrame, outstanding: DataFrame,
                         params: Params = Params()) -> DataFrame:
    """Eligible leases joined to their metrics, contractual totals and balances."""
    leases = eligible_leases(book.lease, params)
    joined = jn.join_metrics(leases, metrics_for(book, params))
    joined = jn.join_contractual(joined, contractual)
    return jn.join_outstanding(joined, outstanding.select("lease_id", "outstanding"))


def collateral_report(book: Book, contractual: DataFrame | None = None,
                      outstanding: DataFrame | None = None,
                      params: Params = Params()) -> DataFrame:
    """The 22-column borrowing-base report, one row per eligible lease and live metrics row.

    ``contractual`` and ``outstanding`` default to those computed from ``book``.
    """
    if contractual is None:
        contractual = bal.contractual_principal(book, params)
    if outstanding is None:
        outstanding = bal.outstanding_balance(book, params)
    return report_columns(eligible_with_inputs(book, contractual, outstanding, params), params)


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` report rows by lease id, then LTV and IRR (NULLs first)."""
    return report.orderBy(F.col("lease_id").asc(), F.col("ltv").asc_nulls_first(),
                          F.col("irr").asc_nulls_first()).limit(n)
