"""Portfolio views of the collateral report: concentration, exposure, vintages, FX.

A lease's report rows (one per live metrics row) share its balances, so views
of balances first keep one row per lease.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import Params
from leasebook.functions import money
from leasebook.model import Book
from leasebook.plans import balances as bal
from leasebook.plans import report as rp


def per_lease(report: DataFrame) -> DataFrame:
    """One report row per lease; the lease-level columns are equal on all of them."""
    return report.dropDuplicates(["lease_id"])


def _dsum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def concentration(report: DataFrame, column: str) -> DataFrame:
    """Borrowing base by a lease attribute (trimmed, upper-cased), with each group's share."""
    rows = per_lease(report).withColumn(column, F.upper(F.trim(F.col(column))))
    groups = rows.groupBy(column).agg(F.countDistinct("lease_id").cast("bigint").alias("leases"),
                                      _dsum("outstanding_at_spot").alias("outstanding"))
    total = F.sum("outstanding").over(Window.partitionBy())
    return groups.select(column, "leases", "outstanding",
                         F.when(total != 0, F.col("outstanding") / total).alias("share"))


def top_exposures(report: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` leases with the largest outstanding borrowing base at spot."""
    rows = per_lease(report).where(F.col("outstanding_at_spot").isNotNull())
    order = [F.col("outstanding_at_spot").desc(), F.col("lease_id").asc()]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "lease_id", "lease_name", "funder", "currency", "outstanding_at_spot")


WEIGHTED = ["coupon", "ltv", "irr", "seasoning", "remaining_life"]


def weighted_portfolio_stats(report: DataFrame) -> DataFrame:
    """Per funder: balance-weighted averages over report rows with a positive balance."""
    w = F.col("outstanding_at_spot")
    rows = report.where(w > 0)
    aggs = [F.countDistinct("lease_id").cast("bigint").alias("leases"),
            F.sum(w).cast("double").alias("outstanding")]
    for x in WEIGHTED:
        xv = F.col(x).cast("double")
        aggs.append((F.sum(w * xv) / F.sum(F.when(xv.isNotNull(), w))).alias(f"wa_{x}"))
    return rows.groupBy("funder").agg(*aggs)


def vintage_summary(report: DataFrame) -> DataFrame:
    """Eligible leases by closing quarter: drawn and still owed."""
    rows = per_lease(report)
    return rows.groupBy(F.year("closing_date").cast("int").alias("closing_year"),
                        F.quarter("closing_date").cast("int").alias("closing_quarter")).agg(
        F.count(F.lit(1)).cast("bigint").alias("leases"), _dsum("draw_usd").alias("draw_usd"),
        _dsum("contractual_at_spot").alias("contractual_at_spot"),
        _dsum("outstanding_at_spot").alias("outstanding_at_spot"))


def fx_exposure(report: DataFrame) -> DataFrame:
    """Borrowing base per reported currency at spot and at closing rates."""
    rows = per_lease(report)
    out = rows.groupBy("currency").agg(F.count(F.lit(1)).cast("bigint").alias("leases"),
                                       _dsum("outstanding_at_spot").alias("at_spot"),
                                       _dsum("outstanding_at_closing").alias("at_closing"))
    return out.withColumn("fx_gap", F.col("at_spot") - F.col("at_closing"))


def seasoning_distribution(report: DataFrame) -> DataFrame:
    """Borrowing base by yearly seasoning band (floor of months / 12)."""
    rows = per_lease(report)
    return rows.groupBy(F.floor(F.col("seasoning") / 12).cast("int").alias("band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("leases"),
        _dsum("outstanding_at_spot").alias("outstanding"))


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]


def outstanding_quantiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of outstanding balance per lease, from one sketch pass."""
    rows = per_lease(report).where(F.col("outstanding_at_spot").isNotNull())
    est = rows.agg(F.percentile_approx("outstanding_at_spot", QUANTILES, accuracy).alias("e"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return est.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("e").alias("estimate")))
                      .alias("z")).select(F.col("z.quantile").cast("double").alias("quantile"),
                                          F.col("z.estimate").cast("double").alias("estimate"))


def spot_grid(start: Decimal = Decimal("16.00"), stop: Decimal = Decimal("22.00"),
              step: Decimal = Decimal("0.25")) -> list[Decimal]:
    rates, s = [], start
    while s <= stop:
        rates.append(s)
        s += step
    return rates


def fx_sensitivity(book: Book, params: Params = Params(),
                   rates: list[Decimal] | None = None) -> DataFrame:
    """Total outstanding borrowing base in dollars under a grid of spot rates.

    Every rate is one aggregate expression of a single pass over the leases,
    so the grid never multiplies the rows.
    """
    rates = rates or spot_grid()
    inputs = rp.eligible_with_inputs(book, bal.contractual_principal(book, params),
                                     bal.outstanding_balance(book, params), params)
    rows = inputs.select("lease_id", "currency", "outstanding").dropDuplicates(["lease_id"])
    is_local = F.col("currency") == params.local_currency
    totals = [F.sum(money.convert(F.col("outstanding"), is_local, r)).cast("double")
              .alias(f"t{i}") for i, r in enumerate(rates)]
    wide = rows.agg(F.count("outstanding").cast("bigint").alias("leases"), *totals)
    entries = F.array(*[F.struct(F.lit(r).cast("decimal(10,4)").alias("spot_rate"),
                                 F.col(f"t{i}").alias("total")) for i, r in enumerate(rates)])
    return wide.select("leases", F.explode(entries).alias("e")).select(
        "e.spot_rate", "leases", "e.total")


def report_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lease by lease: added, dropped, changed or unchanged between two reports."""
    a = per_lease(before).select("lease_id", F.col("outstanding_at_spot").alias("outstanding_before"),
                                 F.lit(True).alias("_a"))
    b = per_lease(after).select("lease_id", F.col("outstanding_at_spot").alias("outstanding_after"),
                                F.lit(True).alias("_b"))
    j = a.join(b, "lease_id", "full")
    kind = (F.when(F.col("_a").isNull(), "added").when(F.col("_b").isNull(), "dropped")
            .when(~F.col("outstanding_before").eqNullSafe(F.col("outstanding_after")), "changed")
            .otherwise("unchanged"))
    return j.select("lease_id", kind.alias("change_kind"), "outstanding_before", "outstanding_after",
                    (F.col("outstanding_after") - F.col("outstanding_before")).alias("delta"))
