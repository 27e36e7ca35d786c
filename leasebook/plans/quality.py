"""Checks of the source tables: what would make the report silently wrong."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebook.config import Params, utc_micros
from leasebook.model import Book, STORED
from leasebook.operators import filters as flt
from leasebook.operators import quality as q
from leasebook.sources.files import write_table

KEYS = {name: STORED[name].fields[0].name for name in
        ("leases", "lease_metrics", "cashflows", "instalment_vat", "invoices", "payments")}


def _offenders(tables: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    """(table, rule, offending rows' first-column values) for every applicable rule."""
    out = []
    leases, cashflows = tables["leases"], tables["cashflows"]
    for name, df in tables.items():
        key = KEYS[name]
        out.append((name, "key_repeated", q.keys_of_repeated_rows(df, key)))
        out.append((name, "row_repeated", q.extra_copies(df, key)))
    for name in ("lease_metrics", "cashflows", "instalment_vat", "invoices"):
        df = tables[name]
        out.append((name, "dangling_lease",
                    q.dangling(df, "lease_id", leases).select(KEYS[name])))
    for name in ("instalment_vat", "invoices"):
        df = tables[name]
        out.append((name, "dangling_cashflow",
                    q.dangling(df, "cashflow_id", cashflows).select(KEYS[name])))
        out.append((name, "lease_mismatch",
                    q.mismatched(df, "cashflow_id", cashflows, "lease_id").select(KEYS[name])))
    out.append(("payments", "dangling_invoice",
                q.dangling(tables["payments"], "invoice_id", tables["invoices"])
                .select("payment_id")))
    c = tables["cashflows"]
    out.append(("cashflows", "bad_flag",
                c.where(q.bad_flag(F.col("is_residual")) | q.bad_flag(F.col("is_initial")))
                .select("cashflow_id")))
    i = tables["invoices"]
    out.append(("invoices", "bad_flag", i.where(q.bad_flag(F.col("is_initial"))).select("invoice_id")))
    return out


def validate_book(book: Book, quarantine_path: str | None = None) -> DataFrame:
    """Offending rows per table and rule, zero counts included.

    With ``quarantine_path`` each offending row's table, rule and first-column
    value is written there first, and the counts are read back from it.
    """
    tables = book.tables()
    spark = book.lease.sparkSession
    offenders = _offenders(tables)
    flagged = reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), F.lit(r).alias("rule"),
                  F.col(KEYS[t]).cast("bigint").alias("key"))
        for t, r, df in offenders
    ])
    if quarantine_path is not None:
        write_table(flagged, quarantine_path)
        flagged = spark.read.parquet(quarantine_path)
    counts = flagged.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("bad_rows"))
    sizes = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(t).alias("table_name"), "table_rows")
        for t, df in tables.items()
    ])
    rules = spark.createDataFrame([(t, r) for t, r, _ in offenders], "table_name string, rule string")
    return rules.join(sizes, "table_name").join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
        F.col("table_rows").cast("bigint").alias("table_rows"))


def schedule_integrity(cashflow: DataFrame) -> DataFrame:
    """Per lease: instalments that do not add up, missing and repeated periods, NULL amounts.

    Rows are first reduced per lease and period, so a lease with a very long
    schedule is combined map-side before the per-lease totals.
    """
    live = flt.live_cashflows(cashflow)
    ordinary = F.col("is_residual") == 0
    per_period = live.groupBy("lease_id", "period").agg(
        F.count(F.when(ordinary, 1)).alias("ordinary_rows"),
        F.count(F.when(ordinary & F.col("interest").isNotNull()
                       & (F.col("instalment") != F.col("interest") + F.col("principal")), 1))
        .alias("bad_sum"),
        F.count(F.when(F.col("interest").isNull() | F.col("residual_value").isNull()
                       | F.col("buyout").isNull(), 1)).alias("null_amounts"),
    )
    has = F.col("ordinary_rows") > 0
    in_range = has & (F.col("period") >= 1)
    per_lease = per_period.groupBy("lease_id").agg(
        F.sum("bad_sum").alias("bad_sum"),
        F.max(F.when(has, F.col("period"))).alias("max_period"),
        F.count(F.when(in_range, 1)).alias("present"),
        F.sum(F.when(has, F.col("ordinary_rows") - 1).otherwise(0)).alias("repeated_periods"),
        F.sum("null_amounts").alias("null_amounts"),
    )
    missing = F.when(F.col("max_period") >= 1, F.col("max_period") - F.col("present")).otherwise(0)
    out = per_lease.select(
        "lease_id", F.col("bad_sum").cast("bigint").alias("bad_sum"),
        missing.cast("bigint").alias("missing_periods"),
        F.col("repeated_periods").cast("bigint").alias("repeated_periods"),
        F.col("null_amounts").cast("bigint").alias("null_amounts"))
    return out.where((F.col("bad_sum") > 0) | (F.col("missing_periods") > 0)
                     | (F.col("repeated_periods") > 0) | (F.col("null_amounts") > 0))


def currency_anomalies(lease: DataFrame) -> DataFrame:
    """Leases whose currency is not exactly MXN or USD, with its normalised form."""
    norm = F.upper(F.trim(F.col("currency")))
    return lease.where(F.col("currency").isNull() | ~F.col("currency").isin("MXN", "USD")).select(
        "lease_id", "currency", norm.alias("normalised"),
        F.coalesce(norm == "MXN", F.lit(False)).alias("converts_as_mxn"))


def zero_rate_leases(lease: DataFrame, local: str = "MXN") -> DataFrame:
    """Local-currency leases whose closing rate is zero or missing."""
    return lease.where((F.col("currency") == local)
                       & (F.col("closing_fx").isNull() | (F.col("closing_fx") == 0))) \
        .select("lease_id", "closing_fx", "draw", "closing_date")


def multi_invoice_instalments(cashflow: DataFrame, invoice: DataFrame,
                              params: Params = Params()) -> DataFrame:
    """Live instalments with two or more valid invoices, where cash matching fans out."""
    live = flt.live_cashflows(cashflow).select("cashflow_id", "lease_id")
    inv = flt.valid_invoices(invoice, params.invoice_statuses).groupBy("cashflow_id", "lease_id").agg(
        F.count(F.lit(1)).alias("valid_invoices"),
        F.count(F.when(F.col("is_initial") == 1, 1)).alias("initial_invoices"))
    return live.join(inv, ["cashflow_id", "lease_id"]).where(F.col("valid_invoices") >= 2) \
        .select("cashflow_id", "lease_id", F.col("valid_invoices").cast("bigint"),
                F.col("initial_invoices").cast("bigint"))


IDENTITY = ["lease_id", "period", "interest", "principal", "instalment", "residual_value",
            "buyout", "is_residual", "due_date"]


def identical_instalment_groups(cashflow: DataFrame) -> DataFrame:
    """Per lease: groups of live instalments equal in every scheduled value."""
    groups = flt.live_cashflows(cashflow).groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= 2)
    return groups.groupBy("lease_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("group_count"),
        F.sum("n").cast("bigint").alias("instalments"))


def repeated_payments(payment: DataFrame) -> DataFrame:
    """Payment ids delivered more than once, with the copies' count and amount."""
    return payment.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("amount").alias("amount")) \
        .where(F.col("copies") > 1) \
        .select("payment_id", F.col("copies").cast("bigint"), "amount")


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per payment id; copies of a payment are identical rows."""
    return payment.dropDuplicates(["payment_id"])


def suspect_double_payments(payment: DataFrame) -> DataFrame:
    """Distinct payments sharing invoice, date and amount: the same cash booked twice?"""
    p = distinct_payments(payment).where(
        F.col("payment_date").isNotNull() & F.col("amount").isNotNull()
        & ~F.col("status_id").eqNullSafe(2))
    return p.groupBy("invoice_id", "payment_date", "amount").agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("payment_id").alias("first_payment_id"),
        F.max("payment_id").alias("last_payment_id")) \
        .where(F.col("payments") >= 2) \
        .select("invoice_id", "payment_date", "amount", F.col("payments").cast("bigint"),
                "first_payment_id", "last_payment_id")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_recorded_payments(payment: DataFrame, params: Params = Params()) -> DataFrame:
    """Payments dated by the cut-off but recorded after it: a rerun would newly count them."""
    start = datetime.combine(params.as_of + timedelta(days=1), datetime.min.time(), timezone.utc)
    p = distinct_payments(payment).where(
        (F.col("payment_date") <= F.lit(params.as_of))
        & (F.col("recorded_at") >= F.timestamp_micros(F.lit(utc_micros(start)))))
    return p.select("payment_id", "invoice_id", "payment_date", "recorded_at",
                    F.datediff(utc_date(F.col("recorded_at")), F.col("payment_date"))
                    .cast("int").alias("lag_days"),
                    "amount", "status_id")


def name_key(name: Column) -> Column:
    """A lease name with outer white space removed, inner runs as one space, upper-cased."""
    squeezed = F.regexp_replace(name, r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(squeezed, r"^ | $", ""))


def duplicate_lease_names(lease: DataFrame) -> DataFrame:
    """Names shared by several leases once case and spacing are ignored."""
    keyed = lease.where(F.col("lease_name").isNotNull()) \
        .select("lease_id", name_key(F.col("lease_name")).alias("name_key"))
    return keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("leases"),
        F.min("lease_id").alias("first_lease_id"), F.max("lease_id").alias("last_lease_id")) \
        .where(F.col("leases") >= 2)


def book_profile(book: Book, rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every stored column of the six tables."""
    return reduce(DataFrame.unionByName,
                  [q.profile(df, name, rsd) for name, df in book.tables().items()])


def eligibility_breakdown(book: Book, params: Params = Params()) -> DataFrame:
    """How many leases the report drops, by the first eligibility rule each fails."""
    live_metrics = flt.current_metrics(book.metrics).select("lease_id").distinct() \
        .withColumn("has_metrics", F.lit(True))
    live_rows = flt.live_cashflows(book.cashflow).select("lease_id").distinct() \
        .withColumn("has_schedule", F.lit(True))
    leases = book.lease.join(live_metrics, "lease_id", "left").join(live_rows, "lease_id", "left")
    status_ok = F.coalesce(F.col("status").isin(list(params.statuses)), F.lit(False))
    detail_ok = F.col("status_detail").isNotNull() & \
        ~F.col("status_detail").isin(list(params.excluded_details))
    window_ok = F.coalesce(F.col("closing_date").between(F.lit(params.closing_floor),
                                                         F.lit(params.as_of)), F.lit(False))
    reason = (F.when(~status_ok, "status")
              .when(~F.coalesce(detail_ok, F.lit(False)), "status_detail")
              .when(~window_ok, "closing_window")
              .when(F.col("has_metrics").isNull(), "no_live_metrics")
              .when(F.col("has_schedule").isNull(), "no_live_instalments")
              .otherwise("eligible"))
    return leases.select(reason.alias("reason")).groupBy("reason") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("leases"))


def unapplied_cash(book: Book, params: Params = Params()) -> DataFrame:
    """Valid cash by the cut-off that never reaches a live instalment, by reason.

    Payments are reduced per invoice first; each invoice is then classified
    once against invoices, instalments and leases.
    """
    pay = flt.payments_as_of(book.payment, params.as_of, params.payment_statuses) \
        .groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    inv = book.invoice.select("invoice_id", "cashflow_id", "lease_id",
                              F.col("status_id").isin(list(params.invoice_statuses)).alias("valid"))
    cash = book.cashflow.select(
        "cashflow_id", "lease_id",
        flt.is_live(F.col("sync_status"), F.col("is_initial")).alias("live"))
    known = book.lease.select("lease_id").distinct().withColumn("known_lease", F.lit(True))
    matched = inv.where(F.col("valid")).join(cash, ["cashflow_id", "lease_id"]) \
        .join(known, "lease_id", "left") \
        .groupBy("invoice_id").agg(
            F.max(F.lit(True)).alias("matches"),
            F.max(F.coalesce(F.col("live"), F.lit(False))
                  & F.coalesce(F.col("known_lease"), F.lit(False))).alias("applied"))
    per_inv = inv.groupBy("invoice_id").agg(F.max(F.coalesce("valid", F.lit(False))).alias("any_valid"))
    tagged = pay.join(per_inv, "invoice_id", "left").join(matched, "invoice_id", "left")
    reason = (F.when(F.col("any_valid").isNull(), "unknown_invoice")
              .when(~F.col("any_valid"), "invalid_invoice")
              .when(F.col("matches").isNull(), "lease_mismatch")
              .when(~F.col("applied"), "not_live")
              .otherwise("applied"))
    return tagged.groupBy(reason.alias("reason")).agg(
        F.sum("n").cast("bigint").alias("payments"),
        F.sum("amount").cast("decimal(38,4)").alias("amount"))
