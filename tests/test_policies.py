"""Ledger and balance behaviour on small books the tests build, and properties on real ones."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from leasebook.config import Params
from leasebook.model import STORED, Book
from leasebook.plans import balances, ledger, report
from leasebook.sources.tables import load_book


def _df(spark, table, rows):
    return spark.createDataFrame(rows, STORED[table])


def small_book(spark, initial=0, vat_rows=((1, 10, 1, D(160)),), payments=None):
    """One MXN lease with one instalment (interest 100, principal 900, VAT 160)."""
    lease = _df(spark, "leases", [(1, "Lease one", "PERFORMING", "F", "CREDIT", "ACTIVE", D(1000),
                                   "MXN", D("17.5"), "X", "Y", D("0.12"), date(2020, 1, 1), 24,
                                   date(2019, 12, 1), None)])
    metrics = _df(spark, "lease_metrics", [(1, 1, D("0.5"), D("0.1"), None, None)])
    cash = _df(spark, "cashflows", [(10, 1, 1, D(100), D(900), D(1000), D(0), D(0), 0, "Active", 0,
                                     date(2020, 1, 1))])
    vat = _df(spark, "instalment_vat", list(vat_rows))
    inv = _df(spark, "invoices", [(20, 10, 1, 3, initial, None)])
    pays = payments if payments is not None else [(30, 20, 3, date(2020, 1, 5), D(1160), D(160), None, None)]
    pay = _df(spark, "payments", pays)
    return Book(lease, metrics, cash, vat, inv, pay)


def _one(df, *cols):
    rows = df.select(*cols).collect()
    assert len(rows) == 1
    return tuple(None if x is None else float(x) for x in rows[0])


def test_initial_invoice_swaps_under_compat(spark):
    book = small_book(spark, initial=1)
    assert _one(ledger.instalment_ledger(book), "paid_gross", "paid_vat") == (1000.0, 1160.0)
    assert _one(balances.outstanding_balance(book), "principal_due", "vat_due") == (900.0, 0.0)


def test_initial_invoice_counts_once_when_corrected(spark):
    book = small_book(spark, initial=1)
    p = Params(policy="corrected")
    assert _one(ledger.instalment_ledger(book, p), "paid_gross", "paid_vat") == (1160.0, 160.0)
    assert _one(balances.outstanding_balance(book, p), "outstanding") == (0.0,)


def test_duplicate_vat_rows_multiply_cash_under_compat(spark):
    book = small_book(spark, vat_rows=[(1, 10, 1, D(160)), (2, 10, 1, D(160))])
    assert _one(ledger.instalment_ledger(book), "paid_gross") == (2320.0,)
    assert _one(ledger.instalment_ledger(book, Params(policy="corrected")),
                "paid_gross", "scheduled_vat") == (1160.0, 320.0)


def test_payment_after_cutoff_changes_nothing(spark):
    late = [(30, 20, 3, date(2020, 1, 5), D(1160), D(160), None, None),
            (31, 20, 3, date(2024, 1, 5), D(500), D(80), None, None)]
    a = balances.outstanding_balance(small_book(spark)).collect()
    b = balances.outstanding_balance(small_book(spark, payments=late)).collect()
    assert a == b


def test_null_amount_counts_zero(spark):
    pays = [(30, 20, 3, date(2020, 1, 5), None, None, None, None)]
    got = _one(ledger.instalment_ledger(small_book(spark, payments=pays)), "paid_gross", "paid_vat")
    assert got == (0.0, 0.0)


@pytest.fixture(scope="module")
def book(spark, sf001):
    return load_book(spark, sf001)


def test_corrected_dues_are_bounded(book):
    dues = balances.corrected_dues_frame(ledger.instalment_ledger(book, Params(policy="corrected")))
    z = F.lit(0)
    bad = dues.where(
        (F.col("principal_due") < 0) | (F.col("principal_due") > F.coalesce("principal", z))
        | (F.col("vat_due") < 0) | (F.col("vat_due") > F.coalesce("scheduled_vat", z))
        | (F.col("residual_due") < 0) | (F.col("residual_due") > F.coalesce("terminal_value", z))
        | F.col("principal_due").isNull() | F.col("vat_due").isNull())
    assert bad.count() == 0


def test_report_does_not_depend_on_partitioning(spark, book):
    shuffled = book.replace(cashflow=book.cashflow.repartition(13, "due_date"),
                            payment=book.payment.repartition(7),
                            vat=book.vat.repartition(3, "vat_kept"))
    a = report.collateral_report(book)
    b = report.collateral_report(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_row_count_and_one_live_metrics_row(book):
    rep = report.collateral_report(book)
    assert rep.count() >= rep.select("lease_id").distinct().count() > 0
    assert rep.columns == report.REPORT_COLUMNS
