"""Queries without reference SQL, checked against plain-Python versions on collected rows."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from leasebook.plans import collections as cl
from leasebook.sources.tables import load_book


@pytest.fixture(scope="module")
def book(spark, sf001):
    return load_book(spark, sf001)


def test_fifo_matches_sequential_application(book):
    rows = cl.settled_ledger(book).select("cashflow_id", "lease_id", "due_date", "period",
                                          "scheduled", "net_paid").collect()
    by_lease = defaultdict(list)
    for r in rows:
        by_lease[r.lease_id].append(r)
    want = {}
    for lease, items in by_lease.items():
        left = sum(max(r.net_paid, Decimal(0)) for r in items)
        for r in sorted(items, key=lambda r: (r.due_date, r.period, r.cashflow_id)):
            applied = min(r.scheduled, left)
            left -= applied
            want[r.cashflow_id] = applied
    got = {r.cashflow_id: r.applied for r in cl.fifo_cash_application(book).collect()}
    assert got == want


def test_sample_is_reproducible_and_near_one_percent(book):
    a = cl.audit_sample_payments(book)
    b = cl.audit_sample_payments(book)
    assert sorted(a.collect()) == sorted(b.collect())
    m = book.payment.select("payment_id").distinct().count()
    n = a.count()
    assert abs(n - 0.01 * m) <= 4 * (0.01 * m) ** 0.5 + 1
