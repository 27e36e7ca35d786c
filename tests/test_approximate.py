"""Approximate and text-normalising jobs, checked against exact answers computed here."""

from collections import defaultdict

import pytest

from leasebook.runs import analytics
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf001):
    c = duck(sf001)
    yield c
    c.close()


def test_book_profile_exact_counts_and_close_distincts(spark, sf001, con):
    got = {(r.table_name, r.column_name): r for r in analytics.book_profile(spark, sf001).collect()}
    tables = ["leases", "lease_metrics", "cashflows", "instalment_vat", "invoices", "payments"]
    seen = 0
    for t in tables:
        cols = [r[0] for r in con.execute(f"DESCRIBE {t}").fetchall()]
        for c in cols:
            rows, nulls, distinct = con.execute(
                f'SELECT COUNT(*), COUNT(*) - COUNT("{c}"), COUNT(DISTINCT "{c}") FROM {t}').fetchone()
            r = got[(t, c)]
            assert (r.row_count, r.null_count) == (rows, nulls), (t, c)
            assert abs(r.distinct_values - distinct) <= 0.05 * distinct, (t, c, r.distinct_values, distinct)
            seen += 1
    assert seen == len(got)


def test_paid_invoices_within_five_percent(spark, sf001, con):
    exact = dict(con.execute(
        "SELECT date_trunc('month', payment_date)::DATE, COUNT(DISTINCT invoice_id) FROM payments "
        "WHERE status_id IN (1, 3) AND payment_date IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month_start: r.invoices for r in analytics.paid_invoices_by_month_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantile_ranks_within_one_percent(spark, sf001):
    report = analytics._report(spark, sf001).dropDuplicates(["lease_id"])
    values = sorted(r[0] for r in report.select("outstanding_at_spot").collect() if r[0] is not None)
    n = len(values)
    for row in analytics.outstanding_quantiles(spark, sf001).collect():
        q = row.quantile
        lo, hi = max(1, (q - 0.01) * n), min(n, (q + 0.01) * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.estimate]
        assert ranks and any(lo - 1 <= k <= hi + 1 for k in ranks), (q, row.estimate)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_names_match_plain_python(spark, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    groups = defaultdict(list)
    with duck(folder) as c:
        names = c.execute("SELECT lease_id, lease_name FROM leases").fetchall()
    for lease_id, name in names:
        if name is not None:
            groups[" ".join(name.split()).upper()].append(lease_id)
    want = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.name_key: (r.leases, r.first_lease_id, r.last_lease_id)
           for r in analytics.duplicate_lease_names(spark, folder).collect()}
    assert got == want
