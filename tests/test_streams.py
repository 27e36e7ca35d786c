"""Streaming jobs resume after a stop and end with the same tables as a batch run."""

import os
from collections import Counter
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leasebook.plans import balances
from leasebook.plans.quality import distinct_payments
from leasebook.sources.tables import load_book, read_table
from leasebook.streaming import balances as sb
from leasebook.streaming import payments as sp


def split_feed(src_dir: str, parts: int) -> tuple[str, list[str]]:
    """The payment table cut into ``parts`` files, in recording order, in a new folder."""
    table = pq.read_table(os.path.join(src_dir, "payments.parquet")).sort_by("recorded_at")
    feed = tempfile.mkdtemp(prefix="feed-")
    os.mkdir(os.path.join(feed, "payments.parquet"))
    size = -(-table.num_rows // parts)
    names = []
    for k in range(parts):
        name = os.path.join(feed, "payments.parquet", f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * size, size), name)
        names.append(name)
    return feed, names


def _same(a, b):
    return Counter(a.collect()) == Counter(b.select(*a.columns).collect())


@pytest.fixture(scope="module")
def feed(sf0001):
    return split_feed(sf0001, 4)


def test_ingest_survives_a_restart(spark, sf0001):
    feed_dir, names = split_feed(sf0001, 4)
    hidden = [n + ".later" for n in names[2:]]
    for n, h in zip(names[2:], hidden):
        os.rename(n, h)
    out = tempfile.mkdtemp(prefix="ingest-")
    sp.ingest_payments(spark, feed_dir, f"{out}/t", f"{out}/ck")
    for n, h in zip(names[2:], hidden):
        os.rename(h, n)
    got = sp.ingest_payments(spark, feed_dir, f"{out}/t", f"{out}/ck")
    want = distinct_payments(read_table(spark, sf0001, "payments"))
    assert got.count() == got.select("payment_id").distinct().count()
    assert _same(got, want)


def test_late_alerts_once_each(spark, feed):
    feed_dir, _ = feed
    out = tempfile.mkdtemp(prefix="alerts-")
    got = sp.late_payment_alerts(spark, feed_dir, f"{out}/t", f"{out}/ck")
    again = sp.late_payment_alerts(spark, feed_dir, f"{out}/t", f"{out}/ck")
    assert got.count() == again.count() == got.select("payment_id").distinct().count()


def test_daily_totals_match_batch(spark, sf0001, feed):
    feed_dir, _ = feed
    out = tempfile.mkdtemp(prefix="daily-")
    got = sp.daily_totals(spark, feed_dir, f"{out}/r", f"{out}/ck")
    p = distinct_payments(read_table(spark, sf0001, "payments")) \
        .where(F.col("status_id").isin(1, 3) & F.col("payment_date").isNotNull() & ~sp.is_late())
    want = p.groupBy("payment_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("amount"),
        F.coalesce(F.sum("amount_vat"), F.lit(0)).cast("decimal(38,4)").alias("amount_vat"))
    assert _same(got, want)


def test_outstanding_stream_equals_batch(spark, sf0001, feed):
    feed_dir, _ = feed
    book = load_book(spark, sf0001)
    out = tempfile.mkdtemp(prefix="refresh-")
    got = sb.outstanding_stream(spark, feed_dir, book, f"{out}/r", f"{out}/ck")
    assert _same(got, balances.outstanding_balance(book))


def test_daily_totals_close_old_days(spark, feed):
    feed_dir, _ = feed
    out = tempfile.mkdtemp(prefix="daily-closed-")
    totals = sp.daily_totals(spark, feed_dir, f"{out}/r", f"{out}/ck")
    closed = sp.closed_days(spark, f"{out}/r")
    n_closed, n_all = closed.count(), totals.count()
    assert 0 < n_closed < n_all
    newest = totals.agg(F.max("payment_date")).first()[0]
    assert closed.where(F.col("payment_date") == newest).count() == 0


def test_balances_over_several_batches_equal_batch(spark, sf0001, feed):
    feed_dir, names = feed
    book = load_book(spark, sf0001)
    out = tempfile.mkdtemp(prefix="refresh-batches-")
    got = sb.outstanding_stream(spark, feed_dir, book, f"{out}/r", f"{out}/ck",
                                max_files_per_trigger=1, snapshot_every=2)
    batches = [n for n in os.listdir(f"{out}/r/invoice_cash") if n.startswith("batch_id=")]
    assert len(batches) == len(names)
    assert sorted(os.listdir(f"{out}/r/invoice_cash_snapshots")) == ["v=1", "v=3"]
    assert _same(got, balances.outstanding_balance(book))


def test_lease_cash_over_several_batches(spark, sf0001, feed):
    feed_dir, names = feed
    out = tempfile.mkdtemp(prefix="lease-cash-")
    invoices = read_table(spark, sf0001, "invoices")
    got = sp.lease_cash_totals(spark, feed_dir, invoices, f"{out}/r", f"{out}/ck",
                               max_files_per_trigger=1)
    p = distinct_payments(read_table(spark, sf0001, "payments")).where(F.col("status_id").isin(1, 3))
    want = p.join(invoices.select("invoice_id", "lease_id"), "invoice_id").groupBy("lease_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("amount"),
        F.max("payment_date").alias("last_payment_date"))
    assert _same(got, want)


def test_stream_reads_a_file_or_a_folder_and_no_other_table(spark, sf0001):
    feed, _ = split_feed(sf0001, 3)
    pq.write_table(pq.read_table(os.path.join(sf0001, "payments.parquet")), os.path.join(feed, "payments_old.parquet"))
    want = Counter(distinct_payments(read_table(spark, sf0001, "payments")).collect())
    for folder in (feed, sf0001):
        out = tempfile.mkdtemp(prefix="ingest-")
        assert Counter(sp.ingest_payments(spark, folder, f"{out}/t", f"{out}/ck").select(
            *read_table(spark, sf0001, "payments").columns).collect()) == want
