"""Single building blocks against values worked out by hand or with plain Python."""

import tempfile
from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from leasebook.functions import upper_labels
from leasebook.model import parse_types
from leasebook.operators.joins import join_schedule
from leasebook.plans.extract import merge_extract
from leasebook.runs import operators as ops
from leasebook.sources.files import scan_csv
from leasebook.sources.tables import load_book, read_table


def test_scan_csv_keeps_values_as_written(spark):
    path = f"{tempfile.mkdtemp(prefix='csv-')}/extract.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write('id,name,note\n 1 ,"Ácme, S.A.","said ""yes""\nand left"\n2,,N/A\n')
    rows = [tuple(row) for row in scan_csv(spark, path).collect()]
    assert rows == [(" 1 ", "Ácme, S.A.", 'said "yes"\nand left'), ("2", None, "N/A")]


def test_join_schedule_pairs_every_instalment_with_its_lease(spark):
    lease = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "lease_id long, lease_name string")
    cashflow = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 9), (14, None)], "cashflow_id long, lease_id long")
    assert sorted(map(tuple, join_schedule(lease, cashflow).collect())) == [(1, "a", 10), (1, "a", 11), (2, "b", 12)]


def test_ledger_grain_counts_the_rows_it_merges(spark, sf0001):
    """Each instalment counts once for every VAT row, valid invoice and payment up to the cut-off."""
    book = load_book(spark, sf0001)
    rows = {name: table.collect() for name, table in book.tables().items()}
    leases = {row.lease_id for row in rows["leases"]}
    vat = Counter((row.cashflow_id, row.lease_id) for row in rows["instalment_vat"])
    paid = Counter(row.invoice_id for row in rows["payments"]
                   if row.status_id in (1, 3) and row.payment_date and row.payment_date <= date(2023, 11, 30))
    billed = Counter()
    for row in rows["invoices"]:
        if row.status_id in (1, 3, 4):
            billed[row.cashflow_id, row.lease_id] += max(1, paid[row.invoice_id])
    want = Counter()
    for row in rows["cashflows"]:
        if row.sync_status == "Active" and row.is_initial == 0 and row.lease_id in leases:
            own = (row.cashflow_id, row.lease_id)
            want[row.lease_id] += max(1, vat[own]) * max(1, billed[own])
    got = ops.ledger_grain(spark, sf0001).groupBy("lease_id").agg(F.sum("matched_rows")).collect()
    assert {lease: n for lease, n in got} == dict(want)


def test_upper_labels_changes_labels_only(spark):
    row = spark.createDataFrame([("ñu s.a.", "mxn", "kept")], "lease_name string, currency string, funder string")
    assert tuple(upper_labels(row).first()) == ("ÑU S.A.", "MXN", "kept")


def test_parse_types_turns_bad_fields_into_nulls(spark):
    text = spark.createDataFrame(
        [(" 7", "Acme ", " 1200.50 ", "31/01/21", "24"), ("8", "", "N/A", "31/02/21", " "), ("x", None, "", "2021-01-31", "1.5")],
        "lease_id string, lease_name string, draw string, closing_date string, term_months string")
    rows = {tuple(row) for row in parse_types(text, "leases")
            .select("lease_id", "lease_name", "draw", "closing_date", "term_months").collect()}
    assert rows == {(7, "Acme ", Decimal("1200.5000"), date(2021, 1, 31), 24), (8, None, None, None, None),
                    (None, None, None, None, None)}


def test_payments_meet_instalments_through_their_invoices(spark, sf0001):
    """The same rows as joining instalments, invoices and payments in that order."""
    book = load_book(spark, sf0001, manifest_only=True)
    live = book.cashflow.where("sync_status = 'Active' and is_initial = 0").select("cashflow_id", "lease_id")
    invoices = book.invoice.where("status_id in (1, 3, 4)").select("invoice_id", "cashflow_id", "lease_id")
    payments = book.payment.where("status_id in (1, 3) and payment_date <= '2023-11-30'")
    want = live.join(invoices, ["cashflow_id", "lease_id"], "left").join(payments, "invoice_id", "left")
    columns = ["cashflow_id", "lease_id", "invoice_id", "status_id", "payment_date", "amount", "amount_vat"]
    got = ops.join_payments(spark, sf0001).select(*columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*columns).collect()))


def test_extract_updates_inserts_and_rejects(spark, sf0001):
    lease = read_table(spark, sf0001, "leases").limit(4)
    first, second, third, fourth = sorted(lease.collect(), key=lambda row: row.lease_id)
    attributes = [c for c in lease.columns if c not in ("lease_id", "updated_at")]
    schema = lease.drop("updated_at").select("lease_id", *attributes).schema
    extract = lambda row, **changes: tuple({**row.asDict(), **changes}[name] for name in schema.names)
    parsed = spark.createDataFrame([
        extract(first, funder="NEW FUND", draw=None), extract(second),  # one change, NULL keeps; no change
        extract(third, funder="A"), extract(third, funder="B"),  # two versions: rejected
        extract(first, lease_id=-5, funder="INSERTED")], schema)
    now = F.lit("2030-01-01").cast("timestamp")
    merged, rejected = merge_extract(lease, parsed, now)
    rows = {row.lease_id: row for row in merged.collect()}
    assert [row.lease_id for row in rejected.collect()] == [third.lease_id]
    assert rows[first.lease_id].funder == "NEW FUND" and rows[first.lease_id].draw == first.draw
    assert rows[first.lease_id].updated_at.year == 2030 and rows[-5].funder == "INSERTED" and len(rows) == 5
    assert [rows[row.lease_id] for row in (second, third, fourth)] == [second, third, fourth]
    again, _ = merge_extract(merged, parsed, now)
    assert {row.lease_id: row for row in again.collect()} == rows
