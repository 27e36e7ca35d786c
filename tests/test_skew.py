"""A book where one lease holds a third of all instalments gives the same answers as the SQL."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from leasebook.plans import ledger
from leasebook.plans.sql import reference_sql
from leasebook.sources.tables import load_book
from tests.oracle import assert_matches

TABLES = ["leases", "lease_metrics", "cashflows", "instalment_vat", "invoices", "payments"]


def _shift(table: pa.Table, column: str, by: int) -> pa.Table:
    i = table.schema.get_field_index(column)
    return table.set_column(i, column, pc.add(table[column], pa.scalar(by, table[column].type)))


@pytest.fixture(scope="module")
def hot_book(sf0001):
    """Copies of the busiest lease's instalments, VAT rows, invoices and payments, built here."""
    out = tempfile.mkdtemp(prefix="hot-book-")
    t = {n: pq.read_table(os.path.join(sf0001, f"{n}.parquet")) for n in TABLES}
    cf = t["cashflows"]
    counts = cf.group_by("lease_id").aggregate([("cashflow_id", "count")])
    hot = counts.sort_by([("cashflow_id_count", "descending")])["lease_id"][0].as_py()
    own = cf.filter(pc.equal(cf["lease_id"], hot))
    copies = max(1, (cf.num_rows // 2) // max(own.num_rows, 1))
    step_c = pc.max(cf["cashflow_id"]).as_py() + 1
    step_i = pc.max(t["invoices"]["invoice_id"]).as_py() + 1
    step_v = pc.max(t["instalment_vat"]["vat_id"]).as_py() + 1
    step_p = pc.max(t["payments"]["payment_id"]).as_py() + 1
    ids = own["cashflow_id"]
    vat = t["instalment_vat"].filter(pc.is_in(t["instalment_vat"]["cashflow_id"], ids))
    inv = t["invoices"].filter(pc.is_in(t["invoices"]["cashflow_id"], ids))
    pay = t["payments"].filter(pc.is_in(t["payments"]["invoice_id"], inv["invoice_id"]))
    parts = {n: [t[n]] for n in TABLES}
    for k in range(1, copies + 1):
        parts["cashflows"].append(_shift(own, "cashflow_id", k * step_c))
        parts["instalment_vat"].append(_shift(_shift(vat, "cashflow_id", k * step_c), "vat_id", k * step_v))
        parts["invoices"].append(_shift(_shift(inv, "cashflow_id", k * step_c), "invoice_id", k * step_i))
        parts["payments"].append(_shift(_shift(pay, "invoice_id", k * step_i), "payment_id", k * step_p))
    for n in TABLES:
        pq.write_table(pa.concat_tables(parts[n]), os.path.join(out, f"{n}.parquet"))
    shutil.copy(os.path.join(sf0001, "lease_extract.parquet"), out)
    share = own.num_rows * (copies + 1) / (cf.num_rows + own.num_rows * copies)
    assert share >= 1 / 3
    return out


def test_ledger_under_skew(spark, hot_book):
    assert_matches(ledger.instalment_ledger(load_book(spark, hot_book)), hot_book,
                   reference_sql("instalment_ledger"))
