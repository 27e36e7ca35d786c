"""The report's physical plan: filters and column pruning reach the scans, no Python or cartesian steps."""

import re

import pytest

from leasebook.plans import report
from leasebook.sources.tables import load_book


@pytest.fixture(scope="module")
def plan(spark, sf001):
    df = report.collateral_report(load_book(spark, sf001))
    jvm = spark.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scans(plan: str) -> list[str]:
    """One text block per Parquet scan node of a formatted plan."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [b for b in blocks if re.match(r"\(\d+\) Scan parquet", b)]


def test_no_python_or_cartesian(plan):
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan


def test_filters_are_pushed_into_scans(plan):
    cash = [s for s in _scans(plan) if "cashflows.parquet" in s]
    assert len(_scans(plan)) >= 6
    assert cash and all("EqualTo(sync_status,Active)" in s and "EqualTo(is_initial,0)" in s for s in cash)
    pays = [s for s in _scans(plan) if "payments.parquet" in s]
    assert pays and all("LessThanOrEqual(payment_date" in s for s in pays)


def test_unused_columns_are_not_read(plan):
    for s in _scans(plan):
        schema = re.search(r"ReadSchema: struct<([^>]*)>", s).group(1)
        for unused in ("recorded_at", "bank_reference", "issue_date", "updated_at", "vat_id"):
            assert unused not in schema, (unused, s[:200])
