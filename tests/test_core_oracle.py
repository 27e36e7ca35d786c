"""The four report stages agree with independently written SQL."""

import pytest
from leasebook.plans import balances, ledger, report
from leasebook.plans.sql import reference_sql
from leasebook.sources.tables import load_book
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def book(spark, sf001):
    return load_book(spark, sf001)


def test_instalment_ledger(book, sf001):
    assert_matches(ledger.instalment_ledger(book), sf001, reference_sql("instalment_ledger"))


def test_contractual_principal(book, sf001):
    assert_matches(balances.contractual_principal(book), sf001,
                   reference_sql("contractual_principal"))
