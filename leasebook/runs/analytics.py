"""Data checks, portfolio views, cash and credit analytics, run over a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.config import Params
from leasebook.plans import collections as cl
from leasebook.plans import delinquency as dq
from leasebook.plans import extract as ex
from leasebook.plans import history as hs
from leasebook.plans import matching
from leasebook.plans import metrics as mt
from leasebook.plans import portfolio as pf
from leasebook.plans import quality as qa
from leasebook.plans import report as rp
from leasebook.plans import restatement
from leasebook.plans import yields as yl
from leasebook.runs.core import POINT_IN_TIME
from leasebook.runs.streams import month_ends
from leasebook.session import scratch_path
from leasebook.sources import fixtures, versions
from leasebook.sources.tables import load_book, read_table

P = Params()
PUBLISHED_MONTHS = month_ends(date(2018, 1, 31), date(2024, 6, 30))


def _book(spark, book_dir):
    return load_book(spark, book_dir)


def _report(spark, book_dir, params: Params = P) -> DataFrame:
    return rp.collateral_report(_book(spark, book_dir), params=params)


# Data checks

def validate_book(spark: SparkSession, book_dir: str) -> DataFrame:
    """Offender counts per table and rule; offending keys go to a quarantine table."""
    return qa.validate_book(_book(spark, book_dir), scratch_path(spark, "book-quarantine"))


def schedule_integrity(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.schedule_integrity(_book(spark, book_dir).cashflow)


def currency_anomalies(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.currency_anomalies(_book(spark, book_dir).lease)


def zero_rate_leases(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.zero_rate_leases(_book(spark, book_dir).lease)


def multi_invoice_instalments(spark: SparkSession, book_dir: str) -> DataFrame:
    book = _book(spark, book_dir)
    return qa.multi_invoice_instalments(book.cashflow, book.invoice)


def identical_instalment_groups(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.identical_instalment_groups(_book(spark, book_dir).cashflow)


def repeated_payments(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.repeated_payments(_book(spark, book_dir).payment)


def suspect_double_payments(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.suspect_double_payments(_book(spark, book_dir).payment)


def late_recorded_payments(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.late_recorded_payments(_book(spark, book_dir).payment, P)


def duplicate_lease_names(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.duplicate_lease_names(_book(spark, book_dir).lease)


def book_profile(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.book_profile(_book(spark, book_dir))


def eligibility_breakdown(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.eligibility_breakdown(_book(spark, book_dir), P)


def unapplied_cash(spark: SparkSession, book_dir: str) -> DataFrame:
    return qa.unapplied_cash(_book(spark, book_dir), P)


# Metrics

def metrics_current(spark: SparkSession, book_dir: str) -> DataFrame:
    book = _book(spark, book_dir)
    return mt.metrics_current(book.metrics, book.lease)


def metrics_as_of(spark: SparkSession, book_dir: str) -> DataFrame:
    return mt.metrics_as_of(_book(spark, book_dir).metrics, POINT_IN_TIME.metrics_as_of)


# The lease extract

def lease_extract_load(spark: SparkSession, book_dir: str) -> DataFrame:
    """Parsed extract rows; rows that do not parse go to a quarantine table."""
    extract = read_table(spark, book_dir, "lease_extract")
    return ex.lease_extract_load(extract, scratch_path(spark, "extract-quarantine"))


def extract_reconciliation(spark: SparkSession, book_dir: str) -> DataFrame:
    parsed = ex.lease_extract_load(read_table(spark, book_dir, "lease_extract"))
    return ex.extract_reconciliation(parsed, _book(spark, book_dir).lease)


def lease_upsert_from_extract(spark: SparkSession, book_dir: str) -> DataFrame:
    """Merge the extract into a copy of the lease table, published as a new version.

    Ambiguous ids are written to a quarantine table; the merged table replaces
    the previous version atomically and is returned as read back.
    """
    root = scratch_path(spark, "leases-merged")
    parsed = ex.lease_extract_load(read_table(spark, book_dir, "lease_extract"))
    merged, rejected = ex.merge_extract(_book(spark, book_dir).lease, parsed,
                                        F.current_timestamp())
    rejected.write.mode("overwrite").parquet(f"{root}/_rejected")
    versions.write_version(merged, root)
    return versions.read_latest(spark, root)


# Portfolio views of the report

def concentration_by_industry(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.concentration(_report(spark, book_dir), "industry")


def concentration_by_funder(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.concentration(_report(spark, book_dir), "funder")


def concentration_by_equipment(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.concentration(_report(spark, book_dir), "equipment_type")


def top_exposures(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.top_exposures(_report(spark, book_dir))


def weighted_portfolio_stats(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.weighted_portfolio_stats(_report(spark, book_dir))


def vintage_summary(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.vintage_summary(_report(spark, book_dir))


def fx_exposure(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.fx_exposure(_report(spark, book_dir))


def fx_sensitivity(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.fx_sensitivity(_book(spark, book_dir), P)


def seasoning_distribution(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.seasoning_distribution(_report(spark, book_dir))


def outstanding_quantiles(spark: SparkSession, book_dir: str) -> DataFrame:
    return pf.outstanding_quantiles(_report(spark, book_dir))


def report_change_between_cutoffs(spark: SparkSession, book_dir: str) -> DataFrame:
    """October against November 2023 month-end reports, lease by lease."""
    book = _book(spark, book_dir)
    before = rp.collateral_report(book, params=P.with_(as_of=date(2023, 10, 31)))
    after = rp.collateral_report(book, params=P)
    return pf.report_change(before, after)


def borrowing_base_history(spark: SparkSession, book_dir: str) -> DataFrame:
    """The borrowing base at every month-end from January 2018 to June 2024."""
    return hs.borrowing_base_history(_book(spark, book_dir), PUBLISHED_MONTHS, P)


def restate_published_months(spark: SparkSession, book_dir: str) -> DataFrame:
    """Month-ends from January 2018 to June 2024 that late payments changed, published again as CSV."""
    return restatement.restate_published_months(
        _book(spark, book_dir), PUBLISHED_MONTHS, scratch_path(spark, "restated-months"), P)


def masked_fixture_export(spark: SparkSession, book_dir: str, secret: str = "trial run") -> DataFrame:
    """The whole book as text fixtures with masked customer names.

    Files that leave the company need a ``secret`` of their own.
    """
    return fixtures.export_fixtures(_book(spark, book_dir), scratch_path(spark, "fixtures"), secret)


# Cash and credit

def instalment_settlement_status(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.instalment_settlement_status(_book(spark, book_dir), P)


def arrears_ageing(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.arrears_ageing(_book(spark, book_dir), P)


def delinquency_days(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.delinquency_days(_book(spark, book_dir), P)


def delinquency_roll_rates(spark: SparkSession, book_dir: str) -> DataFrame:
    """Moves between days-past-due buckets, from January 2018 to November 2023."""
    return dq.delinquency_roll_rates(_book(spark, book_dir), month_ends(date(2017, 12, 31), P.as_of), P)


def unmatched_cash_proposals(spark: SparkSession, book_dir: str) -> DataFrame:
    return matching.unmatched_cash_proposals(_book(spark, book_dir), P)


def overpaid_instalments(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.overpaid_instalments(_book(spark, book_dir), P)


def collection_rate_by_vintage(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.collection_rate_by_vintage(_book(spark, book_dir), P)


def vat_reconciliation(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.vat_reconciliation(_book(spark, book_dir), P)


def fifo_cash_application(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.fifo_cash_application(_book(spark, book_dir), P)


def collections_by_month(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.collections_by_month(_book(spark, book_dir), P)


def collections_by_channel(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.collections_by_channel(_book(spark, book_dir), P)


def expected_vs_received(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.expected_vs_received(_book(spark, book_dir), P)


def runoff_projection(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.runoff_projection(_book(spark, book_dir), P)


def paid_invoices_by_month_approx(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.paid_invoices_by_month_approx(_book(spark, book_dir), P)


def audit_sample_payments(spark: SparkSession, book_dir: str) -> DataFrame:
    return cl.audit_sample_payments(_book(spark, book_dir))


# Rates of return

def irr_recompute(spark: SparkSession, book_dir: str) -> DataFrame:
    return yl.irr_recompute(_book(spark, book_dir))


def schedule_rebuild_check(spark: SparkSession, book_dir: str) -> DataFrame:
    return yl.schedule_rebuild_check(_book(spark, book_dir))


def realised_yield(spark: SparkSession, book_dir: str) -> DataFrame:
    return yl.realised_yield(_book(spark, book_dir), P)


# Credit models

def default_risk_model(spark: SparkSession, book_dir: str) -> DataFrame:
    from leasebook.plans import models
    return models.default_risk_model(_book(spark, book_dir), P)


def payment_delay_model(spark: SparkSession, book_dir: str) -> DataFrame:
    from leasebook.plans import models
    return models.payment_delay_model(_book(spark, book_dir), P)


def lease_segments(spark: SparkSession, book_dir: str) -> DataFrame:
    from leasebook.plans import models
    return models.lease_segments(_book(spark, book_dir), P)
