"""How old a lease is at the valuation date, in whole months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_months(first_payment_date: Column, valuation: date | Column) -> Column:
    """Months since the first payment; fractions count in 31sts of a month."""
    at = F.lit(valuation) if isinstance(valuation, date) else valuation
    return F.months_between(at, first_payment_date)


def seasoning(first_payment_date: Column, valuation: date | Column) -> Column:
    """Whole months since the first payment, 0 before it. Not capped at the term."""
    m = elapsed_months(first_payment_date, valuation)
    return F.round(F.when(m < 0, F.lit(0.0)).otherwise(m))


def remaining_life(first_payment_date: Column, term_months: Column,
                   valuation: date | Column) -> Column:
    """Term minus elapsed months, 0 once run off; above the term before the first payment."""
    left = term_months - elapsed_months(first_payment_date, valuation)
    return F.round(F.when(left < 0, F.lit(0.0)).otherwise(left))
