"""Currency conversion and rounding of report amounts.

All amounts stay decimal until the report casts them to double, so rounding is
exact half-up rather than binary floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Totals are narrowed to this type before dividing, so the quotient keeps at
# least 14 decimals and rounding it to cents is exact.
DIVIDEND = T.DecimalType(24, 4)


def half_up(c: Column, places: int) -> Column:
    """Round a decimal half away from zero; Spark's ``round`` does exactly that."""
    return F.round(c, places)


def convert(amount: Column, is_local: Column, rate: Column | Decimal, places: int = 2) -> Column:
    """``amount / rate`` for local-currency leases, else the amount, rounded half-up.

    Each branch is rounded on its own: a CASE over both would first coerce the
    quotient to the amount's scale and so round it twice. A zero or NULL rate
    gives NULL rather than an error.
    """
    rate_col = F.lit(rate) if isinstance(rate, Decimal) else rate
    quotient = F.try_divide(amount.cast(DIVIDEND), rate_col)
    return F.when(is_local, half_up(quotient, places)).otherwise(half_up(amount, places))


def draw_usd(draw: Column, currency: Column, closing_fx: Column, local: str = "MXN") -> Column:
    """Amount funded in dollars at the closing rate, to the cent."""
    return convert(draw, currency == local, closing_fx).cast("double")


def value_at_spot(amount: Column, currency: Column, spot_fx: Decimal, local: str = "MXN") -> Column:
    """A balance in dollars at the run's spot rate, to the cent."""
    return convert(amount, currency == local, spot_fx).cast("double")


def value_at_closing(amount: Column, currency: Column, closing_fx: Column,
                     local: str = "MXN") -> Column:
    """A balance in dollars at the lease's closing rate, to the cent."""
    return convert(amount, currency == local, closing_fx).cast("double")


def reported_fx(currency: Column, closing_fx: Column, report_currency: str = "USD") -> Column:
    """The closing rate as shown in the report: 0 for dollar leases."""
    return F.when(currency == report_currency, F.lit(Decimal("0.0000"))) \
        .otherwise(closing_fx).cast(T.DecimalType(10, 4))


def normalised_currency(currency: Column) -> Column:
    """Currency code trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(currency))


def convert_known(amount: Column, code: Column, rate: Column | Decimal,
                  local: str = "MXN", report: str = "USD") -> Column:
    """As :func:`convert` on a normalised code, but NULL for any unknown currency."""
    rate_col = F.lit(rate) if isinstance(rate, Decimal) else rate
    quotient = F.try_divide(amount.cast(DIVIDEND), rate_col)
    return F.when(code == local, half_up(quotient, 2)) \
        .when(code == report, half_up(amount, 2)).cast("double")
