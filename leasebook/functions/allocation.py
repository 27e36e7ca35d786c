"""How the cash received for one instalment is split into what is still due.

Notation for one ledger row: ``G`` paid gross (VAT included), ``V`` paid VAT,
``N = G - V`` net cash, ``I`` interest, ``P`` principal, ``T`` scheduled VAT,
``R`` terminal value. Each row is settled on its own; nothing carries over.

The ``compat`` rules reproduce the historical report to the cent, including
its known oddities: a part payment leaves ``X - G - V`` rather than ``X - N``,
an overpayment makes principal negative, and the residual is tested against
all of ``N``. A NULL test takes the "else" branch and NULL operands give NULL,
exactly as SQL ``CASE`` does, so ``when`` is used rather than ``greatest``.

The ``corrected`` rules apply net cash to interest, then principal, then the
residual, count missing amounts as 0 and never leave a due below 0 or above
its scheduled amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero() -> Column:
    return F.lit(0)


def scheduled_vat(is_residual: Column, vat_kept: Column) -> Column:
    """VAT scheduled on an instalment: none on a residual row."""
    return F.when(is_residual == 1, _zero()).otherwise(vat_kept).cast("decimal(18,4)")


def terminal_value(residual_value: Column, buyout: Column) -> Column:
    """Residual value plus buy-out; NULL if either is NULL."""
    return residual_value + buyout


def net_paid(g: Column, v: Column) -> Column:
    return g - v


def interest_due(g: Column, v: Column, i: Column) -> Column:
    n = net_paid(g, v)
    return F.when(n > 0, F.when(n >= i, _zero()).otherwise(i - g - v)).otherwise(i)


def principal_due(g: Column, v: Column, i: Column, p: Column, is_residual: Column) -> Column:
    n = net_paid(g, v)
    applied = F.when(is_residual == 0, n - i).otherwise(_zero())
    return F.when(n > 0, F.when(n - i < 0, p).otherwise(p - applied)).otherwise(p)


def vat_due(v: Column, t: Column) -> Column:
    return F.when(v > 0, F.when(v >= t, _zero()).otherwise(t - v)).otherwise(t)


def residual_due(g: Column, v: Column, r: Column) -> Column:
    n = net_paid(g, v)
    return F.when(n > 0, F.when(n >= r, _zero()).otherwise(r - g - v)).otherwise(r)


def _pos(c: Column) -> Column:
    return F.when(c > 0, c).otherwise(_zero())


def corrected_dues(g: Column, v: Column, i: Column, p: Column, t: Column, r: Column,
                   is_residual: Column) -> dict[str, Column]:
    """Dues under the corrected policy, keyed interest, principal, vat and residual."""
    g, v, i, p, t, r = (F.coalesce(c, _zero()) for c in (g, v, i, p, t, r))
    n = g - v
    left = _pos(n - i)
    ordinary = F.coalesce(is_residual != 1, F.lit(True))
    principal = F.when(ordinary, _pos(p - left)).otherwise(p)
    left = F.when(ordinary, _pos(left - p)).otherwise(left)
    return {
        "interest": _pos(i - _pos(n)),
        "principal": principal,
        "vat": _pos(t - _pos(v)),
        "residual": _pos(r - left),
    }


def scheduled_before_vat(interest: Column, principal: Column, terminal: Column,
                         is_residual: Column) -> Column:
    """What an instalment asks for before VAT; missing parts count as 0."""
    return F.when(is_residual == 1, F.coalesce(terminal, _zero())).otherwise(
        F.coalesce(interest, _zero()) + F.coalesce(principal, _zero()))
