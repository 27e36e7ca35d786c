"""Run parameters of the borrowing-base report."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from decimal import Decimal

COMPAT = "compat"
CORRECTED = "corrected"


@dataclass(frozen=True)
class Params:
    """Everything a month-end run depends on, besides the tables.

    ``compat`` reproduces the historical allocation arithmetic of the report;
    ``corrected`` applies cash in order interest, principal, residual and never
    leaves a negative due (see :mod:`leasebook.functions.allocation`).
    """

    as_of: date = date(2023, 11, 30)
    spot_fx: Decimal = Decimal("17.2333")
    # Lease statuses that may back the facility, and status details that may not.
    statuses: tuple[str, ...] = ("ACTIVE", "BOOKED", "CURRENT", "TERMINATED")
    excluded_details: tuple[str, ...] = ("RESTRUCTURED", "SPECIAL CONDITIONS")
    lease_ids: tuple[int, ...] | None = None
    closing_floor: date = date(2017, 12, 31)
    # Invoice and payment status codes that count as valid.
    invoice_statuses: tuple[int, ...] = (1, 3, 4)
    payment_statuses: tuple[int, ...] = (1, 3)
    local_currency: str = "MXN"
    report_currency: str = "USD"
    valuation_date: date | None = None
    policy: str = COMPAT
    # Point-in-time runs only count payments recorded before this instant.
    payments_recorded_before: datetime | None = None
    # Point-in-time runs take metrics in force at this instant instead of live rows.
    metrics_as_of: datetime | None = None

    def __post_init__(self) -> None:
        if self.policy not in (COMPAT, CORRECTED):
            raise ValueError(f"unknown policy {self.policy!r}")
        if not isinstance(self.spot_fx, Decimal):
            object.__setattr__(self, "spot_fx", Decimal(str(self.spot_fx)))

    @property
    def valuation(self) -> date:
        """Date the ageing columns are measured at; the cut-off unless set."""
        return self.valuation_date or self.as_of

    @property
    def corrected(self) -> bool:
        return self.policy == CORRECTED

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


def utc_micros(moment: datetime) -> int:
    """Microseconds since the epoch of an instant; naive values are read as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
