"""Business constants of the billing domain, gathered in one frozen object.

Operators take a ``Rules`` argument (defaulting to ``DEFAULT_RULES``) instead of
hard-coding thresholds, so a deployment can change terms without code edits.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    # Commission rate used when a partner has none stored, in percent.
    default_commission_rate: Decimal = Decimal("15.00")
    # Fixed rate the financial summary applies, whatever the partner's terms.
    summary_commission_factor: Decimal = Decimal("0.15")
    # A completed booking becomes billable this many days after the retreat.
    billable_age_days: int = 30
    # Payment term of a new invoice (72 hours).
    payment_term_days: int = 3
    # Days after sending before an unsubmitted form raises an alert.
    form_alert_grace_days: int = 3
    # Days past due before an outstanding invoice raises an alert.
    payment_alert_grace_days: int = 7
    # Verification window around as_of, in months.
    window_months_back: int = 3
    window_months_ahead: int = 12
    # Day of the month by which forms are due.
    form_deadline_day: int = 15
    # Default look-ahead of the upcoming list and look-back of the trend.
    upcoming_days: int = 30
    trend_months: int = 12
    # Currency of payment documents.
    currency_code: str = "USD"


DEFAULT_RULES = Rules()

# Defaults of the run parameters: the snapshot was taken on this day.
DEFAULT_AS_OF = dt.date(2026, 3, 10)
DEFAULT_RUN_TS = dt.datetime(2026, 3, 10, 12, 0, 0)

# Closed value sets of the schema (exact, case-sensitive).
BOOKING_STATUSES = ("scheduled", "completed", "canceled", "rescheduled")
INVOICE_STATUSES = ("pending", "sent", "paid", "failed")
FORM_STATUSES = ("sent", "submitted", "overdue")
COMMISSION_TYPES = ("percentage", "flat_rate")
NOTIFICATION_TYPES = ("verification_overdue", "payment_overdue", "new_booking", "invoice_paid", "system_alert")
EMAIL_STATUSES = ("sent", "failed", "bounced")
OUTSTANDING_STATUSES = ("pending", "sent")


def previous_month(as_of: dt.date) -> dt.date:
    """First day of the month before ``as_of`` (truncate first, then step back)."""
    first = as_of.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def next_cycle(as_of: dt.date) -> dt.date:
    """Billing cycle of a run: the first day of the month after ``as_of``."""
    first = as_of.replace(day=1)
    return (first + dt.timedelta(days=32)).replace(day=1)
