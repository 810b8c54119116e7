"""Fixed business vocabulary and the defaults every audit job starts from.

Everything here is a parameter default; jobs take an ``AuditConfig`` so a
team can audit other verticals, channels or thresholds without code changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The four audited marketplace verticals, in the order the dashboard lists them:
# property, vehicles, goods, jobs.
AUDITED_VERTICALS: tuple[str, ...] = ("pty", "veh", "gds", "jobs")

# Paid traffic channels, in output order (Display sorts before Paid Search).
PAID_CHANNELS: tuple[str, ...] = ("Display", "Paid Search")

# Usual run date: traffic is loaded through the day before.
DEFAULT_AS_OF = dt.date(2026, 8, 22)

# First day of the recorded history (monthly and daily views start here).
HISTORY_START = dt.date(2026, 1, 1)

# The rolling window spans as_of - 30 through as_of: 31 dates, both ends included.
ROLLING_LOOKBACK_DAYS = 30

# Campaign rows need at least this many distinct clients to be shown.
DEFAULT_MIN_DAU = 100

# Property lead events and listings are categories 1000 through 1050.
PROPERTY_CATEGORY_RANGE = (1000, 1050)


@dataclass(frozen=True)
class PublishGates:
    """Minimum row counts below which a refresh refuses to publish."""

    rolling_funnel: int = 4
    rolling_campaigns: int = 50
    rolling_spend: int = 20
    monthly_funnel: int = 4
    monthly_campaigns: int = 10
    segments: int = 10
    daily_funnel: int = 1


@dataclass(frozen=True)
class AuditConfig:
    """Parameters shared by the audit jobs."""

    verticals: tuple[str, ...] = AUDITED_VERTICALS
    channels: tuple[str, ...] = PAID_CHANNELS
    history_start: dt.date = HISTORY_START
    lookback_days: int = ROLLING_LOOKBACK_DAYS
    min_dau: int = DEFAULT_MIN_DAU
    gates: PublishGates = field(default_factory=PublishGates)


DEFAULT_CONFIG = AuditConfig()


def as_date(value: dt.date | str | None, default: dt.date | None = None) -> dt.date:
    """Accept a date, an ISO date text or None (meaning ``default``)."""
    if value is None:
        if default is None:
            raise ValueError("a date is required")
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
