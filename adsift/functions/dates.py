"""Reporting periods.

Periods are resolved on the Spark driver into literal dates before any scan,
so every fact-table read carries a pushed-down date range.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from adsift.config import ROLLING_LOOKBACK_DAYS


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: dt.date
    end: dt.date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def is_empty(self) -> bool:
        return self.start > self.end


def rolling_period(as_of: dt.date, lookback_days: int = ROLLING_LOOKBACK_DAYS) -> Period:
    """as_of - lookback_days through as_of: 31 dates by default."""
    return Period(as_of - dt.timedelta(days=lookback_days), as_of)


def month_start(day: dt.date) -> dt.date:
    """The first day of the month of ``day``."""
    return day.replace(day=1)


def next_month(day: dt.date) -> dt.date:
    """The first day of the month after the month of ``day``."""
    first = month_start(day)
    return (first.replace(year=first.year + 1, month=1) if first.month == 12 else first.replace(month=first.month + 1))


def month_period(month: dt.date, as_of: dt.date) -> Period:
    """The month's first day through its last day or as_of, whichever is earlier."""
    first = month_start(month)
    last = next_month(first) - dt.timedelta(days=1)
    return Period(first, min(last, as_of))


def months_through(start: dt.date, as_of: dt.date) -> list[dt.date]:
    """First days of the months from start's month through as_of's month."""
    months = []
    m = month_start(start)
    while m <= as_of:
        months.append(m)
        m = next_month(m)
    return months


def week_period(week_end: dt.date) -> Period:
    """The seven days week_end - 6 through week_end."""
    return Period(week_end - dt.timedelta(days=6), week_end)
