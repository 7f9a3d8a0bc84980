"""Reporting dates: the as-of date, history range and bonus period."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

# Defaults only. Jobs never read the system clock, so passing a past date reproduces its report.
AS_OF = date(2026, 5, 21)
HISTORY_START = date(2025, 1, 1)
MODEL_CUTOFF = date(2026, 3, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    @classmethod
    def half_year(cls, day: date) -> Period:
        """Return the bonus period containing `day`: January to June or July to December."""
        if day.month <= 6:
            return cls(date(day.year, 1, 1), date(day.year, 6, 30))
        return cls(date(day.year, 7, 1), date(day.year, 12, 31))

    @classmethod
    def month(cls, day: date) -> Period:
        """Return the calendar month containing `day`."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )
