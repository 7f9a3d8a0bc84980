"""Reporting windows for one or more as-of dates.

Windows overlap: a rolling window shares its first day with the prior one, and the period to date
covers both. A single as-of date has few windows, so each fact is checked against all of them. For
multiple dates, facts are pre-aggregated by day and then joined to the dates in each window. In both
cases, all windows are computed in a single scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName, as_column
from tallyboard.functions.dates import date_sequence
from tallyboard.functions.numbers import sum_columns
from tallyboard.reporting import Period

WINDOW_KEYS = ("as_of", "window_name", "start_date", "end_date")


@dataclass(frozen=True)
class DateWindow:
    """A named window defined by inclusive day offsets from an anchor date.

    If `first` is None, it starts with the bonus period and keeps growing after the period ends.
    """

    name: str
    first: int | None
    last: int


R30_CURRENT = DateWindow("r30_current", -30, 0)
R30_PRIOR = DateWindow("r30_prior", -60, -30)
R7_CURRENT = DateWindow("r7_current", -7, 0)
R7_PRIOR = DateWindow("r7_prior", -14, -7)
NEXT7 = DateWindow("next7", 0, 6)
PREV7 = DateWindow("prev7", -7, -1)
YTD = DateWindow("ytd", None, 0)
R14_CURRENT = DateWindow("r14_current", -14, 0)
R14_PRIOR = DateWindow("r14_prior", -28, -14)


@dataclass(frozen=True)
class Calendar:
    """The as-of dates of a run. The bonus `period` defaults to each date's half-year."""

    days: tuple[date, ...]
    period: Period | None = None

    @classmethod
    def on(cls, day: date, period: Period | None = None) -> Calendar:
        return cls((day,), period)

    @classmethod
    def every(
        cls, start: date, end: date, step: int = 1, period: Period | None = None
    ) -> Calendar:
        """Create a calendar of every `step`-th day from `start` to `end`, inclusive."""
        offsets = range(0, (end - start).days + 1, step)
        return cls(tuple(start + timedelta(offset) for offset in offsets), period)

    @classmethod
    def working_days(
        cls, start: date, end: date, period: Period | None = None
    ) -> Calendar:
        """Create a calendar of weekdays (Monday to Friday) from `start` to `end`, inclusive."""
        return cls(
            tuple(day for day in cls.every(start, end).days if day.weekday() < 5),
            period,
        )

    def without(self, days: Iterable[date]) -> Calendar:
        return Calendar(tuple(sorted(set(self.days) - set(days))), self.period)

    def reach(self, windows: Sequence[DateWindow]) -> Period:
        """Return the date range covering all `windows`. Filtering on it prunes the scan."""
        min_day, max_day = min(self.days), max(self.days)
        period_start = (self.period or Period.half_year(min_day)).start
        starts = [
            period_start if w.first is None else min_day + timedelta(w.first)
            for w in windows
        ]
        return Period(
            min(starts), max_day + timedelta(max(window.last for window in windows))
        )

    def day_array(self) -> Column:
        """Return the as-of dates as an array column, for exploding dimension rows by date."""
        dates_str = " ".join(day.isoformat() for day in self.days)
        return F.regexp_extract_all(F.lit(dates_str), F.lit(r"(\S+)")).cast(
            "array<date>"
        )

    def period_columns(self) -> dict[str, Column]:
        """Return `period_start` and `period_end` expressions for a DataFrame with `as_of`."""
        if self.period:
            return {
                "period_start": F.lit(self.period.start),
                "period_end": F.lit(self.period.end),
            }
        start = F.expr("make_date(year(as_of), if(month(as_of) <= 6, 1, 7), 1)")
        return {"period_start": start, "period_end": F.last_day(F.add_months(start, 5))}

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per date with `as_of`, `period_start` and `period_end`."""
        days = spark.range(0, 1, 1, 1).select(
            F.explode(self.day_array()).alias("as_of")
        )
        return days.withColumns(self.period_columns())

    def windows(self, spark: SparkSession, windows: Sequence[DateWindow]) -> DataFrame:
        """Return one row per `as_of` and `window_name`, with `start_date` and `end_date`."""
        return self.frame(spark).select("as_of", explode_window_bounds(windows))


def explode_window_bounds(
    windows: Sequence[DateWindow], anchor_col: str = "as_of"
) -> Column:
    """Generate `window_name`, `start_date` and `end_date` per window, relative to `anchor_col`."""
    structs = []
    for window in windows:
        start = (
            "period_start"
            if window.first is None
            else f"date_add({anchor_col}, {window.first})"
        )
        structs.append(
            f"struct('{window.name}' AS window_name, {start} AS start_date,"
            f" date_add({anchor_col}, {window.last}) AS end_date)"
        )
    return F.expr(f"inline(array({', '.join(structs)}))")


def within(period: Period, date_col: ColumnOrName = "day") -> Column:
    """Return a predicate that is true when `date_col` falls within `period`, inclusive."""
    return as_column(date_col).between(period.start, period.end)


def explode_by_window(
    df: DataFrame,
    calendar: Calendar,
    windows: Sequence[DateWindow],
    keep_empty: bool = True,
) -> DataFrame:
    """Explode each row into one row per window containing its `day`, adding `WINDOW_KEYS`.

    With `keep_empty`, add a null placeholder row per window so that empty windows are preserved.
    """
    spark = df.sparkSession
    if len(calendar.days) == 1:
        bounds_expr = _explode_single_day_windows(calendar, windows)
        bounds_df = spark.range(0, 1, 1, 1).select(bounds_expr)
        exploded = df.select("*", bounds_expr).filter(
            "day BETWEEN start_date AND end_date"
        )
    else:
        bounds_df = calendar.windows(spark, windows)
        window_days = bounds_df.withColumn(
            "day", F.explode(date_sequence("start_date", "end_date"))
        )
        exploded = df.join(window_days, "day")
    return (
        exploded.unionByName(bounds_df, allowMissingColumns=True)
        if keep_empty
        else exploded
    )


def _explode_single_day_windows(
    calendar: Calendar, windows: Sequence[DateWindow]
) -> Column:
    """Generate one row of literal `WINDOW_KEYS` per window for a single as-of date."""
    (as_of,) = calendar.days
    bounds = {window.name: calendar.reach([window]) for window in windows}
    structs = [
        f"struct(DATE '{as_of}', '{name}', DATE '{period.start}', DATE '{period.end}')"
        for name, period in bounds.items()
    ]
    return F.expr(f"inline(array({', '.join(structs)})) AS ({', '.join(WINDOW_KEYS)})")


def sum_by_window(
    facts: DataFrame,
    calendar: Calendar,
    windows: Sequence[DateWindow],
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum `measures` per window, assigning facts to windows by `day`.

    Without `group_cols`, empty windows return zeros. Otherwise, a group's empty windows are omitted.
    """
    facts = facts.filter(within(calendar.reach(windows)))
    if len(calendar.days) > 1:
        facts = facts.groupBy(*group_cols, "day").agg(*sum_columns(*measures))
    exploded = explode_by_window(facts, calendar, windows, keep_empty=not group_cols)
    return exploded.groupBy(*WINDOW_KEYS, *group_cols).agg(*sum_columns(*measures))


def sum_over_grid(
    grid: DataFrame, facts: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` per `grid` row, joining on all grid columns and filling missing totals with 0."""
    join_keys = grid.columns
    totals = facts.groupBy(*join_keys).agg(*sum_columns(*measures))
    zero_filled = [f"coalesce({name}, 0) AS {name}" for name in measures]
    return grid.join(totals, join_keys, "left").selectExpr(*join_keys, *zero_filled)
