"""Date parsing and calendar helpers. Invalid dates parse to null instead of raising an error."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName, as_column

# The two formats of manually entered dates in the manufacturer sheet: M/D/YYYY and M/D.
DATE_WITH_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MONTH_DAY_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}\z"

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_with_year(text: ColumnOrName) -> Column:
    """Parse a strict M/D/YYYY date; null if invalid."""
    text = as_column(text)
    parsed = _try_make_date(
        F.substring_index(text, "/", -1), F.substring_index(text, "/", 2)
    )
    return F.when(text.rlike(DATE_WITH_YEAR_PATTERN) & ~text.endswith("0000"), parsed)


def parse_month_day(text: ColumnOrName, year: int) -> Column:
    """Parse a strict M/D date in `year`; null if invalid for that year."""
    text = as_column(text)
    return F.when(
        text.rlike(MONTH_DAY_PATTERN), _try_make_date(F.lit(f"{year:04}"), text)
    )


def _try_make_date(year: Column, month_and_day: Column) -> Column:
    """Build a date with `try_cast`, which unlike `make_date` returns null for invalid dates."""
    hyphenated = F.replace(month_and_day, F.lit("/"), F.lit("-"))
    return F.concat_ws("-", year, hyphenated).try_cast("date")


def typed_date(text: ColumnOrName, as_of: date) -> Column:
    """Parse a manually entered M/D/YYYY or M/D date, inferring the year if it is missing.

    M/D uses the year of `as_of`, or the previous year if the date would be after `as_of`.
    Earlier years are not tried, so '2/29' is null unless the inferred year is a leap year.
    """
    this_year = parse_month_day(text, as_of.year)
    inferred = F.when(
        this_year > as_of, parse_month_day(text, as_of.year - 1)
    ).otherwise(this_year)
    return F.coalesce(parse_date_with_year(text), inferred)


def trunc_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def trunc_to_week(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from `start` to `end` inclusive; null if `end` is before `start`."""
    start, end = as_column(start), as_column(end)
    return F.when(start <= end, F.sequence(start, end))
