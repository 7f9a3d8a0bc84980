"""Numeric parsing and arithmetic helpers that return null for invalid or undefined results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName, as_column
from tallyboard.functions.text import matches_pattern, strip

MONEY = "decimal(28,2)"
HALF_A_CENT = 0.005

# Spark's casts also accept '12d', 'NaN' and 'inf', so validate the format before casting.
_PLAIN_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER_PATTERN = r"[+-]?[0-9]{1,9}"
_IDENTIFIER_PATTERN = r"[0-9]{1,18}"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(matches_pattern(text, pattern), strip(text).try_cast(data_type))


def parse_plain_number(text: ColumnOrName, below: float = math.inf) -> Column:
    """Parse a string such as '12', '-0.5' or '1e3' as a double.

    Return null if the format is invalid or the absolute value is not less than `below`.
    """
    number = strip(text).try_cast("double")
    return F.when(
        matches_pattern(text, _PLAIN_NUMBER_PATTERN) & (F.abs(number) < below), number
    )


def parse_formatted_number(text: ColumnOrName) -> Column:
    """Parse a number like `parse_plain_number`, also accepting '2,480.50' and '$2,480.50'."""
    return parse_plain_number(F.replace(F.replace(text, F.lit(",")), F.lit("$")))


def parse_strict_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer of up to nine digits; null for '41.0' or '1,024'."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_identifier(text: ColumnOrName) -> Column:
    """Parse a row ID exported as text; null unless it consists of 1 to 18 digits."""
    return _cast_if_matches(text, _IDENTIFIER_PATTERN, "bigint")


def truncate_to_long(value: ColumnOrName) -> Column:
    """Truncate a double toward zero; null if the result would overflow a 64-bit integer."""
    value = as_column(value)
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("bigint"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinite values with 0 so that they do not affect a sum."""
    return or_zero(finite_or_null(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is above 0, else null. Use for divisors that must be positive."""
    value = as_column(value)
    return F.when(value > 0, value)


def money(value: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for all monetary totals, treating null as 0."""
    return or_zero(value).cast(MONEY)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents as a double, so that ratios are exact at thresholds."""
    return (as_column(amount).cast(MONEY) * 100).cast("double")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`; null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def sum_columns(*column_names: str) -> list[Column]:
    """Build a sum for each column, aliased to the column name and defaulting to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in column_names]
