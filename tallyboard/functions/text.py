"""Column expressions for cleaning manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace. Spark's `trim` leaves tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regex, ignoring surrounding whitespace."""
    padding = r"\p{IsWhite_Space}*"
    return F.regexp_like(text, F.lit(rf"\A{padding}(?:{pattern}){padding}\z"))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def stripped_or_null(text: ColumnOrName) -> Column:
    """Trim whitespace; null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only whitespace."""
    return strip(or_empty(text)) == ""


def label(text: ColumnOrName) -> Column:
    """Normalize a manually entered name to a trimmed, lowercase, non-null grouping key."""
    return F.lower(strip(or_empty(text)))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate first and last name and trim surrounding spaces.

    Names that differ in case, tabs or inner spaces remain distinct.
    """
    return F.trim(F.concat(or_empty(first_name), F.lit(" "), or_empty(last_name)))
