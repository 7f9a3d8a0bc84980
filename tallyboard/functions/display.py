"""Text formatting for dashboard cards. Numbers use half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName, as_column
from tallyboard.functions.scoring import map_lookup

NO_VALUE = "—"

# Display labels for bonus tiers, and for the change indicator when no comparison is available.
TIER_TEXT = {
    "beating": "Beating",
    "ontrack": "On Track",
    "behind": "Behind",
    "offtrack": "Off Track",
    "pending": "No data yet",
}
NO_CHANGE_TEXT = {"insufficient": "not enough data yet", "no_prior": "no prior data"}

# HTML special characters, plus those that could inject a template placeholder or a line break.
_HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "{": "&#123;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; null if any column is null."""
    return F.concat(*[F.lit(part) if isinstance(part, str) else part for part in parts])


def _format_number(value: Column, decimals: int, grouped: bool = False) -> Column:
    pattern = ("#,##0" if grouped else "0") + ("." + "0" * decimals if decimals else "")
    return F.call_function("format_number", value, F.lit(pattern))


def count_text(value: ColumnOrName) -> Column:
    """Format a count without thousands separators, e.g. '1420'."""
    return _format_number(as_column(value), 0)


def dollars(value: ColumnOrName, decimals: int = 0) -> Column:
    """Format a dollar amount, e.g. '$7,654,321', '$-4,321' or, with decimals, '$2.09'."""
    return concat_text("$", _format_number(as_column(value), decimals, grouped=True))


def short_dollars(value: ColumnOrName) -> Column:
    """Format an abbreviated dollar amount, e.g. '$3.40M' or '$57K'.

    Amounts under 1,000, including all negative amounts, are not abbreviated.
    """
    value = as_column(value)
    return (
        F.when(value >= 1e6, concat_text("$", _format_number(value / 1e6, 2), "M"))
        .when(value >= 1e3, concat_text("$", _format_number(value / 1e3, 0), "K"))
        .otherwise(dollars(value))
    )


def percent_text(value: ColumnOrName, decimals: int = 1) -> Column:
    """Format a percentage, e.g. '71.0%'."""
    return concat_text(_format_number(as_column(value), decimals), "%")


def weeks_and_days(days: ColumnOrName) -> Column:
    """Format a duration rounded up to whole days, e.g. '0d', '4d', '3w' or '3w 4d'."""
    total_days = F.ceil(days)
    weeks = F.floor(total_days / 7)
    remaining_days = total_days % 7
    formatted = F.concat_ws(
        " ",
        F.when(weeks > 0, concat_text(weeks, "w")),
        F.when((remaining_days > 0) | (weeks == 0), concat_text(remaining_days, "d")),
    )
    return F.when(total_days.isNotNull(), formatted)


def format_change(change: ColumnOrName, state: ColumnOrName) -> Column:
    """Format a change as '▲ +2.5%' or '▼ -12.0%', or state why there is no comparison."""
    arrow = F.when(as_column(change) >= 0, "▲ +").otherwise("▼ -")
    return F.coalesce(
        map_lookup(state, NO_CHANGE_TEXT),
        concat_text(arrow, percent_text(F.abs(change))),
    )


def tier_text(tier: ColumnOrName) -> Column:
    """Return the display label for a bonus tier; null if the KPI has no tier."""
    return map_lookup(tier, TIER_TEXT)


def format_ship_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format a ship date range, e.g. 'Ships 3/9–3/23'."""
    return concat_text(
        "Ships ", F.date_format(start, "M/d"), "–", F.date_format(end, "M/d")
    )


def or_dash(text: ColumnOrName) -> Column:
    """Replace null with a dash."""
    return F.coalesce(text, F.lit(NO_VALUE))


def escape_html(text: ColumnOrName) -> Column:
    """Escape text so that it is safe to insert into an HTML template."""
    escaped = as_column(text)
    for character, entity in _HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
