"""KPI scoring: change from the prior window, period-end projections and bonus tiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName, as_column
from tallyboard.functions.numbers import percent, positive_or_null

# An absolute percent change is 'light' below the first threshold and 'deep' at or above the second.
LIGHT_CHANGE_THRESHOLD = 3
DEEP_CHANGE_THRESHOLD = 10

# Bonus payout percentage for each tier.
PAYOUT_PCT = {"beating": 115, "ontrack": 100, "behind": 85, "offtrack": 0}


def change_pct(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the percent change relative to the signed prior value.

    The result is null if `prior` is 0 or either input is null.
    """
    return percent(as_column(current) - as_column(prior), prior)


def change_strength(change: ColumnOrName) -> Column:
    """Classify a percent change as 'light', 'med' or 'deep' by magnitude."""
    magnitude = F.abs(change)
    return (
        F.when(magnitude < LIGHT_CHANGE_THRESHOLD, "light")
        .when(magnitude < DEEP_CHANGE_THRESHOLD, "med")
        .when(magnitude >= DEEP_CHANGE_THRESHOLD, "deep")
    )


def change_direction(change: ColumnOrName) -> Column:
    """Classify a change as 'up' or 'down'. Zero counts as 'up'."""
    change = as_column(change)
    return F.when(change >= 0, "up").when(change < 0, "down")


def change_state(
    change: ColumnOrName, lower_is_better: ColumnOrName, insufficient_data: ColumnOrName
) -> Column:
    """Return the first matching state: 'insufficient', 'no_prior', 'improving' or 'worsening'.

    Zero change counts as an increase, so it is 'worsening' when lower is better.
    """
    change = as_column(change)
    return (
        F.when(as_column(insufficient_data), "insufficient")
        .when(change.isNull(), "no_prior")
        .when((change < 0) == as_column(lower_is_better), "improving")
        .otherwise("worsening")
    )


def elapsed_days(as_of: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the days from `start` to `as_of` inclusive, clamped between 0 and the period length."""
    return F.greatest(F.datediff(F.least(as_of, end), start) + 1, F.lit(0))


def straight_line_pace(
    running_total: ColumnOrName,
    as_of: ColumnOrName = "as_of",
    start: ColumnOrName = "period_start",
    end: ColumnOrName = "period_end",
) -> Column:
    """Extrapolate a running total linearly to the period end; null before the period starts."""
    daily_rate = as_column(running_total).cast("double") / positive_or_null(
        elapsed_days(as_of, start, end)
    )
    return daily_rate * (F.datediff(end, start) + 1)


def bonus_tier(
    pace: ColumnOrName,
    min85: ColumnOrName = "min85",
    target: ColumnOrName = "target_value",
    max115: ColumnOrName = "max115",
    lower_is_better: ColumnOrName = "lower_is_better",
) -> Column:
    """Return the highest tier whose threshold the pace meets; null if the pace is null or NaN."""
    pace = as_column(pace)
    sign = F.when(as_column(lower_is_better), -1.0).otherwise(1.0)
    score = pace * sign
    tier = (
        F.when(score >= as_column(max115) * sign, "beating")
        .when(score >= as_column(target) * sign, "ontrack")
        .when(score >= as_column(min85) * sign, "behind")
        .otherwise("offtrack")
    )
    return F.when(pace.isNotNull() & ~F.isnan(pace), tier)


def payout_pct(tier: ColumnOrName) -> Column:
    """Return the payout percentage for a tier; null unless it is one of the four graded tiers."""
    return map_lookup(tier, PAYOUT_PCT)


def map_lookup(key: ColumnOrName, mapping: dict) -> Column:
    """Look up a key column in a small Python dictionary; null if the key is not found."""
    literals = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*literals), as_column(key))
