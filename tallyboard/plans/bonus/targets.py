"""Bonus tier thresholds for the network and its locations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName
from tallyboard.functions.scoring import bonus_tier, straight_line_pace
from tallyboard.sources.tables import Tables


@dataclass(frozen=True)
class Target:
    """Pace thresholds for 85%, 100% and 115% of a metric's bonus payout.

    A `cumulative` metric is projected to period end. Otherwise, the pace is the current value.
    """

    min85: float
    target_value: float
    max115: float
    lower_is_better: bool = False
    cumulative: bool = False

    def tier(self, pace: ColumnOrName) -> Column:
        tier_args = (self.min85, self.target_value, self.max115, self.lower_is_better)
        return bonus_tier(pace, *map(F.lit, tier_args))


Targets = Mapping[str, Target]

# Half-year thresholds for 85%, 100% and 115% payout. Units by metric: dollars, dollars, percent, days.
NETWORK_TARGETS: Targets = {
    "system_sales": Target(5_500_000, 6_500_000, 8_000_000, cumulative=True),
    "refacing_revenue": Target(700_000, 900_000, 1_100_000, cumulative=True),
    "claim_pct": Target(5, 4, 3, lower_is_better=True),
    "tat_days": Target(25, 18, 12, lower_is_better=True),
}


def with_targets(df: DataFrame, metric_col: str, targets: Targets) -> DataFrame:
    """Add the `Target` fields for the metric in `metric_col`, or nulls if it has no target."""
    cases = " ".join(
        f"WHEN '{name}' THEN struct(double({t.min85}) AS min85,"
        f" double({t.target_value}) AS target_value, double({t.max115}) AS max115,"
        f" {t.lower_is_better} AS lower_is_better, {t.cumulative} AS cumulative)"
        for name, t in targets.items()
    )
    return df.selectExpr("*", f"inline(array(CASE {metric_col} {cases} END))")


def location_targets(tables: Tables) -> DataFrame:
    """Return the latest target for each `franchisee_id`, `metric` and `period_start`."""
    dedup_window = Window.partitionBy(
        "franchisee_id", "metric", "period_start"
    ).orderBy(F.desc("id"))
    numbered = tables["kpi_target"].withColumn("age", F.row_number().over(dedup_window))
    return numbered.filter("age = 1").drop("id", "age")


def with_pace_and_tier(df: DataFrame) -> DataFrame:
    """Add `pace` and `tier`. Requires `ytd_value`, `as_of`, the period bounds and `Target` fields."""
    pace = F.when(F.col("cumulative"), straight_line_pace("ytd_value"))
    pace = pace.when(~F.col("cumulative"), F.col("ytd_value"))
    return df.withColumn("pace", pace).withColumn("tier", bonus_tier("pace"))


def tier_or_pending(tier: ColumnOrName) -> Column:
    """Return the tier, or 'pending' if it is null because there is no data to score yet."""
    return F.coalesce(tier, F.lit("pending"))
