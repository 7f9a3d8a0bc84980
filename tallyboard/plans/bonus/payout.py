"""Total bonus payout as a weighted sum of the five metric payouts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.numbers import or_zero
from tallyboard.functions.scoring import payout_pct
from tallyboard.plans.bonus.targets import NETWORK_TARGETS, Target, Targets
from tallyboard.plans.bonus.tiers import compute_all_tiers
from tallyboard.plans.finance.ebitda import compute_half_year_margins
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.tables import Source, Tables

EBITDA_MARGIN = "ebitda_margin"

# Margin thresholds (percent) for 85%, 100% and 115% payout, shared by the network and all locations.
EBITDA_TARGET = Target(5, 10, 15)


def weighted_bonus_payout(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    targets: Targets = NETWORK_TARGETS,
) -> DataFrame:
    """Compute the projected bonus payout percentage for each location and the network (null ID).

    Metrics that cannot be scored yet contribute zero, and the other weights are not renormalized.
    `scored_weight_pct` is the total weight of the scored metrics.
    """
    tables = Tables.of(spark, source)
    margin_tier = targets.get(EBITDA_MARGIN, EBITDA_TARGET).tier("margin_pct")
    margins = compute_half_year_margins(tables, as_of).withColumns(
        {"metric": F.lit(EBITDA_MARGIN), "tier": margin_tier}
    )
    weighted_payout = F.col("weight_pct") * payout_pct("tier") / 100

    def sum_if(value: Column, condition: str = "true") -> Column:
        return or_zero(F.sum(F.when(F.expr(condition), value)))

    return (
        compute_all_tiers(tables, as_of, targets)
        .unionByName(margins, allowMissingColumns=True)
        .join(_weights(tables, Period.half_year(as_of)), "metric", "left")
        .groupBy("franchisee_id")
        .agg(
            F.max("margin_pct").alias("ebitda_margin_pct"),
            sum_if(weighted_payout, "bucket = 'overall'").alias("overall_pct"),
            sum_if(weighted_payout, "bucket = 'operations'").alias("operations_pct"),
            sum_if(weighted_payout).alias("payout_pct"),
            sum_if(F.col("weight_pct"), "tier IS NOT NULL").alias("scored_weight_pct"),
        )
    )


def _weights(tables: Tables, period: Period) -> DataFrame:
    """Return each metric's latest `weight_pct` and `bucket`. Revisions are rows with a higher ID."""
    weights = tables["bonus_weight"].filter(F.col("period_start") == period.start)
    latest = weights.groupBy("metric").agg(
        F.expr("max_by(struct(weight_pct, bucket), id) AS row")
    )
    return latest.select("metric", "row.*")
