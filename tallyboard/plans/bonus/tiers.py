"""Current bonus tiers for the network and for each location."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.scoring import elapsed_days, payout_pct, map_lookup
from tallyboard.operators.concurrency import run_concurrently
from tallyboard.operators.reuse import checkpoint_dataframe
from tallyboard.operators.windows import YTD, Calendar
from tallyboard.plans.bonus.targets import (
    NETWORK_TARGETS,
    Targets,
    with_pace_and_tier,
    location_targets,
    tier_or_pending,
    with_targets,
)
from tallyboard.plans.manufacturing.claims import claims_by_window
from tallyboard.plans.manufacturing.turnaround import turnaround_by_window
from tallyboard.plans.refacing.exports import refacing_by_window
from tallyboard.plans.sales.totals import sales_by_window
from tallyboard.plans.scopes import NETWORK, NETWORK_AND_LOCATIONS, PER_LOCATION, Scope
from tallyboard.plans.standard import reportable_locations
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.tables import Source, Tables

# Maps each bonus metric to its per-window aggregation function and value column.
_METRICS = {
    "system_sales": (sales_by_window, "sales_total"),
    "refacing_revenue": (refacing_by_window, "refacing_revenue"),
    "claim_pct": (claims_by_window, "claim_pct"),
    "tat_days": (turnaround_by_window, "mean_days"),
}

# These metrics are sums, so a location with no rows defaults to 0 rather than null.
_SUMMED_METRICS = ("system_sales", "refacing_revenue")
_YTD_VALUE_WITH_DEFAULT = (
    f"coalesce(ytd_value, if(metric IN {_SUMMED_METRICS}, 0, NULL))"
)

_NEXT_TIER = {"offtrack": "behind", "behind": "ontrack", "ontrack": "beating"}


def _compute_ytd_values(
    tables: Tables, as_of: date, scope: Scope, metrics: Sequence[str]
) -> DataFrame:
    """Compute `ytd_value`, the value for the bonus period to date, for each `metric`."""

    def compute_metric(metric: str) -> DataFrame:
        aggregate_fn, value_col = _METRICS[metric]
        return (
            aggregate_fn(tables, Calendar.on(as_of), scope)
            .filter(f"window_name = '{YTD.name}'")
            .selectExpr(
                *scope.keys,
                f"'{metric}' AS metric",
                f"double({value_col}) AS ytd_value",
            )
        )

    metric_dfs = run_concurrently(
        tables.spark, *[partial(compute_metric, metric) for metric in metrics]
    )
    return reduce(DataFrame.union, metric_dfs)


def bonus_pace_tiers(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    targets: Targets = NETWORK_TARGETS,
) -> DataFrame:
    """Project each bonus metric to the end of the half-year and assign its tier and payout.

    Factory turnaround is not on the network dashboard yet and is reported as 'pending'.
    """
    dashboard_metrics = [metric for metric in _METRICS if metric != "tat_days"]
    ytd_values = _compute_ytd_values(
        Tables.of(spark, source), as_of, NETWORK, dashboard_metrics
    )
    return _compute_network_tiers(ytd_values, as_of, targets).select(
        "metric",
        "ytd_value",
        "pace",
        F.expr("if(metric = 'tat_days', 'pending', tier) AS tier"),
        payout_pct("tier").alias("payout_pct"),
    )


def compute_all_tiers(tables: Tables, as_of: date, targets: Targets) -> DataFrame:
    """Compute the `tier` per `metric` for each location and the network in a single pass."""
    ytd_values = checkpoint_dataframe(
        _compute_ytd_values(tables, as_of, NETWORK_AND_LOCATIONS, list(_METRICS))
    )
    network = _compute_network_tiers(
        ytd_values.filter("franchisee_id IS NULL"), as_of, targets
    )
    locations = _compute_location_tiers(tables, as_of, list(_METRICS), ytd_values)
    columns = ("franchisee_id", "metric", "tier")
    return network.select(*columns).union(locations.select(*columns))


def _compute_network_tiers(
    ytd_values: DataFrame, as_of: date, targets: Targets
) -> DataFrame:
    metrics = ytd_values.sparkSession.range(0, 1, 1, 1)
    metrics = metrics.select(F.explode(F.lit(list(_METRICS))).alias("metric"))
    values = metrics.join(ytd_values, "metric", "left").withColumns(
        {"ytd_value": F.expr(_YTD_VALUE_WITH_DEFAULT), "as_of": F.lit(as_of)}
    )
    values_with_period = values.withColumns(Calendar.on(as_of).period_columns())
    return with_pace_and_tier(with_targets(values_with_period, "metric", targets))


def _compute_location_tiers(
    tables: Tables,
    as_of: date,
    metrics: Sequence[str],
    ytd_values: DataFrame | None = None,
) -> DataFrame:
    """Return `ytd_value`, target, `pace` and `tier` for each reportable location and metric."""
    if ytd_values is None:
        ytd_values = _compute_ytd_values(tables, as_of, PER_LOCATION, metrics)
    join_keys = ["franchisee_id", "metric"]
    grid = reportable_locations(tables).select(
        "franchisee_id",
        F.explode(F.lit(list(metrics))).alias("metric"),
        F.lit(as_of).alias("as_of"),
    )
    values = grid.join(ytd_values, join_keys, "left").withColumn(
        "ytd_value", F.expr(_YTD_VALUE_WITH_DEFAULT)
    )
    targets = location_targets(tables).filter(
        F.col("period_start") == Period.half_year(as_of).start
    )
    return with_pace_and_tier(values.join(targets, join_keys, "left"))


def location_bonus_tiers(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Score each location's pace on the four bonus metrics against its own thresholds.

    The tier is 'no_target' if no thresholds are set, and 'pending' if data is missing.
    """
    return _compute_location_tiers(
        Tables.of(spark, source), as_of, list(_METRICS)
    ).select(
        "franchisee_id",
        "metric",
        "ytd_value",
        "pace",
        F.when(F.isnull("target_value"), "no_target")
        .otherwise(tier_or_pending("tier"))
        .alias("tier"),
        payout_pct("tier").alias("payout_pct"),
    )


def bonus_tier_gaps(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute the remaining sales, total and per day, each location needs to reach the next tier.

    Covers system sales and refacing revenue. Locations already in the top tier are excluded.
    """
    next_threshold = "CASE tier WHEN 'offtrack' THEN min85 WHEN 'behind' THEN target_value ELSE max115 END"
    elapsed = elapsed_days("as_of", "period_start", "period_end")
    return (
        _compute_location_tiers(Tables.of(spark, source), as_of, _SUMMED_METRICS)
        .filter("cumulative AND NOT lower_is_better")
        .select(
            "franchisee_id",
            "metric",
            "tier",
            map_lookup("tier", _NEXT_TIER).alias("next_tier"),
            F.expr(f"{next_threshold} - ytd_value AS still_needed"),
            F.expr("greatest(datediff(period_end, as_of), 0) AS days_left"),
            F.try_divide("ytd_value", elapsed).alias("daily_rate"),
        )
        .filter("next_tier IS NOT NULL")
        .withColumn("needed_daily_rate", F.try_divide("still_needed", "days_left"))
    )
