"""Sales pace history and backtests against actual results."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.dates import date_sequence
from tallyboard.functions.numbers import money, percent, positive_or_null, sum_columns
from tallyboard.functions.scoring import bonus_tier, elapsed_days, straight_line_pace
from tallyboard.operators.windows import YTD, Calendar, sum_over_grid
from tallyboard.plans.bonus.targets import NETWORK_TARGETS, Target
from tallyboard.plans.sales.history import build_daily_sales_grid
from tallyboard.plans.sales.totals import sales_by_window
from tallyboard.plans.standard import filter_to_reportable_locations, build_sales_facts
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.tables import Source, Tables

# Days of pace history to include before and after the bonus period.
_DAYS_BEFORE = 7
_DAYS_AFTER = 31


def sales_pace_history(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    target: Target = NETWORK_TARGETS["system_sales"],
) -> DataFrame:
    """Return the network's daily sales pace and tier in and around the previous half-year.

    After the period ends, elapsed days are capped but sales keep accumulating. This shows how the
    pace is inflated on a dashboard that has not been rolled over to the next period.
    """
    period = Period.half_year(Period.half_year(as_of).start - timedelta(1))
    calendar = Calendar.every(
        period.start - timedelta(_DAYS_BEFORE),
        period.end + timedelta(_DAYS_AFTER),
        period=period,
    )
    start = F.lit(period.start)
    end = F.lit(period.end)
    return (
        sales_by_window(Tables.of(spark, source), calendar, spans=[YTD])
        .select(
            "as_of",
            F.expr("sales_total AS ytd_total"),
            elapsed_days("as_of", start, end).alias("elapsed_days"),
            straight_line_pace("sales_total", "as_of", start, end).alias("pace"),
        )
        .withColumn("tier", target.tier("pace"))
    )


def bonus_tier_spells(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the intervals of consecutive days that each location spent in the same sales tier."""
    tables = Tables.of(spark, source)
    targets = tables["kpi_target"].filter("metric = 'system_sales'")
    target_days = (
        filter_to_reportable_locations(targets, tables)
        .withColumn("graded_until", F.least("period_end", F.lit(as_of)))
        .withColumn("day", F.explode(date_sequence("period_start", "graded_until")))
    )
    daily_sales = (
        build_sales_facts(tables)
        .groupBy("franchisee_id", "day")
        .agg(*sum_columns("sales_total"))
    )
    target_window = Window.partitionBy("id").orderBy("day")
    pace = straight_line_pace(money(F.sum("sales_total").over(target_window)), "day")
    return (
        target_days.join(daily_sales, ["franchisee_id", "day"], "left")
        .withColumn("pace", pace)
        .withColumn("tier", bonus_tier("pace", lower_is_better=F.lit(False)))
        .withColumn("tier_before", F.lag("tier").over(target_window))
        .filter("tier IS DISTINCT FROM tier_before")
        .withColumn(
            "last_day",
            F.coalesce(F.lead("day").over(target_window) - 1, "graded_until"),
        )
        .selectExpr(
            "franchisee_id",
            "period_start",
            "day AS first_day",
            "last_day",
            "datediff(last_day, day) + 1 AS spell_days",
            "tier",
        )
    )


def pace_backtest(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compare the pace with actual half-year sales for each day of the previous year.

    `location_error_pct` sums absolute errors so that they do not cancel out across locations.
    """
    prior_year = Period(date(as_of.year - 1, 1, 1), date(as_of.year - 1, 12, 31))
    calendar = Calendar.every(prior_year.start, prior_year.end)
    period_window = Window.partitionBy("franchisee_id", "period_start")
    location_errors = (
        build_daily_sales_grid(Tables.of(spark, source), prior_year)
        .withColumns(calendar.period_columns())
        .withColumns(
            {
                "to_date": F.sum("sales_total").over(period_window.orderBy("as_of")),
                "actual": F.sum("sales_total").over(period_window),
            }
        )
        .withColumn("error", F.abs(straight_line_pace("to_date") - F.col("actual")))
    )
    return sum_over_grid(
        calendar.frame(spark), location_errors, ["to_date", "actual", "error"]
    ).select(
        "as_of",
        money("actual").alias("network_actual"),
        straight_line_pace("to_date").alias("network_pace"),
        percent("error", positive_or_null("actual")).alias("location_error_pct"),
    )
