"""Turnaround time in days from factory order to shipment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions import evaluate_once
from tallyboard.functions.dates import typed_date
from tallyboard.functions.numbers import sum_columns
from tallyboard.functions.text import strip
from tallyboard.operators.medians import histogram_median
from tallyboard.operators.windows import (
    R30_CURRENT,
    R30_PRIOR,
    YTD,
    Calendar,
    explode_by_window,
    within,
)
from tallyboard.plans.bonus.targets import NETWORK_TARGETS, tier_or_pending
from tallyboard.plans.manufacturing.sheet import sheet_rows
from tallyboard.plans.scopes import NETWORK, Scope
from tallyboard.reporting import AS_OF
from tallyboard.sources.tables import Source, Tables


def turnaround_by_window(
    tables: Tables, calendar: Calendar, scope: Scope = NETWORK
) -> DataFrame:
    """Compute `shipped_orders`, `mean_days` and `median_days` per window, by ship date.

    Orders with a ship date before their order date are excluded. Missing years are inferred
    relative to the calendar's latest as-of date.
    """
    as_of = max(calendar.days)
    spans = (R30_CURRENT, R30_PRIOR, YTD)
    shipped = (
        sheet_rows(tables, as_of)
        .filter("rejected_for IS NULL")
        .withColumn("ship_date", strip("ship_date"))
        .withColumn("day", evaluate_once(typed_date("ship_date", as_of)))
        .filter(within(calendar.reach(spans)))
        .selectExpr("job_id", "day", "datediff(day, order_day) AS days", "1L AS orders")
        .filter("days >= 0")
    )
    scoped = scope.assign_by_job(shipped, tables, ["day", "days"], ["orders"])
    daily = scoped.groupBy(*scope.keys, "day", "days").agg(*sum_columns("orders"))
    return (
        explode_by_window(daily, calendar, spans, keep_empty=not scope.locations)
        .groupBy("as_of", "window_name", *scope.keys)
        .agg(
            F.expr("coalesce(sum(orders), 0) AS shipped_orders"),
            F.expr("sum(double(days) * orders) / sum(orders) AS mean_days"),
            histogram_median("days", "orders").alias("median_days"),
        )
    )


def order_to_ship_turnaround(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return turnaround and its bonus tier for the rolling, prior and period-to-date windows."""
    turnaround = turnaround_by_window(
        Tables.of(spark, source), Calendar.on(as_of)
    ).drop("as_of")
    return turnaround.withColumn(
        "tier", tier_or_pending(NETWORK_TARGETS["tat_days"].tier("mean_days"))
    )
