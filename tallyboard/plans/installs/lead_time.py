"""Median days from deposit to install, and the percentage installed in under ten weeks.

Rows are pre-aggregated into histograms of lead time in days. The histograms are additive across
days, windows and batches, and give the exact median without buffering individual rows.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions import evaluate_once
from tallyboard.functions.numbers import percent, parse_strict_integer, sum_columns
from tallyboard.functions.scoring import change_pct
from tallyboard.functions.text import is_blank, strip
from tallyboard.operators.joins import join_dimension
from tallyboard.operators.medians import histogram_median
from tallyboard.operators.reuse import checkpoint_dataframe
from tallyboard.operators.windows import (
    R30_CURRENT,
    R30_PRIOR,
    WINDOW_KEYS,
    Calendar,
    DateWindow,
    explode_by_window,
    within,
)
from tallyboard.plans.scopes import NETWORK, PER_LOCATION, Scope
from tallyboard.plans.standard import get_job_locations, reportable_locations
from tallyboard.reporting import AS_OF, HISTORY_START, Period
from tallyboard.sources.tables import Source, Tables

log = logging.getLogger(__name__)

# An install is late if it occurs at least this many days after the deposit.
TEN_WEEKS_IN_DAYS = 70

SKIPPED_COUNT_COLUMNS = ("blank_rows", "non_integer_rows", "negative_rows")
ROW_COUNT_COLUMNS = ("installs", "flagged_installs", *SKIPPED_COUNT_COLUMNS)

# Limits the rank error of percentile_approx to 0.1% of the rows.
_SKETCH_ACCURACY = 1000


def parse_lead_time_feed(tables: Tables) -> DataFrame:
    """Return every feed row with its install `day` and its lead time in `days`, null if invalid.

    A valid lead time is a non-negative integer. `ROW_COUNT_COLUMNS` are 0/1 indicators for valid
    rows, valid rows flagged as under ten weeks, and each skip reason.
    """
    parsed = tables["lead_time_feed"].select(
        "job_id",
        "install_date",
        is_blank("days_deposit_to_install").alias("blank"),
        strip("under_10_weeks").eqNullSafe("Y").alias("flagged"),
        evaluate_once(parse_strict_integer("days_deposit_to_install")).alias("number"),
    )
    return parsed.selectExpr(
        "job_id",
        "install_date AS day",
        "if(number >= 0, number, NULL) AS days",
        "if(number >= 0, 1L, 0L) AS installs",
        "if(number >= 0 AND flagged, 1L, 0L) AS flagged_installs",
        "if(blank, 1L, 0L) AS blank_rows",
        "if(number IS NULL AND NOT blank, 1L, 0L) AS non_integer_rows",
        "if(number < 0, 1L, 0L) AS negative_rows",
    )


def lead_time_aggregates() -> list[Column]:
    """Return the histogram aggregates `installs`, `median_days` and `under_10_weeks_pct`.

    The percentage uses the exporter's flag and is never derived from `days`.
    """
    return [
        *sum_columns("installs"),
        histogram_median("days", "installs").alias("median_days"),
        F.expr(
            "try_divide(100D * sum(flagged_installs), sum(installs)) AS under_10_weeks_pct"
        ),
    ]


def build_daily_histograms(
    tables: Tables, period: Period, scope: Scope = NETWORK
) -> DataFrame:
    """Sum `ROW_COUNT_COLUMNS` by install `day` and lead time in `days` within the period."""
    lead_times = parse_lead_time_feed(tables).filter(within(period))
    keys = ["day", "days"]
    scoped = scope.assign_by_job(lead_times, tables, keys, ROW_COUNT_COLUMNS)
    return scoped.groupBy(*scope.keys, *keys).agg(*sum_columns(*ROW_COUNT_COLUMNS))


def lead_time_by_window(
    tables: Tables,
    calendar: Calendar,
    scope: Scope = NETWORK,
    spans: Sequence[DateWindow] = (R30_CURRENT, R30_PRIOR),
) -> DataFrame:
    """Compute `lead_time_aggregates` and skipped row counts per window, by install date."""
    daily = build_daily_histograms(tables, calendar.reach(spans), scope)
    return (
        explode_by_window(daily, calendar, spans, keep_empty=not scope.locations)
        .groupBy(*WINDOW_KEYS, *scope.keys)
        .agg(*lead_time_aggregates(), *sum_columns(*SKIPPED_COUNT_COLUMNS))
    )


def sold_to_install_summary(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Summarize lead times for the current and prior 30-day windows from the landed CSV export.

    Skip reasons are logged for any window with no valid rows, to explain a blank KPI card.
    """
    tables = Tables.of(spark, source).landed("lead_time_feed")
    summary = checkpoint_dataframe(lead_time_by_window(tables, Calendar.on(as_of)))
    for window in summary.filter("installs = 0").collect():
        log.warning(
            "No usable lead times in %(window_name)s (%(start_date)s to %(end_date)s):"
            " %(blank_rows)s blank, %(non_integer_rows)s non-integer and %(negative_rows)s"
            " negative rows",
            window.asDict(),
        )
    return summary.select(
        "window_name", "installs", "median_days", "under_10_weeks_pct"
    )


def install_trend_five_windows(
    spark: SparkSession, source: Source, as_of: date = AS_OF, windows: int = 5
) -> DataFrame:
    """Return lead times for consecutive rolling windows, with the window-over-window change."""
    length = -R30_CURRENT.first
    spans = [DateWindow(str(i), -length * (i + 1), -length * i) for i in range(windows)]
    trend = lead_time_by_window(
        Tables.of(spark, source), Calendar.on(as_of), spans=spans
    )
    prior_median = F.lag("median_days").over(
        Window.partitionBy("as_of").orderBy("end_date")
    )
    return trend.select(
        F.expr("int(window_name) AS windows_back"),
        "start_date",
        "end_date",
        "installs",
        "median_days",
        "under_10_weeks_pct",
        change_pct("median_days", prior_median).alias("median_change_pct"),
    )


def rolling_lead_time_by_location(
    spark: SparkSession,
    source: Source,
    first: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute exact rolling lead times per location and day, omitting windows with no installs.

    A range frame slides over each location's daily histograms, whose count is independent of
    install volume. The result is read from a placeholder row added for each as-of date.
    """
    tables = Tables.of(spark, source)
    calendar = Calendar.every(first, as_of)
    histograms = build_daily_histograms(
        tables, calendar.reach([R30_CURRENT]), PER_LOCATION
    )
    date_spine = reportable_locations(tables).withColumn(
        "as_of", F.explode(calendar.day_array())
    )
    location_window = Window.partitionBy("franchisee_id").orderBy("day_number")
    rolling_window = location_window.rangeBetween(R30_CURRENT.first, R30_CURRENT.last)
    return (
        histograms.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("day_number", F.expr("unix_date(coalesce(day, as_of))"))
        .select(
            "franchisee_id",
            "as_of",
            F.sum("installs").over(rolling_window).alias("installs"),
            histogram_median("days", "installs")
            .over(rolling_window)
            .alias("median_days"),
            F.sum("flagged_installs").over(rolling_window).alias("flagged"),
        )
        .filter("as_of IS NOT NULL AND installs > 0")
        .withColumn("under_10_weeks_pct", percent("flagged", "installs"))
        .drop("flagged")
    )


def approx_lead_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 lead times per location; a null location is the network rollup."""
    tables = Tables.of(spark, source)
    valid_installs = parse_lead_time_feed(tables).dropna(subset=["job_id", "days"])
    quantiles = "array(0.5D, 0.9D, 0.99D)"
    return (
        join_dimension(valid_installs, get_job_locations(tables), "job_id")
        .filter("franchisee_id IS NOT NULL")
        .rollup("franchisee_id")
        .agg(
            *sum_columns("installs"),
            F.expr(
                f"percentile_approx(double(days), {quantiles}, {_SKETCH_ACCURACY}) AS cuts"
            ),
        )
        .selectExpr(
            "* EXCEPT (cuts)",
            "cuts[0] AS p50_days",
            "cuts[1] AS p90_days",
            "cuts[2] AS p99_days",
        )
    )
