"""Design appointment counts, location rankings and sales conversion."""

from datetime import date, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.dates import trunc_to_month
from tallyboard.functions.numbers import percent, sum_columns
from tallyboard.operators.ranking import DEFAULT_MAX_RANK, build_top_list
from tallyboard.operators.reuse import stage_to_parquet
from tallyboard.operators.windows import (
    NEXT7,
    PREV7,
    R30_CURRENT,
    Calendar,
    explode_by_window,
    sum_by_window,
    within,
)
from tallyboard.plans.scopes import NETWORK, PER_LOCATION, Scope
from tallyboard.plans.standard import (
    design_appointments,
    get_design_bookings,
    reportable_locations,
    build_sales_facts,
)
from tallyboard.reporting import AS_OF, HISTORY_START
from tallyboard.sources.tables import Source, Tables

# Maximum extra rows in the top locations list for ties at the last rank.
MAX_TIED_LINES = 5

# The local time of the morning run.
REFRESH_TIME = time(9, 30)

# 2^14 registers give a 0.8% standard error with an 8 KB sketch.
_SKETCH_BITS = 14


def filter_to_outlook_bookings(tables: Tables, as_of: date) -> Tables:
    """Return `tables` with only the bookings needed for the counts and rankings on `as_of`.

    Appointments are the largest table. Staging the subset lets multiple reports share one scan.
    """
    date_range = Calendar.on(as_of).reach((NEXT7, PREV7))
    bookings = get_design_bookings(tables).filter(
        within(date_range, F.to_date("date_and_time_starts"))
    )
    return tables.replacing(appointment=stage_to_parquet(bookings))


def appointments_by_window(
    tables: Tables, calendar: Calendar, scope: Scope = NETWORK
) -> DataFrame:
    """Count `appointments` in the seven days starting on each as-of date and the seven before it."""
    appointments = scope.assign(design_appointments(tables))
    return sum_by_window(
        appointments, calendar, (NEXT7, PREV7), ["appointments"], scope.keys
    )


def design_appointment_counts(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count design appointments in the next seven days and the previous seven days."""
    counts = appointments_by_window(Tables.of(spark, source), Calendar.on(as_of))
    return counts.select("window_name", "appointments")


def rank_top_locations(
    counts: DataFrame, tables: Tables, places: int = DEFAULT_MAX_RANK
) -> DataFrame:
    """Rank the top locations for each `as_of` date, given `appointments` per `franchisee_id`."""
    enriched = counts.join(reportable_locations(tables), "franchisee_id")
    tiebreak_cols = ["display_name", "franchisee_id"]
    return build_top_list(
        enriched,
        "appointments",
        ["as_of"],
        tiebreak_cols,
        places,
        places + MAX_TIED_LINES,
    )


def top_locations(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    places: int = DEFAULT_MAX_RANK,
) -> DataFrame:
    """Return the top `places` locations by design appointments in the next seven days, with ties.

    Locations that share a name are ranked separately.
    """
    tables = Tables.of(spark, source)
    appointments = design_appointments(tables)
    counts = sum_by_window(
        appointments, Calendar.on(as_of), [NEXT7], ["appointments"], PER_LOCATION.keys
    )
    ranked = rank_top_locations(counts, tables, places)
    return ranked.select(
        "franchisee_id", "display_name", "appointments", "list_position"
    )


def top_locations_history(
    spark: SparkSession,
    source: Source,
    first: date = HISTORY_START,
    as_of: date = AS_OF,
    refresh_time: time = REFRESH_TIME,
) -> DataFrame:
    """Return each past working day's top locations, using bookings made before its morning refresh."""
    tables = Tables.of(spark, source)
    calendar = Calendar.working_days(first, as_of)
    next_refresh = (
        f"date_add(date(booked_at - INTERVAL '{refresh_time}' HOUR TO SECOND), 1)"
    )
    daily = (
        design_appointments(tables)
        .filter(within(calendar.reach([NEXT7])))
        .filter("booked_at IS NOT NULL")
        .selectExpr(
            "*", f"greatest({next_refresh}, date_sub(day, {NEXT7.last})) AS shown_from"
        )
        .groupBy("franchisee_id", "day", "shown_from")
        .agg(*sum_columns("appointments"))
    )
    counts = (
        explode_by_window(daily, calendar, [NEXT7], keep_empty=False)
        .filter("shown_from <= as_of")
        .groupBy("as_of", "franchisee_id")
        .agg(*sum_columns("appointments"))
    )
    ranked = rank_top_locations(counts, tables)
    return ranked.select("as_of", "franchisee_id", "appointments", "list_position")


def approx_rolling_customers(
    spark: SparkSession,
    source: Source,
    first: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate distinct customers and designers in each date's rolling 30-day window.

    Daily HyperLogLog sketches are merged per window, so each appointment is processed only once.
    The appointment count is exact.
    """
    calendar = Calendar.every(first, as_of)
    daily_sketches = (
        design_appointments(Tables.of(spark, source))
        .filter(within(calendar.reach([R30_CURRENT])))
        .groupBy("day")
        .agg(
            *sum_columns("appointments"),
            F.expr(f"hll_sketch_agg(customer_id, {_SKETCH_BITS}) AS customers"),
            F.expr(f"hll_sketch_agg(siteuser_id, {_SKETCH_BITS}) AS designers"),
        )
    )
    return (
        explode_by_window(daily_sketches, calendar, [R30_CURRENT])
        .groupBy("as_of")
        .agg(
            *sum_columns("appointments"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers"),
            F.expr("hll_sketch_estimate(hll_union_agg(designers)) AS designers"),
        )
    )


def appointment_to_sale_conversion(
    spark: SparkSession, source: Source, as_of: date = AS_OF, within_days: int = 30
) -> DataFrame:
    """Compute the conversion rate from design appointment to sale, per location and month.

    An appointment converts if its customer has a sale at that location 0 to `within_days` days
    later. Appointments whose conversion window is still open are excluded. Appointments and sales
    are unioned into one row per customer, location and day to avoid a many-to-many join.
    """
    tables = Tables.of(spark, source)
    eligible = design_appointments(tables).filter(
        F.col("day") <= as_of - timedelta(within_days)
    )
    timeline = (
        eligible.unionByName(build_sales_facts(tables), allowMissingColumns=True)
        .filter("customer_id IS NOT NULL")
        .groupBy("franchisee_id", "customer_id", "day")
        .agg(*sum_columns("appointments", "jobs"))
    )
    lookahead_window = Window.partitionBy("franchisee_id", "customer_id").orderBy(
        F.desc("day")
    )
    is_converted = f"datediff(next_sale, day) <= {within_days:d}"
    return (
        timeline.withColumn(
            "next_sale", F.expr("min(if(jobs > 0, day, NULL))").over(lookahead_window)
        )
        .filter("appointments > 0")
        .groupBy("franchisee_id", trunc_to_month("day").alias("month_start"))
        .agg(
            *sum_columns("appointments"),
            F.expr(f"sum(if({is_converted}, appointments, 0)) AS converted"),
        )
        .withColumn("conversion_pct", percent("converted", "appointments"))
    )
