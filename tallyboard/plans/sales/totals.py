"""Sales and cash totals by window, month and quarter."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.dates import trunc_to_month
from tallyboard.functions.numbers import MONEY, to_cents, money, percent, sum_columns
from tallyboard.functions.scoring import change_direction, change_pct, change_strength
from tallyboard.operators.windows import (
    R30_CURRENT,
    R30_PRIOR,
    YTD,
    Calendar,
    DateWindow,
    sum_by_window,
    sum_over_grid,
)
from tallyboard.plans.locations.codes import location_codes
from tallyboard.plans.scopes import NETWORK, PER_LOCATION, Scope
from tallyboard.plans.standard import (
    filter_to_reportable_locations,
    get_active_jobs,
    reportable_locations,
    build_sales_facts,
)
from tallyboard.reporting import AS_OF, HISTORY_START
from tallyboard.sources.tables import Source, Tables


def sales_by_window(
    tables: Tables,
    calendar: Calendar,
    scope: Scope = NETWORK,
    spans: Sequence[DateWindow] = (R30_CURRENT, R30_PRIOR, YTD),
) -> DataFrame:
    """Aggregate `jobs` and `sales_total` per as-of date and window."""
    sales = scope.assign(build_sales_facts(tables))
    totals = sum_by_window(sales, calendar, spans, ["jobs", "sales_total"], scope.keys)
    return totals.withColumn("sales_total", money("sales_total"))


def system_sales_windows(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return network sales for the current and prior 30-day windows and the bonus period to date.

    A sale counts in every window that contains its first deposit date.
    """
    return sales_by_window(Tables.of(spark, source), Calendar.on(as_of)).drop("as_of")


def monthly_revenue_by_location(
    spark: SparkSession,
    source: Source,
    first: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return sales per reportable location and calendar month, zero-filling empty months."""
    tables = Tables.of(spark, source)
    months_sql = f"sequence(DATE '{first:%Y-%m}-01', DATE '{as_of}', INTERVAL 1 MONTH)"
    locations = reportable_locations(tables)
    grid = locations.selectExpr(
        "franchisee_id", f"explode({months_sql}) AS month_start"
    )
    sales = build_sales_facts(tables).withColumn("month_start", trunc_to_month("day"))
    return (
        sum_over_grid(grid, sales, ["jobs", "sales_total"])
        .join(locations, "franchisee_id")
        .select("franchisee_id", "month_start", "display_name", "jobs", "sales_total")
    )


def location_change_indicators(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compare each location's rolling sales with the prior window.

    `network_points` is the location's contribution to the network's percentage change, in
    percentage points. The contributions of all locations sum to that change.
    """
    tables = Tables.of(spark, source)
    calendar = Calendar.on(as_of)
    totals = (
        sales_by_window(tables, calendar, PER_LOCATION, (R30_CURRENT, R30_PRIOR))
        .groupBy("as_of", "franchisee_id")
        .agg(
            F.expr(
                "sum(sales_total) FILTER (WHERE window_name = 'r30_current') AS current"
            ),
            F.expr(
                "sum(sales_total) FILTER (WHERE window_name = 'r30_prior') AS prior"
            ),
        )
    )
    grid = reportable_locations(tables).withColumn(
        "as_of", F.explode(calendar.day_array())
    )
    filled_totals = grid.join(totals, ["as_of", "franchisee_id"], "left").select(
        "franchisee_id",
        money("current").alias("current_total"),
        money("prior").alias("prior_total"),
        F.sum("prior").over(Window.partitionBy("as_of")).alias("network_prior"),
    )
    current = to_cents("current_total")
    prior = to_cents("prior_total")
    return (
        filled_totals.withColumn("change_pct", change_pct(current, prior))
        .withColumns(
            {
                "direction": change_direction("change_pct"),
                "strength": change_strength("change_pct"),
                "network_points": percent(current - prior, to_cents("network_prior")),
            }
        )
        .drop("network_prior")
    )


def sales_by_location_code(spark: SparkSession, source: Source) -> DataFrame:
    """Return quarterly sales per location code, with each code's share of the quarter's total."""
    tables = Tables.of(spark, source)
    per_location = (
        build_sales_facts(tables)
        .groupBy("franchisee_id", F.expr("trunc(day, 'quarter') AS quarter_start"))
        .agg(*sum_columns("jobs", "sales_total"))
    )
    per_code = (
        per_location.join(location_codes(tables), "franchisee_id")
        .groupBy("code", "quarter_start")
        .agg(F.expr("count(*) AS locations"), *sum_columns("jobs", "sales_total"))
    )
    quarter_total = F.sum("sales_total").over(Window.partitionBy("quarter_start"))
    return per_code.withColumns(
        {
            "sales_total": money("sales_total"),
            "share_pct": percent(to_cents("sales_total"), to_cents(quarter_total)),
        }
    )


def sales_anchor_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each location's monthly sales by first deposit date and by sold date."""
    unpivoted_sales = build_sales_facts(Tables.of(spark, source)).selectExpr(
        "franchisee_id",
        "sales_total",
        "stack(2, day, true, sold_day, false) AS (dated, by_deposit)",
    )
    return (
        unpivoted_sales.filter("dated IS NOT NULL")
        .groupBy("franchisee_id", trunc_to_month("dated").alias("month_start"))
        .agg(
            F.expr("count_if(by_deposit) AS deposit_jobs"),
            F.expr("sum(if(by_deposit, sales_total, 0)) AS deposit_total"),
            F.expr("count_if(NOT by_deposit) AS sold_jobs"),
            F.expr("sum(if(by_deposit, 0, sales_total)) AS sold_total"),
        )
        .selectExpr("*", f"CAST(deposit_total - sold_total AS {MONEY}) AS difference")
    )


def payment_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly payment totals per location, plus the amount excluded by `include_flag`.

    Payments are pre-aggregated by job and month before the join to jobs. This limits skew from
    jobs with many instalments and avoids a distinct count of paying jobs.
    """
    tables = Tables.of(spark, source)
    per_job = (
        tables["customer_payment"]
        .filter("active = 'y' AND date_added IS NOT NULL")
        .groupBy("job_id", trunc_to_month("date_added").alias("month_start"))
        .agg(
            F.expr("count_if(include_flag = 'y') AS included"),
            F.expr("sum(if(include_flag = 'y', amount, 0)) AS included_amount"),
            F.expr("sum(if(include_flag = 'y', 0, amount)) AS excluded_amount"),
        )
    )
    return (
        per_job.join(
            filter_to_reportable_locations(get_active_jobs(tables), tables), "job_id"
        )
        .groupBy("franchisee_id", "month_start")
        .agg(
            F.expr("sum(included) AS payments"),
            F.expr("count_if(included > 0) AS paying_jobs"),
            money(F.sum("included_amount")).alias("included_total"),
            money(F.sum("excluded_amount")).alias("excluded_total"),
        )
    )
