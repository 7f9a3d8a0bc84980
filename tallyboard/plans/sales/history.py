"""Daily and weekly sales history.

Window functions here run over daily or weekly rollups rather than individual sales, so large
locations do not cause data skew.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.numbers import MONEY, to_cents, money
from tallyboard.functions.scoring import change_pct
from tallyboard.operators.windows import (
    R30_CURRENT,
    R30_PRIOR,
    Calendar,
    explode_by_window,
    within,
    sum_over_grid,
)
from tallyboard.plans.standard import (
    get_eligible_payments,
    design_appointments,
    reportable_locations,
    build_sales_facts,
)
from tallyboard.reporting import AS_OF, HISTORY_START, Period
from tallyboard.sources.tables import Source, Tables


def build_daily_sales_grid(tables: Tables, period: Period) -> DataFrame:
    """Return `sales_total` for every reportable location and date (`as_of`) in the period."""
    days = Calendar.every(period.start, period.end).day_array()
    grid = reportable_locations(tables).select(
        "franchisee_id", F.explode(days).alias("as_of")
    )
    sales = (
        build_sales_facts(tables)
        .filter(within(period))
        .withColumnRenamed("day", "as_of")
    )
    return sum_over_grid(grid, sales, ["sales_total"])


def rolling_sales_by_location(
    spark: SparkSession,
    source: Source,
    first: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return current and prior rolling sales, with percentage change, per location and date."""
    spans = (R30_CURRENT, R30_PRIOR)
    daily_sales = build_daily_sales_grid(
        Tables.of(spark, source), Calendar.every(first, as_of).reach(spans)
    )
    window_spec = Window.partitionBy("franchisee_id").orderBy("as_of")
    running_totals = daily_sales.withColumn(
        "running", money(F.sum("sales_total").over(window_spec))
    )
    current, prior = (
        money(
            F.lag("running", -span.last, 0).over(window_spec)
            - F.lag("running", 1 - span.first, 0).over(window_spec)
        )
        for span in spans
    )
    return (
        running_totals.select("franchisee_id", "as_of", current, prior)
        .toDF("franchisee_id", "as_of", "current_total", "prior_total")
        .filter(F.col("as_of") >= first)
        .withColumn(
            "change_pct", change_pct(to_cents("current_total"), to_cents("prior_total"))
        )
    )


def sales_restatements(
    spark: SparkSession,
    source: Source,
    first: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare daily point-in-time rolling sales with totals restated for late-arriving payments."""
    tables = Tables.of(spark, source)
    calendar = Calendar.every(first, as_of)
    sales_deltas = (
        build_sales_facts(tables, _build_deposit_changelog(tables))
        .filter(within(calendar.reach([R30_CURRENT])))
        .groupBy("day", "entered_on")
        .agg(F.expr("sum(sign) AS jobs"), F.expr("sum(sign * sales_total) AS amount"))
    )
    as_of_filter = "FILTER (WHERE entered_on <= as_of)"
    return (
        explode_by_window(sales_deltas, calendar, [R30_CURRENT])
        .groupBy("as_of")
        .agg(
            F.expr(f"coalesce(sum(jobs) {as_of_filter}, 0) AS known_jobs"),
            money(F.expr(f"sum(amount) {as_of_filter}")).alias("known_total"),
            F.expr("coalesce(sum(jobs), 0) AS final_jobs"),
            money(F.sum("amount")).alias("final_total"),
        )
        .selectExpr("*", f"CAST(final_total - known_total AS {MONEY}) AS restated")
    )


def _build_deposit_changelog(tables: Tables) -> DataFrame:
    """Build a signed changelog of each job's deposit date, based on payment arrival order.

    A payment dated before all previously entered ones adds the job to the payment's `day`
    (`sign` 1) and retracts it from its previous date (`sign` -1). Summing the entries up to any
    date gives the point-in-time state, so history is replayed in one pass instead of once per day.
    """
    arrivals = (
        get_eligible_payments(tables)
        .groupBy("job_id", F.expr("date(entered_at) AS entered_on"))
        .agg(F.expr("date(min(date_added)) AS paid_on"))
    )
    window_spec = Window.partitionBy("job_id").orderBy("entered_on")
    previous_deposit_date = F.min("paid_on").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        arrivals.withColumn("known", previous_deposit_date)
        .filter("known IS NULL OR paid_on < known")
        .selectExpr(
            "job_id", "entered_on", "stack(2, paid_on, 1, known, -1) AS (day, sign)"
        )
    )


def weekly_trend_report(
    spark: SparkSession,
    source: Source,
    first: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return weekly sales and design appointments per location.

    Includes week-over-week changes and a four-week moving average of sales. Weeks start on the
    weekday of `first`, and only those that ended before `as_of` are reported.
    """
    tables = Tables.of(spark, source)
    weeks = Calendar.every(first, as_of - timedelta(7), step=7).day_array()
    locations = reportable_locations(tables)
    grid = locations.select("franchisee_id", F.explode(weeks).alias("week_start"))
    activity = (
        build_sales_facts(tables)
        .unionByName(design_appointments(tables), allowMissingColumns=True)
        .filter(within(Period(first, as_of)))
        .selectExpr(
            "*", f"date_sub(day, datediff(day, DATE '{first}') % 7) AS week_start"
        )
    )
    window_spec = Window.partitionBy("franchisee_id").orderBy("week_start")
    four_week_total = (
        F.sum("sales_total").over(window_spec.rowsBetween(-3, 0)).cast("double")
    )
    return sum_over_grid(grid, activity, ["sales_total", "appointments"]).withColumns(
        {
            "sales_change_pct": change_pct(
                to_cents("sales_total"),
                to_cents(F.lag("sales_total").over(window_spec)),
            ),
            "appointments_change_pct": change_pct(
                "appointments", F.lag("appointments").over(window_spec)
            ),
            "sales_mean_4w": F.when(
                F.row_number().over(window_spec) >= 4, four_week_total / 4
            ),
        }
    )
