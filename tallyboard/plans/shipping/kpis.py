"""Shipping KPIs.

Invoices arrive weeks after shipping, so a window ending today would be nearly empty. Windows end
on the latest ship date instead, called the anchor date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.numbers import sum_columns
from tallyboard.operators.windows import (
    NEXT7,
    PREV7,
    R7_CURRENT,
    R7_PRIOR,
    R14_CURRENT,
    R14_PRIOR,
    R30_CURRENT,
    R30_PRIOR,
    WINDOW_KEYS,
    YTD,
    Calendar,
    DateWindow,
    explode_by_window,
    explode_window_bounds,
)
from tallyboard.plans.scopes import NETWORK, Scope
from tallyboard.plans.shipping.lines import (
    LINE_MEASURES,
    cost_per_lb,
    get_shipped_lines,
    pallet_pct,
    surcharge_pct,
)
from tallyboard.reporting import AS_OF, HISTORY_START, Period
from tallyboard.sources.tables import Source, Tables

# Lookback window for the anchor date. If it has no shipments, the anchor is the as-of date.
ANCHOR_SEARCH = DateWindow("anchor_search", -90, 0)

_LOOKBACK_SPAN = DateWindow("reach", ANCHOR_SEARCH.first + R14_PRIOR.first, 0)


def _compute_anchored_daily_sums(
    tables: Tables, calendar: Calendar, scope: Scope, as_invoiced: bool
) -> DataFrame:
    """Return the daily sums in each as-of date's lookback span, along with its `anchor` date.

    The anchor is derived from the same aggregation as the sums, so shipments are scanned once.
    """
    date_columns = ["day", "invoice_date"] if as_invoiced else ["day"]
    lines = get_shipped_lines(tables, calendar.reach([_LOOKBACK_SPAN]))
    scoped_lines = scope.assign_by_job(lines, tables, date_columns, LINE_MEASURES)
    daily_sums = scoped_lines.groupBy(*scope.keys, *date_columns).agg(
        *sum_columns(*LINE_MEASURES)
    )
    shipped_condition = "invoice_date <= as_of" if as_invoiced else "shipments > 0"
    anchor_candidate = (
        f"if(shipped AND datediff(day, as_of) >= {ANCHOR_SEARCH.first}, day, NULL)"
    )
    return (
        explode_by_window(daily_sums, calendar, [_LOOKBACK_SPAN])
        .selectExpr(
            "as_of",
            *scope.keys,
            "day",
            *LINE_MEASURES,
            f"{shipped_condition} AS shipped",
        )
        .selectExpr(
            "*",
            f"coalesce(max({anchor_candidate}) OVER (PARTITION BY as_of), as_of) AS anchor",
        )
    )


def shipping_by_window(
    tables: Tables,
    calendar: Calendar,
    scope: Scope = NETWORK,
    as_invoiced: bool = False,
) -> DataFrame:
    """Compute `LINE_MEASURES`, the three ratios and the ship date range for both anchored windows.

    All groups share the network's anchor date. With `as_invoiced`, each as-of date includes only
    the lines invoiced on or before it.
    """
    agg_exprs = [f"sum(if(shipped, {name}, 0)) AS {name}" for name in LINE_MEASURES] + [
        "min(if(shipped, day, NULL)) AS first_ship",
        "max(if(shipped, day, NULL)) AS last_ship",
    ]
    return (
        _compute_anchored_daily_sums(tables, calendar, scope, as_invoiced)
        .select("*", explode_window_bounds([R14_CURRENT, R14_PRIOR], "anchor"))
        .filter("day IS NULL OR day BETWEEN start_date AND end_date")
        .groupBy(*WINDOW_KEYS, *scope.keys)
        .agg(*map(F.expr, agg_exprs))
        .select("*", cost_per_lb(), pallet_pct(), surcharge_pct())
    )


def shipping_summary(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return cost per pound, pallet share and non-fuel surcharge share for the last two invoice cycles.

    Windows with no shipments are omitted.
    """
    window_metrics = shipping_by_window(Tables.of(spark, source), Calendar.on(as_of))
    return window_metrics.filter("shipments > 0").select(
        "window_name",
        "start_date",
        "end_date",
        "shipments",
        "total_cost",
        "total_weight",
        "cost_per_lb",
        "pallet_pct",
        "surcharge_pct",
        "first_ship",
        "last_ship",
    )


def shipping_history_as_invoiced(
    spark: SparkSession,
    source: Source,
    first: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute point-in-time shipping KPIs for each working day from the lines invoiced by then."""
    calendar = Calendar.working_days(first, as_of)
    window_metrics = shipping_by_window(
        Tables.of(spark, source), calendar, as_invoiced=True
    )
    return (
        window_metrics.filter(f"window_name = '{R14_CURRENT.name}'")
        .withColumnRenamed("end_date", "anchor_date")
        .select(
            "as_of",
            "anchor_date",
            "shipments",
            "cost_per_lb",
            "pallet_pct",
            "surcharge_pct",
        )
    )


def kpi_window_calendar(
    spark: SparkSession,
    source: Source,
    first: date = date(2026, 1, 1),
    last: date = date(2026, 9, 30),
) -> DataFrame:
    """Return all nine reporting windows per working day, for tools that query the facts directly.

    The period-to-date window always starts at the beginning of the half-year containing `first`.
    """
    calendar = Calendar.working_days(first, last, Period.half_year(first))
    daily_sums = _compute_anchored_daily_sums(
        Tables.of(spark, source), calendar, NETWORK, as_invoiced=False
    )
    anchors = daily_sums.select("as_of", "anchor").distinct()
    fixed_windows = (R30_CURRENT, R30_PRIOR, R7_CURRENT, R7_PRIOR, NEXT7, PREV7, YTD)
    return calendar.windows(spark, fixed_windows).unionByName(
        anchors.select(
            "as_of", explode_window_bounds([R14_CURRENT, R14_PRIOR], "anchor")
        )
    )
