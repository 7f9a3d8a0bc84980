"""Claims as a percentage of all manufactured line items."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.dates import (
    parse_month_day,
    parse_date_with_year,
    trunc_to_month,
    typed_date,
)
from tallyboard.functions.numbers import percent, sum_columns
from tallyboard.functions.text import label, strip
from tallyboard.operators.ranking import top_with_ties
from tallyboard.operators.reuse import checkpoint_dataframe
from tallyboard.operators.windows import (
    R30_CURRENT,
    R30_PRIOR,
    YTD,
    Calendar,
    explode_by_window,
    sum_by_window,
    within,
    sum_over_grid,
)
from tallyboard.plans.manufacturing.sheet import (
    ORDER_TYPES,
    classify_orders,
    parse_line_item_count,
)
from tallyboard.plans.scopes import NETWORK, Scope
from tallyboard.reporting import AS_OF, HISTORY_START, Period
from tallyboard.sources.tables import Source, Tables

# Minimum sample size; rates based on fewer line items are too noisy to compare.
MIN_LINE_ITEMS = 10

ITEM_COUNT_COLUMNS = ("claim_items", "total_items")


def with_item_counts(orders: DataFrame) -> DataFrame:
    """Add `ITEM_COUNT_COLUMNS` to sheet orders, weighting each row by its line item count."""
    return orders.selectExpr(
        "*",
        "if(kind = 'Claim', line_items, 0) AS claim_items",
        "line_items AS total_items",
    )


def claim_pct() -> Column:
    """Return the claim rate from summed `ITEM_COUNT_COLUMNS`, or null if there are no items."""
    return percent(*ITEM_COUNT_COLUMNS)


def _candidate_dates(date_col: str, calendar: Calendar, period: Period) -> Column:
    """Return an array of the dates a manually entered date may resolve to across as-of dates.

    A date without a year resolves to its latest occurrence on or before the as-of date. With
    multiple as-of dates, one candidate is generated per year in `period`. Windows end by their
    as-of date and span at most half a year, so each can only contain the correct candidate and a
    single pass covers all as-of dates.
    """
    if len(calendar.days) == 1:
        return F.array(typed_date(date_col, calendar.days[0]))
    years = range(period.start.year, period.end.year + 1)
    return F.array(
        parse_date_with_year(date_col),
        *[parse_month_day(date_col, year) for year in years],
    )


def claims_by_window(
    tables: Tables, calendar: Calendar, scope: Scope = NETWORK
) -> DataFrame:
    """Compute item counts and `claim_pct` for the rolling, prior and period-to-date windows."""
    spans = (R30_CURRENT, R30_PRIOR, YTD)
    period = calendar.reach(spans)
    orders = (
        tables["mfg_sheet"]
        .withColumns({"kind": strip("order_type"), "typed_on": strip("order_date")})
        .withColumn("day", F.explode(_candidate_dates("typed_on", calendar, period)))
        .filter(within(period))
        .filter(f"kind IN {ORDER_TYPES}")
        .withColumn("line_items", parse_line_item_count())
    )
    items = scope.assign_by_job(
        with_item_counts(orders), tables, ["day"], ITEM_COUNT_COLUMNS
    )
    totals = sum_by_window(items, calendar, spans, ITEM_COUNT_COLUMNS, scope.keys)
    return totals.withColumn("claim_pct", claim_pct())


def claim_rate_windows(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute the rolling, prior and period-to-date claim rates from the landed sheet.

    `insufficient` is true when either rolling window has too few items for a comparison.
    """
    tables = Tables.of(spark, source).landed("mfg_sheet")
    below_minimum = f"window_name <> '{YTD.name}' AND total_items < {MIN_LINE_ITEMS}"
    return claims_by_window(tables, Calendar.on(as_of)).selectExpr(
        "window_name",
        *ITEM_COUNT_COLUMNS,
        "claim_pct",
        f"bool_or({below_minimum}) OVER (PARTITION BY as_of) AS insufficient",
    )


def _sum_items_by_manufacturer(tables: Tables, as_of: date) -> DataFrame:
    """Return item counts by `manufacturer` and `day`, summed before the group keys are parsed."""
    grouped = tables["mfg_sheet"].groupBy("manufacturer", "order_type", "order_date")
    orders = classify_orders(
        grouped.agg(F.sum(parse_line_item_count()).alias("line_items")), as_of
    )
    return with_item_counts(orders.filter("rejected_for IS NULL")).withColumns(
        {"manufacturer": label("manufacturer"), "day": F.col("order_day")}
    )


def manufacturer_claim_history(
    spark: SparkSession,
    source: Source,
    first: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each manufacturer's current and prior rolling claim rates, weekly from `first`."""
    calendar = Calendar.every(first, as_of, step=7)
    items = _sum_items_by_manufacturer(Tables.of(spark, source), as_of)
    daily = checkpoint_dataframe(
        items.groupBy("manufacturer", "day").agg(*sum_columns(*ITEM_COUNT_COLUMNS))
    )
    grid = daily.select("manufacturer").distinct()
    grid = grid.withColumn("as_of", F.explode(calendar.day_array()))
    count_exprs = {
        f"{prefix}{column}": F.expr(f"if(window_name = '{span.name}', {column}, 0)")
        for prefix, span in (("", R30_CURRENT), ("prior_", R30_PRIOR))
        for column in ITEM_COUNT_COLUMNS
    }
    windowed = explode_by_window(
        daily, calendar, (R30_CURRENT, R30_PRIOR), keep_empty=False
    )
    return sum_over_grid(
        grid, windowed.withColumns(count_exprs), list(count_exprs)
    ).select(
        "manufacturer",
        "as_of",
        *ITEM_COUNT_COLUMNS,
        claim_pct().alias("claim_pct"),
        percent("prior_claim_items", "prior_total_items").alias("prior_claim_pct"),
        F.expr(
            f"least(total_items, prior_total_items) < {MIN_LINE_ITEMS} AS insufficient"
        ),
    )


def manufacturer_claim_ranking(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each month's top 3 claim rates, with ties, among manufacturers with enough items."""
    rates = (
        _sum_items_by_manufacturer(Tables.of(spark, source), as_of)
        .filter("manufacturer <> ''")
        .groupBy(trunc_to_month("day").alias("month_start"), "manufacturer")
        .agg(*sum_columns(*ITEM_COUNT_COLUMNS))
        .filter(f"total_items >= {MIN_LINE_ITEMS}")
        .withColumn("claim_pct", claim_pct())
    )
    return top_with_ties(rates, "claim_pct", ["month_start"])
