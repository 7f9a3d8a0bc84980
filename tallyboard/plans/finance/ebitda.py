"""EBITDA margin for closed accounting months."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName
from tallyboard.functions.dates import trunc_to_month
from tallyboard.functions.numbers import to_cents, money, percent, positive_or_null
from tallyboard.functions.text import label
from tallyboard.operators.windows import within
from tallyboard.plans.scopes import NETWORK_AND_LOCATIONS
from tallyboard.plans.standard import filter_to_reportable_locations
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.tables import Source, Tables

# Categories excluded from earnings before interest, tax, depreciation and amortization (EBITDA).
EBITDA_EXCLUDED_CATEGORIES = ("interest", "tax", "depreciation", "amortization")


def monthly_ebitda_margin(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute revenue, EBITDA, margin and half-year-to-date margin per location and closed month.

    Network rows have a null `franchisee_id`. Unknown categories count as operating expenses or
    income. The margin is null unless revenue is positive.
    """
    half_year = F.expr("year(month_start) * 2 + int(month(month_start) > 6)")
    ytd_window = Window.partitionBy("franchisee_id", half_year).orderBy("month_start")
    return _aggregate_closed_months(Tables.of(spark, source), as_of).withColumns(
        {
            "margin_pct": _margin_pct("ebitda", "revenue"),
            "ytd_margin_pct": _margin_pct(
                F.sum("ebitda").over(ytd_window), F.sum("revenue").over(ytd_window)
            ),
        }
    )


def compute_half_year_margins(tables: Tables, as_of: date) -> DataFrame:
    """Compute `margin_pct` over the half-year's closed months, per location and for the network."""
    pnl_lines = tables["pnl_line"].filter(within(Period.half_year(as_of), "booked_on"))
    by_location = _aggregate_closed_months(
        tables.replacing(pnl_line=pnl_lines), as_of
    ).groupBy("franchisee_id")
    return by_location.agg(
        _margin_pct(F.sum("ebitda"), F.sum("revenue")).alias("margin_pct")
    )


def _aggregate_closed_months(tables: Tables, as_of: date) -> DataFrame:
    """Sum revenue and EBITDA per closed month, pre-aggregating so only totals are cleaned and joined."""
    keys = ["franchisee_id", "month_start"]
    category = label("category")
    totals = (
        tables["pnl_line"]
        .groupBy(
            "franchisee_id",
            trunc_to_month("booked_on").alias("month_start"),
            "category",
        )
        .agg(F.sum("amount").alias("amount"))
    )
    close_records = filter_to_reportable_locations(tables["pnl_close"], tables)
    closed_months = (
        close_records.filter(F.col("closed_on") <= as_of).select(*keys).distinct()
    )
    return (
        NETWORK_AND_LOCATIONS.assign(totals.join(closed_months, keys))
        .groupBy(*keys)
        .agg(
            money(F.sum(F.when(category == "revenue", F.col("amount")))).alias(
                "revenue"
            ),
            money(
                F.sum(
                    F.when(~category.isin(*EBITDA_EXCLUDED_CATEGORIES), F.col("amount"))
                )
            ).alias("ebitda"),
        )
    )


def _margin_pct(ebitda: ColumnOrName, revenue: ColumnOrName) -> Column:
    return percent(to_cents(ebitda), positive_or_null(to_cents(revenue)))
