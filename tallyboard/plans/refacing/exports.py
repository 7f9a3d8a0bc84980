"""Process the CSV exports of refacing sales, each of which ends in a TOTAL trailer row."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions import evaluate_once
from tallyboard.functions.dates import parse_iso_date
from tallyboard.functions.numbers import (
    HALF_A_CENT,
    parse_formatted_number,
    parse_identifier,
    or_zero,
    parse_plain_number,
    truncate_to_long,
)
from tallyboard.functions.text import matches_pattern, is_blank, or_empty
from tallyboard.operators.windows import (
    R7_CURRENT,
    R7_PRIOR,
    YTD,
    Calendar,
    sum_by_window,
)
from tallyboard.plans.scopes import NETWORK, Scope
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.tables import Source, Tables

# The `job_id` value that identifies an export's trailer row.
TRAILER_MARKER = "TOTAL"

REFACING_MEASURES = ("refacing_revenue", "refacing_jobs")


def _is_trailer() -> Column:
    return matches_pattern(or_empty("job_id"), f"(?i){TRAILER_MARKER}")


def get_refacing_sales(tables: Tables, period: Period) -> DataFrame:
    """Return `job_id`, `day` and `REFACING_MEASURES` for sales with a valid date in the period.

    Each non-trailer row counts as one job. Revenue that isn't a plain number is excluded from sums.
    """
    return (
        tables["refacing_feed"]
        # ISO dates sort lexicographically, so filter on the raw string for predicate pushdown.
        .filter(
            f"sold_at >= '{period.start}' AND sold_at < '{period.end + timedelta(1)}'"
        )
        .filter(~_is_trailer())
        .select(
            parse_identifier("job_id").alias("job_id"),
            evaluate_once(parse_iso_date(F.expr("left(sold_at, 10)"))).alias("day"),
            parse_plain_number("revenue").alias("refacing_revenue"),
            F.expr("1L AS refacing_jobs"),
        )
        .filter("day IS NOT NULL")
    )


def refacing_by_window(
    tables: Tables, calendar: Calendar, scope: Scope = NETWORK
) -> DataFrame:
    """Sum `REFACING_MEASURES` for the rolling week, the prior week and the period to date."""
    spans = (R7_CURRENT, R7_PRIOR, YTD)
    sales = get_refacing_sales(tables, calendar.reach(spans))
    scoped = scope.assign_by_job(sales, tables, ["day"], REFACING_MEASURES)
    return sum_by_window(scoped, calendar, spans, REFACING_MEASURES, scope.keys)


def refacing_summary(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Summarize rolling-week, prior-week and period-to-date revenue and jobs from landed CSV."""
    tables = Tables.of(spark, source).landed("refacing_feed")
    totals = refacing_by_window(tables, Calendar.on(as_of))
    return totals.select("window_name", "refacing_revenue", "refacing_jobs")


def refacing_trailer_check(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each export against its trailer total: 'match', 'mismatch' or 'no_trailer'."""
    amounts = Tables.of(spark, source)["refacing_feed"].select(
        "export_id",
        _is_trailer().alias("trailer"),
        or_zero(parse_formatted_number("revenue")).alias("amount"),
    )
    totals = amounts.groupBy("export_id").agg(
        F.expr("count_if(NOT trailer) AS detail_rows"),
        F.expr("count_if(trailer) AS trailer_rows"),
        F.expr("sum(if(trailer, 0, amount)) AS detail_total"),
        F.expr("sum(if(trailer, amount, NULL)) AS trailer_total"),
    )
    return totals.selectExpr(
        "*",
        f"""CASE WHEN trailer_rows = 0 THEN 'no_trailer'
            WHEN abs(detail_total - trailer_total) < {HALF_A_CENT} THEN 'match'
            ELSE 'mismatch' END AS verdict""",
    )


def formatted_amount_cleaning(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each revenue value strictly and leniently, to show what strict parsing drops."""
    feed = Tables.of(spark, source)["refacing_feed"]
    parsed = feed.withColumns(
        {
            "blank": is_blank("revenue"),
            "strict": parse_plain_number("revenue"),
            "lenient": parse_formatted_number("revenue"),
        }
    )
    return parsed.withColumn(
        "whole_amount", truncate_to_long(or_zero("lenient"))
    ).selectExpr(
        "export_id",
        "job_id",
        "revenue",
        "coalesce(strict, 0) AS strict_amount",
        "coalesce(lenient, 0) AS clean_amount",
        "whole_amount",
        """CASE WHEN blank THEN 'blank' WHEN strict IS NOT NULL THEN 'plain'
            WHEN lenient IS NOT NULL THEN 'formatted' ELSE 'unreadable' END AS outcome""",
    )
