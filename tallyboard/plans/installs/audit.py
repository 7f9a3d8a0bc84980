"""Data quality and reconciliation reports for the lead-time export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.dates import trunc_to_month
from tallyboard.functions.numbers import sum_columns
from tallyboard.operators.joins import join_dimension
from tallyboard.plans.installs.lead_time import (
    SKIPPED_COUNT_COLUMNS,
    TEN_WEEKS_IN_DAYS,
    parse_lead_time_feed,
)
from tallyboard.plans.standard import get_deposit_dates
from tallyboard.sources.tables import Source, Tables


def lead_time_row_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, usable and skipped rows (by reason) per install month, which is null if undated."""
    return (
        parse_lead_time_feed(Tables.of(spark, source))
        .withColumnRenamed("installs", "usable_rows")
        .groupBy(trunc_to_month("day").alias("month_start"))
        .agg(
            F.expr("count(*) AS total_rows"),
            *sum_columns(*SKIPPED_COUNT_COLUMNS, "usable_rows"),
        )
    )


def lead_time_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return usable export rows that conflict with payments, with the first mismatch as `finding`."""
    tables = Tables.of(spark, source)
    reported = parse_lead_time_feed(tables).dropna(subset=["job_id", "day", "days"])
    deposits = get_deposit_dates(tables).withColumnRenamed("day", "deposit_date")
    return (
        join_dimension(reported, deposits, "job_id", "left")
        .withColumn("derived_days", F.datediff("day", "deposit_date"))
        .selectExpr(
            "job_id",
            "day AS install_date",
            "deposit_date",
            "days AS reported_days",
            "derived_days",
            f"""CASE WHEN deposit_date IS NULL THEN 'no_deposit'
                WHEN derived_days < 0 THEN 'install_first'
                WHEN derived_days <> days THEN 'days_differ'
                WHEN (derived_days < {TEN_WEEKS_IN_DAYS}) <> (flagged_installs = 1) THEN 'flag_differs'
                END AS finding""",
        )
        .filter("finding IS NOT NULL")
    )
