"""Streaming jobs for the install export and the manufacturer sheet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyboard.functions.dates import trunc_to_month, trunc_to_week
from tallyboard.functions.numbers import sum_columns
from tallyboard.plans.installs.lead_time import (
    ROW_COUNT_COLUMNS,
    SKIPPED_COUNT_COLUMNS,
    lead_time_aggregates,
    parse_lead_time_feed,
)
from tallyboard.plans.manufacturing.claims import (
    ITEM_COUNT_COLUMNS,
    claim_pct,
    with_item_counts,
)
from tallyboard.plans.manufacturing.sheet import QUARANTINE_SCHEMA, sheet_rows
from tallyboard.reporting import AS_OF
from tallyboard.sources.tables import Source
from tallyboard.streaming.runner import StreamSource, StreamJob


def stream_lead_time_median(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrivals: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain the exact median lead time per month, using a histogram of days as state.

    The `monthly_lead_time` table also counts each month's skipped rows by reason, with undated
    rows grouped under a null month. Only months with valid rows are returned.
    """
    job = StreamJob(spark, source, output, arrivals)
    schema = """month_start DATE, installs BIGINT, median_days DOUBLE, under_10_weeks_pct DOUBLE,
        blank_rows BIGINT, non_integer_rows BIGINT, negative_rows BIGINT"""
    monthly_table = job.table("monthly_lead_time", schema)
    histogram_df = (
        parse_lead_time_feed(job.streaming("lead_time_feed"))
        .groupBy(trunc_to_month("day").alias("month_start"), "days")
        .agg(*sum_columns(*ROW_COUNT_COLUMNS))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        by_month = batch_df.groupBy("month_start")
        monthly_table.overwrite(
            by_month.agg(*lead_time_aggregates(), *sum_columns(*SKIPPED_COUNT_COLUMNS))
        )

    job.run(job.sink("monthly_lead_time", histogram_df, write_batch, "complete"))
    return (
        monthly_table.read()
        .filter("month_start IS NOT NULL AND installs > 0")
        .drop(*SKIPPED_COUNT_COLUMNS)
    )


def stream_claim_rate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrivals: StreamSource = StreamSource(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Keep each week's claim rate current; rows that don't count go to `rejected_sheet_rows`."""
    job = StreamJob(spark, source, output, arrivals)
    schema = "week_start DATE, claim_items BIGINT, total_items BIGINT, claim_pct DOUBLE"
    weekly_table = job.table("weekly_claims", schema)
    quarantine_table = job.table("rejected_sheet_rows", QUARANTINE_SCHEMA)
    sheet_df = sheet_rows(job.streaming("mfg_sheet"), as_of)
    rates_df = (
        with_item_counts(sheet_df.filter("rejected_for IS NULL"))
        .groupBy(trunc_to_week("order_day").alias("week_start"))
        .agg(*sum_columns(*ITEM_COUNT_COLUMNS))
        .withColumn("claim_pct", claim_pct())
    )
    job.run(
        job.sink(
            "weekly_claims",
            rates_df,
            lambda df, _: weekly_table.overwrite(df),
            "complete",
        ),
        job.sink(
            "rejected",
            sheet_df.filter("rejected_for IS NOT NULL"),
            quarantine_table.append,
            "append",
        ),
    )
    return weekly_table.read()
