"""Streaming jobs for appointment bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.dates import trunc_to_week
from tallyboard.functions.numbers import sum_columns
from tallyboard.operators.joins import join_dimension
from tallyboard.operators.ranking import top_with_ties
from tallyboard.operators.windows import NEXT7
from tallyboard.plans.standard import get_active_designers, design_appointments
from tallyboard.sources.tables import Source
from tallyboard.streaming.runner import StreamSource, StreamJob


def stream_appointment_outlook(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrivals: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain design appointment counts per location over sliding seven-day windows.

    State is one count per location and day, which is exploded into its seven windows on write.
    """
    job = StreamJob(spark, source, output, arrivals)
    outlook_table = job.table(
        "outlook", "franchisee_id BIGINT, window_start DATE, appointments BIGINT"
    )
    daily_counts_df = (
        design_appointments(job.streaming("appointment"))
        .filter("day IS NOT NULL")
        .groupBy("franchisee_id", "day")
        .agg(*sum_columns("appointments"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        start_expr = (
            f"explode(sequence(date_sub(day, {NEXT7.last}), day)) AS window_start"
        )
        by_window = batch_df.selectExpr("*", start_expr).groupBy(
            "franchisee_id", "window_start"
        )
        outlook_table.overwrite(by_window.agg(*sum_columns("appointments")))

    job.run(job.sink("outlook", daily_counts_df, write_batch, "complete"))
    return outlook_table.read()


def stream_top_designers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrivals: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain a weekly leaderboard of the top three designers by appointments, including ties.

    Counts only increase, so a designer can enter the leaderboard only by appearing in a batch.
    Each batch therefore ranks just the existing leaders and the updated counts.
    """
    job = StreamJob(spark, source, output, arrivals)
    key_columns = ["week_start", "designer"]
    columns_ddl = "week_start DATE, designer STRING, appointments BIGINT"
    leaderboard_table = job.table("leaderboard", f"{columns_ddl}, standing INT")
    appointments_df = design_appointments(job.streaming("appointment")).filter(
        "day IS NOT NULL"
    )
    weekly_counts_df = (
        join_dimension(appointments_df, get_active_designers(job.tables), "siteuser_id")
        .groupBy(trunc_to_week("day").alias("week_start"), "designer")
        .agg(*sum_columns("appointments"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        candidates_df = (
            batch_df.unionByName(leaderboard_table.read(), allowMissingColumns=True)
            .groupBy(*key_columns)
            .agg(F.expr("max(appointments) AS appointments"))
        )
        leaderboard_table.overwrite(
            top_with_ties(candidates_df, "appointments", ["week_start"])
        )

    job.run(
        job.sink("leaderboard", weekly_counts_df, write_batch, "update"),
        large_state=True,
    )
    return leaderboard_table.read()
