"""Refacing jobs derived from order lines: jobs with at least five doors and drawers combined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions import evaluate_once
from tallyboard.functions.numbers import MONEY, parse_identifier
from tallyboard.functions.text import label
from tallyboard.operators.reuse import stage_to_parquet
from tallyboard.plans.refacing.exports import TRAILER_MARKER
from tallyboard.plans.standard import filter_to_reportable_locations, get_active_jobs
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable

MIN_FRONTS = 5


def count_fronts_per_job(tables: Tables) -> DataFrame:
    """Sum the `doors` and `drawers` ordered per `job_id`. Negative quantities reduce the totals."""
    return (
        tables["job_line"]
        .filter("job_id IS NOT NULL")
        .withColumn("kind", label("product_kind"))
        .groupBy("job_id")
        .agg(
            F.expr("coalesce(sum(if(kind = 'door', quantity, 0)), 0) AS doors"),
            F.expr("coalesce(sum(if(kind = 'drawer', quantity, 0)), 0) AS drawers"),
        )
    )


def write_export(jobs: DataFrame, path: str) -> None:
    """Overwrite the CSV export of `job_id` and revenue. The last file ends with the TOTAL row."""
    details = jobs.selectExpr("string(job_id) AS job_id", "order_total AS revenue")
    trailer = jobs.selectExpr(f"'{TRAILER_MARKER}'", "coalesce(sum(order_total), 0)")
    schema = f"job_id STRING, revenue {MONEY}"
    export = VersionedTable(jobs.sparkSession, path, schema, file_format="csv")
    export.overwrite(details.union(trailer))


def refacing_qualifying_jobs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return active refacing jobs at reportable locations.

    Also writes them as CSV to `refacing_export`.
    """
    tables = Tables.of(spark, source)
    qualifying_jobs = count_fronts_per_job(tables).filter(
        f"doors + drawers >= {MIN_FRONTS}"
    )
    jobs = stage_to_parquet(
        filter_to_reportable_locations(get_active_jobs(tables), tables)
        .join(qualifying_jobs, "job_id")
        .selectExpr(
            "job_id",
            "franchisee_id",
            "doors",
            "drawers",
            "coalesce(order_total, 0) AS order_total",
        )
    )
    write_export(
        jobs, f"{output or create_temp_folder(spark, 'refacing')}/refacing_export"
    )
    return jobs


def refacing_feed_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return jobs that are missing from the feed, listed without qualifying, or duplicated."""
    tables = Tables.of(spark, source)
    feed_counts = (
        tables["refacing_feed"]
        .select(evaluate_once(parse_identifier("job_id")).alias("job_id"))
        .dropna()
        .groupBy("job_id")
        .agg(F.expr("count(*) AS listings"))
    )
    return (
        count_fronts_per_job(tables)
        .join(feed_counts, "job_id", "full")
        .selectExpr(
            "job_id",
            "coalesce(doors + drawers, 0) AS fronts",
            "coalesce(listings, 0) AS feed_rows",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN fronts < {MIN_FRONTS} THEN if(feed_rows > 0, 'not_qualifying', NULL)
                WHEN feed_rows = 0 THEN 'not_listed'
                WHEN feed_rows > 1 THEN 'listed_repeatedly' END AS finding""",
        )
        .filter("finding IS NOT NULL")
    )
