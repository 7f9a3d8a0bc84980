"""Install backlog and job milestones from deposit to install."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.dates import parse_iso_date
from tallyboard.functions.numbers import finite_or_null, money, sum_columns
from tallyboard.functions.text import strip
from tallyboard.operators.medians import histogram_median
from tallyboard.plans.installs.lead_time import TEN_WEEKS_IN_DAYS
from tallyboard.plans.standard import build_sales_facts
from tallyboard.reporting import AS_OF
from tallyboard.sources.tables import Source, Tables


def get_first_install_dates(tables: Tables) -> DataFrame:
    """Return the `first_install` date per `job_id`, or null if the job has no install date."""
    by_job = tables["lead_time_feed"].groupBy("job_id")
    return by_job.agg(F.expr("min(install_date) AS first_install"))


def open_install_backlog(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Summarize sales awaiting install per location. The lead-time KPI excludes these sales."""
    tables = Tables.of(spark, source)
    as_of_sql = f"DATE '{as_of}'"
    by_age = (
        build_sales_facts(tables)
        .join(get_first_install_dates(tables), "job_id", "left")
        .filter(
            f"day <= {as_of_sql} AND (first_install IS NULL OR first_install > {as_of_sql})"
        )
        .groupBy("franchisee_id", F.expr(f"datediff({as_of_sql}, day) AS age"))
        .agg(*sum_columns("jobs", "sales_total"))
    )
    return by_age.groupBy("franchisee_id").agg(
        F.expr("sum(jobs) AS open_jobs"),
        money(F.sum("sales_total")).alias("open_value"),
        histogram_median("age", "jobs").alias("median_age"),
        F.expr(f"sum(if(age >= {TEN_WEEKS_IN_DAYS}, jobs, 0)) AS overdue_jobs"),
    )


def job_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per sale with its factory orders, shipping and install, for KPI drill-down.

    Each feed is pre-aggregated to one row per job to avoid join fan-out, and all joins share the
    same partitioning.
    """
    tables = Tables.of(spark, source)
    orders_by_job = tables["mfg_sheet"].groupBy("job_id")
    orders_by_job = orders_by_job.agg(
        F.expr("count(*) AS factory_orders"),
        F.count_if(strip("order_type") == "Claim").alias("claims"),
    )
    shipments_by_job = tables["shipment"].groupBy("job_id")
    shipments_by_job = shipments_by_job.agg(
        F.expr("count(*) AS shipments"),
        F.sum(finite_or_null("total")).alias("freight_cost"),
        F.min(parse_iso_date("ship_date")).alias("first_ship"),
    )
    return (
        build_sales_facts(tables)
        .selectExpr("job_id", "franchisee_id", "day AS sale_date")
        .join(orders_by_job, "job_id", "left")
        .join(shipments_by_job, "job_id", "left")
        .join(get_first_install_dates(tables), "job_id", "left")
        .fillna(0, ["factory_orders", "claims", "shipments", "freight_cost"])
    )
