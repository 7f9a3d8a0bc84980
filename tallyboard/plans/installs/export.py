"""Derive the lead-time export from payments instead of relying on upstream values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.reuse import stage_to_parquet
from tallyboard.plans.installs.backlog import get_first_install_dates
from tallyboard.plans.installs.lead_time import TEN_WEEKS_IN_DAYS
from tallyboard.plans.standard import build_sales_facts
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable


def lead_time_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return days from deposit to first install per installed sale, and export them as CSV.

    Each run overwrites the `lead_time_feed` table in `output`, which the lead-time jobs can read.
    An install dated before its deposit is exported with negative days, which those jobs skip.
    """
    tables = Tables.of(spark, source)
    installs = stage_to_parquet(
        build_sales_facts(tables)
        .join(get_first_install_dates(tables).dropna(), "job_id")
        .withColumn("days", F.datediff("first_install", "day"))
        .selectExpr(
            "job_id",
            "franchisee_id",
            "day AS deposit_date",
            "first_install AS install_date",
            "days AS days_deposit_to_install",
            f"if(days < {TEN_WEEKS_IN_DAYS}, 'Y', 'N') AS under_10_weeks",
        )
    )
    path = f"{output or create_temp_folder(spark, 'installs')}/lead_time_feed"
    VersionedTable(spark, path, installs.schema.toDDL(), file_format="csv").overwrite(
        installs
    )
    return installs
