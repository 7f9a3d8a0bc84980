"""Streaming jobs for carrier invoices."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.numbers import finite_or_zero, sum_columns
from tallyboard.operators.merging import add_to_totals, append_new_rows
from tallyboard.operators.reuse import cached
from tallyboard.operators.windows import R14_CURRENT
from tallyboard.plans.shipping.kpis import ANCHOR_SEARCH
from tallyboard.plans.shipping.lines import cost_per_lb, get_shipped_lines, pallet_pct
from tallyboard.plans.standard import get_job_locations, prune_jobs_to_batch
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.tables import Source
from tallyboard.streaming.runner import StreamSource, StreamJob

_DAILY_MEASURES = ("shipments", "pallets", "total_cost", "total_weight")


def stream_invoice_dedup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrivals: StreamSource = StreamSource(),
) -> DataFrame:
    """Deduplicate invoice lines into `invoice_lines` and return totals per billing cycle.

    Duplicates can arrive arbitrarily late, so lines are checked against the target table, pruned
    to the invoice date partitions in the batch. This avoids a second copy in the state store.
    """
    job = StreamJob(spark, source, output, arrivals)
    lines_table = job.table("invoice_lines", SCHEMAS["shipment"], "invoice_date")
    shipments_df = job.stream("shipment")
    job.run(
        job.sink(
            "lines",
            shipments_df,
            lambda df, _: append_new_rows(lines_table, df),
            "append",
        )
    )
    return (
        lines_table.read()
        .groupBy("invoice_date")
        .agg(
            F.expr("count(DISTINCT invoice_no) AS invoices"),
            F.expr("count(*) AS shipments"),
            F.sum(finite_or_zero("total")).alias("total_cost"),
            F.sum(finite_or_zero("weight")).alias("total_weight"),
        )
        .select("*", cost_per_lb())
    )


def stream_anchored_shipping(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrivals: StreamSource = StreamSource(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Maintain each location's shipping KPIs for the two weeks ending on its latest ship date.

    State is one row per location and day that could still fall within a window, so old lines need
    no reprocessing when the anchor date advances or the job resumes with a later `as_of`.
    """
    job = StreamJob(spark, source, output, arrivals)
    daily_table = job.table(
        "daily_shipping",
        """franchisee_id BIGINT, day DATE, shipments BIGINT, pallets BIGINT, total_cost DOUBLE,
        total_weight DOUBLE""",
    )
    kpi_table = job.table(
        "anchored_shipping",
        """franchisee_id BIGINT, anchor_date DATE, shipments BIGINT, cost_per_lb DOUBLE,
        pallet_pct DOUBLE""",
    )
    ingest_period = Period(
        as_of + timedelta(ANCHOR_SEARCH.first + R14_CURRENT.first), date.max
    )

    def refresh_kpis() -> None:
        kpi_table.overwrite(_compute_anchored_kpis(daily_table.read(), as_of))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy("job_id", "day").agg(*sum_columns(*_DAILY_MEASURES))
        ) as job_totals_df:
            locations_df = get_job_locations(
                prune_jobs_to_batch(job_totals_df, job.tables)
            ).dropna()
            enriched_df = job_totals_df.join(locations_df, "job_id")
            add_to_totals(
                daily_table,
                enriched_df,
                ["franchisee_id", "day"],
                "shipments",
                batch_id,
            )
        refresh_kpis()

    if daily_table.exists():
        refresh_kpis()
    shipments_df = get_shipped_lines(job.streaming("shipment"), ingest_period).drop(
        "other_surcharges"
    )
    job.run(job.sink("anchored_shipping", shipments_df, write_batch, "append"))
    return kpi_table.read()


def _compute_anchored_kpis(daily_df: DataFrame, as_of: date) -> DataFrame:
    return (
        daily_df.filter(F.col("day") <= as_of)
        .selectExpr("*", "max(day) OVER (PARTITION BY franchisee_id) AS anchor_date")
        .filter(F.col("anchor_date") >= as_of + timedelta(ANCHOR_SEARCH.first))
        .filter(f"datediff(day, anchor_date) >= {R14_CURRENT.first}")
        .groupBy("franchisee_id", "anchor_date")
        .agg(*sum_columns(*_DAILY_MEASURES))
        .select("*", cost_per_lb(), pallet_pct())
    )
