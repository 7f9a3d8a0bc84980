"""Incrementally update the first-deposit and daily sales tables from new payments.

Payments arrive late and out of order, so a new one may replace a job's deposit and move its sale
to an earlier date. Both tables are partitioned by month, and only changed partitions are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.numbers import MONEY, sum_columns
from tallyboard.operators.joins import prefilter_by_batch_keys
from tallyboard.operators.merging import (
    repartition_for_write,
    collect_partition_dates,
    upsert,
)
from tallyboard.operators.reuse import cached
from tallyboard.plans.standard import get_eligible_payments, build_sales_facts
from tallyboard.sources.ledger import newly_arrived
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable

_DEPOSIT_EXPRS = (
    "job_id",
    "new.id AS payment_id",
    "new.paid_at AS first_payment",
    "new.amount",
    "trunc(date(new.paid_at), 'month') AS month_start",
)


def deposit_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of each job's earliest eligible payment, with ties broken by lowest id.

    `first_built` is the job's payment id from the table's initial load, if any.
    """
    schema = """job_id BIGINT, payment_id BIGINT, first_payment TIMESTAMP_NTZ,
        amount DECIMAL(18,2), first_built BIGINT, month_start DATE"""
    return VersionedTable(spark, f"{folder}/first_deposit", schema, "month_start")


def daily_sales_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the daily sales table: one row per location and date with sales."""
    schema = f"""franchisee_id BIGINT, sale_date DATE, jobs BIGINT, sales_total {MONEY},
        month_start DATE"""
    return VersionedTable(spark, f"{folder}/daily_sales", schema, "month_start")


def merge_payments(deposits: VersionedTable, batch: Tables) -> None:
    """Upsert a batch of payments into the deposits table. Reprocessing a batch writes nothing."""
    earliest_payments = (
        get_eligible_payments(batch)
        .groupBy("job_id")
        .agg(F.expr("min(struct(date_added AS paid_at, id, amount)) AS new"))
    )
    if not deposits.exists():
        upsert(
            deposits,
            earliest_payments.selectExpr(*_DEPOSIT_EXPRS, "new.id AS first_built"),
            "job_id",
        )
        return
    with cached(earliest_payments):
        existing_deposits = prefilter_by_batch_keys(
            deposits.read(), earliest_payments, "job_id"
        )
        changes = earliest_payments.join(existing_deposits, "job_id", "left").filter(
            "first_payment IS NULL OR new.paid_at < first_payment"
            " OR (new.paid_at = first_payment AND new.id < payment_id)"
        )
        changes = changes.selectExpr(
            *_DEPOSIT_EXPRS, "first_built", "month_start AS stored_in"
        )
        upsert(deposits, changes, "job_id")


def update_daily_sales(
    daily_sales: VersionedTable, deposits: VersionedTable, batch: Tables
) -> None:
    """Merge a batch of payments, then rebuild the affected monthly partitions of daily sales.

    The daily sales table records the last deposits version it processed. If a run fails between
    the two writes, the next run catches up regardless of which payments it receives.
    """
    merge_payments(deposits, batch)
    processed_version = max(daily_sales.commit().progress, 0)
    latest_version = deposits.commit().version
    if processed_version == 0:
        daily_sales.overwrite(
            repartition_for_write(
                _aggregate_daily_sales(batch, deposits.read()), daily_sales
            ),
            latest_version,
        )
    elif months := deposits.partitions_changed(processed_version, latest_version):
        with cached(_aggregate_daily_sales(batch, deposits.read(months))) as recomputed:
            combined = recomputed.unionByName(daily_sales.read(months))
            diff = combined.groupBy(*combined.columns).count().filter("count = 1")
            changed_months = collect_partition_dates(diff, "month_start")
            updates = recomputed.filter(F.col("month_start").isin(changed_months))
            daily_sales.replace_partitions(
                repartition_for_write(updates, daily_sales),
                changed_months,
                latest_version,
            )


def _aggregate_daily_sales(tables: Tables, deposits: DataFrame) -> DataFrame:
    sale_dates = deposits.selectExpr(
        "job_id", "date(first_payment) AS sale_date", "month_start"
    )
    by_day = build_sales_facts(tables, sale_dates).groupBy(
        "franchisee_id", "sale_date", "month_start"
    )
    return by_day.agg(*sum_columns("jobs", "sales_total"))


def first_deposit_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge unprocessed payment files into the first-deposit table.

    The result matches a full rebuild from all ingested payments. `merge_action` gives each job's
    status relative to the initial load: 'inserted', 'updated' or 'kept'.
    """
    folder = output or create_temp_folder(spark, "deposits")
    deposits = deposit_table(spark, folder)
    with newly_arrived(Tables.of(spark, source), "customer_payment", folder) as batch:
        merge_payments(deposits, batch)
    return deposits.read().selectExpr(
        "job_id",
        "payment_id",
        "first_payment",
        "amount",
        """CASE WHEN first_built IS NULL THEN 'inserted'
            WHEN first_built <> payment_id THEN 'updated' ELSE 'kept' END AS merge_action""",
    )


def daily_sales_incremental(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update the daily sales table from unprocessed payment files.

    The result matches a full rebuild from all ingested payments.
    """
    folder = output or create_temp_folder(spark, "daily-sales")
    daily_sales = daily_sales_table(spark, folder)
    with newly_arrived(Tables.of(spark, source), "customer_payment", folder) as batch:
        update_daily_sales(daily_sales, deposit_table(spark, folder), batch)
    return daily_sales.read().drop("month_start")
