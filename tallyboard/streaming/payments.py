"""Streaming jobs for customer payments."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.dates import trunc_to_month
from tallyboard.functions.numbers import MONEY, money
from tallyboard.operators.concurrency import run_concurrently
from tallyboard.operators.merging import add_to_totals, collect_partition_dates, upsert
from tallyboard.operators.reuse import cached
from tallyboard.operators.windows import R30_CURRENT, R30_PRIOR, YTD, Calendar, within
from tallyboard.plans.standard import (
    get_eligible_payments,
    prune_jobs_to_batch,
    get_new_orders,
    build_sales_facts,
)
from tallyboard.reporting import AS_OF
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable
from tallyboard.streaming.runner import StreamSource, StreamJob

# A new order is overdue if it has no payment on its sale date or within this many days after.
DEPOSIT_DEADLINE_DAYS = 14

_WINDOW_TOTALS = {
    "current_total": R30_CURRENT,
    "prior_total": R30_PRIOR,
    "ytd_total": YTD,
}

# Salt each (job, day) key into this many buckets to mitigate skew.
_NUM_SALT_BUCKETS = 16


def stream_system_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrivals: StreamSource = StreamSource(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Maintain rolling, prior-period and period-to-date sales per location as payments arrive.

    Each batch applies deltas for new or re-dated deposits to the stored daily sales. Window totals
    are computed from the daily table, so the stream can be resumed with a later `as_of`.
    """
    job = StreamJob(spark, source, output, arrivals)
    daily_ddl = f"day DATE, jobs BIGINT, sales_total {MONEY}"
    daily_table = job.table("sales_by_day", f"franchisee_id BIGINT, {daily_ddl}")
    window_ddl = ", ".join(f"{name} {MONEY}" for name in _WINDOW_TOTALS)
    totals_table = job.table("location_sales", f"franchisee_id BIGINT, {window_ddl}")

    def refresh_totals() -> None:
        totals_table.overwrite(_compute_window_totals(daily_table.read(), as_of))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            deltas_df = build_sales_facts(
                prune_jobs_to_batch(batch_df, job.tables), batch_df
            ).selectExpr(
                "franchisee_id",
                "day",
                "sign AS jobs",
                "sign * sales_total AS sales_total",
            )
            add_to_totals(
                daily_table, deltas_df, ["franchisee_id", "day"], "jobs", batch_id
            )
        refresh_totals()

    if daily_table.exists():
        refresh_totals()
    changes_df = _track_deposit_changes(job.streaming("customer_payment"))
    job.run(
        job.sink("location_sales", changes_df, write_batch, "update"), large_state=True
    )
    return totals_table.read()


def _track_deposit_changes(tables: Tables) -> DataFrame:
    """Emit a deposit changelog: `sign` is 1 for the new `day` and -1 to retract any previous one.

    State per job is its distinct payment dates, each tagged with the timestamp of the batch it
    arrived in. Spark reuses that timestamp on replay, so a replayed batch emits the same changes.
    """
    payment_days_df = get_eligible_payments(tables).selectExpr(
        "job_id",
        "date(date_added) AS day",
        f"pmod(xxhash64(id), {_NUM_SALT_BUCKETS}) AS salt",
    )
    return (
        payment_days_df.distinct()
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("job_id")
        .agg(F.expr("collect_list(struct(day, seen_at)) AS days"))
        .withColumn("this_batch", F.current_timestamp())
        .selectExpr(
            "job_id",
            "array_min(days.day) AS new_day",
            "array_min(filter(days, paid -> paid.seen_at <> this_batch).day) AS old_day",
        )
        .filter("new_day IS DISTINCT FROM old_day")
        .selectExpr("job_id", "stack(2, new_day, 1, old_day, -1) AS (day, sign)")
        .filter("day IS NOT NULL")
    )


def _compute_window_totals(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Sum sales per window, returning one row for each location with a sale in any window."""
    calendar = Calendar.on(as_of)
    agg_exprs = [
        money(
            F.sum(F.when(within(calendar.reach([window])), F.col("sales_total")))
        ).alias(name)
        for name, window in _WINDOW_TOTALS.items()
    ]
    in_range_df = daily_df.filter(within(calendar.reach(list(_WINDOW_TOTALS.values()))))
    return in_range_df.groupBy("franchisee_id").agg(*agg_exprs)


def stream_deposit_watch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrivals: StreamSource = StreamSource(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Match the new order stream to the payment stream and flag orders without a deposit.

    Either side may arrive first, with unbounded delay. Returns the `deposit_watch` table, with one
    row per order whose deadline has passed by `as_of`. Other orders are held in `not_yet_due` and
    moved once the stream is resumed with an `as_of` past their deadline.
    """
    job = StreamJob(spark, source, output, arrivals)
    schema = """job_id BIGINT, sold_date DATE, payments BIGINT, deposit_at TIMESTAMP_NTZ,
        overdue BOOLEAN, month_start DATE"""
    watch_table = job.table("deposit_watch", schema, "month_start")
    pending_table = job.table("not_yet_due", schema, "month_start")
    past_deadline = F.col("sold_date") < as_of - timedelta(DEPOSIT_DEADLINE_DAYS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            run_concurrently(
                spark,
                lambda: upsert(watch_table, batch_df.filter(past_deadline), "job_id"),
                lambda: upsert(
                    pending_table, batch_df.filter(~past_deadline), "job_id"
                ),
            )

    _move_rows(pending_table, watch_table, past_deadline)
    _move_rows(watch_table, pending_table, ~past_deadline)
    order_tables = job.streaming("job")
    payment_tables = job.streaming("customer_payment")
    status_df = _match_orders_to_payments(
        get_new_orders(order_tables), get_eligible_payments(payment_tables)
    )
    job.run(
        job.sink("deposit_watch", status_df, write_batch, "update"), large_state=True
    )
    return watch_table.read().drop("month_start")


def _match_orders_to_payments(
    orders_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Aggregate on-time payments per order, emitting an update whenever either side arrives.

    A payment may arrive before its order, so state is keyed by job and fixed-size date block, with
    a payment count and earliest timestamp for each candidate sale date in the block. A payment
    falls into at most two blocks. Unlike a join, this pre-aggregates hot keys before the shuffle.
    """
    block_days = DEPOSIT_DEADLINE_DAYS + 1

    def trunc_to_block(date_expr: str) -> str:
        return f"date_sub({date_expr}, pmod(unix_date({date_expr}), {block_days}))"

    day_expr = "date(date_added)"
    earliest_sale_expr = f"date_sub(date(date_added), {DEPOSIT_DEADLINE_DAYS})"
    order_blocks_df = orders_df.filter("date_added IS NOT NULL").selectExpr(
        "job_id", f"{trunc_to_block(day_expr)} AS block", f"{day_expr} AS sold_date"
    )
    blocks_expr = f"array_distinct(array({trunc_to_block(earliest_sale_expr)}, {trunc_to_block(day_expr)}))"
    payment_blocks_df = payments_df.selectExpr(
        "job_id", f"explode({blocks_expr}) AS block", "date_added"
    )
    sale_date_aggs = ", ".join(
        f"struct(count_if({on_time}) AS payments, min(if({on_time}, date_added, NULL)) AS deposit_at)"
        for on_time in (
            f"age >= {n} AND age <= {n + DEPOSIT_DEADLINE_DAYS}"
            for n in range(block_days)
        )
    )
    return (
        order_blocks_df.unionByName(payment_blocks_df, allowMissingColumns=True)
        .withColumn("age", F.expr(f"datediff({day_expr}, block)"))
        .groupBy("job_id", "block")
        .agg(
            F.expr("min(sold_date) AS sold_date"),
            F.expr(f"array({sale_date_aggs}) AS if_sold_on"),
        )
        .filter("sold_date IS NOT NULL")
        .selectExpr(
            "job_id",
            "sold_date",
            "inline(array(if_sold_on[datediff(sold_date, block)]))",
        )
        .withColumns(
            {
                "overdue": F.expr("payments = 0"),
                "month_start": trunc_to_month("sold_date"),
            }
        )
    )


def _move_rows(
    source: VersionedTable, target: VersionedTable, condition: Column
) -> None:
    """Move rows matching `condition` to `target`. Safe to retry after a failure between writes."""
    if source.exists() and (
        months := collect_partition_dates(
            source.read().filter(condition), "month_start"
        )
    ):
        upsert(target, source.read(months).filter(condition), "job_id")
        source.replace_partitions(source.read(months).filter(~condition), months)
