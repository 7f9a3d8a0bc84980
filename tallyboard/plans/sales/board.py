"""Publish the board of rolling sales per location."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.numbers import MONEY
from tallyboard.operators.reuse import stage_to_parquet
from tallyboard.operators.validation import require_non_null_and_unique
from tallyboard.operators.windows import R30_CURRENT, Calendar
from tallyboard.plans.sales.totals import sales_by_window
from tallyboard.plans.scopes import PER_LOCATION
from tallyboard.reporting import AS_OF
from tallyboard.sources.storage import create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def board_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the sales board table: one row per location, with the date the row last changed."""
    schema = f"franchisee_id BIGINT, jobs BIGINT, sales_total {MONEY}, changed_on DATE"
    return VersionedTable(spark, f"{folder}/sales_board", schema)


def publish_board(target_table: VersionedTable, board: DataFrame, as_of: date) -> bool:
    """Overwrite the target table with `board` if it differs, and return whether it was written.

    Null values or duplicate locations raise `InvalidResult` and leave the table unchanged.
    A board older than the currently published one is skipped.
    """
    if as_of.isoformat() < (published_as_of := target_table.commit().label):
        log.info(
            "The board of %s is older than the published one of %s",
            as_of,
            published_as_of,
        )
        return False
    require_non_null_and_unique(board, ["franchisee_id"])
    comparison = (
        board.alias("new")
        .join(target_table.read().alias("old"), "franchisee_id", "full")
        .withColumn(
            "same",
            F.expr("new.jobs <=> old.jobs AND new.sales_total <=> old.sales_total"),
        )
    )
    if comparison.filter("NOT same").isEmpty():
        log.info("The board of %s changes nothing", as_of)
        return False
    target_table.overwrite(
        comparison.filter("new.jobs IS NOT NULL").selectExpr(
            "franchisee_id",
            "new.jobs",
            "new.sales_total",
            f"if(same, changed_on, DATE '{as_of}') AS changed_on",
        ),
        label=as_of.isoformat(),
    )
    return True


def board_publish_if_changed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    days_back: Sequence[int] = (0,),
) -> DataFrame:
    """Publish the board for `as_of` and return the contents of the published table.

    To backfill missed days, pass `days_back=[2, 1, 0]`. All boards are computed in a single pass
    over the sales and published in the given order.
    """
    tables = Tables.of(spark, source, strict=True)
    days = [as_of - timedelta(offset) for offset in days_back]
    calendar = Calendar(tuple(sorted(set(days))))
    boards = stage_to_parquet(
        sales_by_window(tables, calendar, PER_LOCATION, [R30_CURRENT])
    )
    target_table = board_table(spark, output or create_temp_folder(spark, "board"))
    for day in days:
        board = boards.filter(F.col("as_of") == day).select(
            "franchisee_id", "jobs", "sales_total"
        )
        publish_board(target_table, board, day)
    return target_table.read()
