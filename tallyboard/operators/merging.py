"""Merge changes into a stored table while rewriting as little data as possible."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName
from tallyboard.functions.numbers import sum_columns
from tallyboard.operators.joins import fits_broadcast, prefilter_by_batch_keys
from tallyboard.operators.reuse import cached
from tallyboard.sources.versioned import VersionedTable


def collect_partition_dates(df: DataFrame, *columns: ColumnOrName) -> set[date]:
    """Collect the distinct dates in the given partition columns: one per month, not per row."""
    dates_df = df.select(F.explode(F.array(*columns))).dropna().distinct()
    return {partition_date for (partition_date,) in dates_df.collect()}


def repartition_for_write(df: DataFrame, table: VersionedTable) -> DataFrame:
    """Rebalance for a few well-sized files per partition, splitting large ones across tasks."""
    return df.hint("rebalance", table.partition_by)


def upsert(table: VersionedTable, changes: DataFrame, key: str) -> None:
    """Insert or replace one row per `key`, and write nothing if there are no changes.

    If rows can move between partitions, `changes` must include `stored_in`: the partition that
    holds the row being replaced. Only affected partitions are rewritten, and their unchanged rows
    are copied without a shuffle as long as the changes are small enough to broadcast.
    """
    if not table.exists():
        table.overwrite(repartition_for_write(changes, table))
        return
    with cached(changes):
        if affected_partitions := collect_partition_dates(
            changes, *{table.partition_by, "stored_in"} & {*changes.columns}
        ):
            unchanged_df = table.read(affected_partitions).join(
                changes.select(key), key, "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                repartition_for_write(changes.select(*unchanged_df.columns), table)
            )
            table.replace_partitions(merged_df, affected_partitions)


def add_to_totals(
    table: VersionedTable,
    deltas: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    progress: int,
) -> None:
    """Add `deltas` to totals keyed by `group_cols`, dropping rows whose `count_col` falls to 0.

    Once the table exceeds the broadcast threshold, only the affected rows are shuffled.
    """
    existing_df = table.read()

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *sum_columns(*existing_df.drop(*group_cols).columns)
        )

    def merge_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return sum_by_key(old_df.unionByName(new_df.select(*old_df.columns))).filter(
            F.col(count_col) > 0
        )

    if fits_broadcast(existing_df):
        table.overwrite(merge_totals(existing_df, deltas), progress)
        return
    with cached(sum_by_key(deltas)) as changes:
        affected_df, unchanged_df = (
            existing_df.join(changes, list(group_cols), how) for how in ("semi", "anti")
        )
        table.overwrite(
            unchanged_df.unionByName(merge_totals(affected_df, changes)), progress
        )


def append_new_rows(table: VersionedTable, df: DataFrame) -> None:
    """Append the distinct rows that aren't already in the table, using null-safe equality.

    Duplicates can only occur within a partition, so rows in new partitions skip the check, and
    the rest are compared only against the partitions they belong to.
    """

    def append(new_df: DataFrame) -> None:
        table.append(
            repartition_for_write(new_df, table) if table.partition_by else new_df
        )

    if not table.exists():
        append(df.distinct())
        return
    with cached(df.distinct()) as batch_df:
        if not table.partition_by:
            append(_exclude_existing_rows(table.read(), batch_df))
            return
        partition_dates = collect_partition_dates(batch_df, table.partition_by)
        is_new_partition = (
            F.col(table.partition_by)
            .isin(partition_dates - table.partitions())
            .eqNullSafe(True)
        )
        unmatched_df = _exclude_existing_rows(
            table.read(partition_dates), batch_df.filter(~is_new_partition)
        )
        append(batch_df.filter(is_new_partition).unionByName(unmatched_df))


def _exclude_existing_rows(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Anti-join a cached batch against existing rows, prefiltered by hash if the batch is small."""
    row_hash = F.xxhash64(*batch_df.columns).alias("row_hash")
    hashed_df = existing_df.select("*", row_hash)
    candidates = prefilter_by_batch_keys(
        hashed_df, batch_df.select(row_hash), "row_hash", by_range=False
    )
    join_condition = " AND ".join(
        f"new.{name} <=> old.{name}" for name in batch_df.columns
    )
    return batch_df.alias("new").join(
        candidates.alias("old"), F.expr(join_condition), "left_anti"
    )
