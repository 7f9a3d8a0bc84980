"""Tests for incremental writes, idempotency and recovery in load, merge and publish jobs."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyboard.operators.validation import InvalidResult
from tallyboard.plans.installs.export import lead_time_export
from tallyboard.plans.manufacturing.sheet import mfg_sheet_load
from tallyboard.plans.refacing.orders import refacing_qualifying_jobs
from tallyboard.plans.sales.board import (
    board_publish_if_changed,
    board_table,
    publish_board,
)
from tallyboard.plans.sales.extract import cached_sales_extract
from tallyboard.plans.sales.incremental import (
    daily_sales_incremental,
    daily_sales_table,
    deposit_table,
    first_deposit_merge,
    merge_payments,
    update_daily_sales,
)
from tallyboard.plans.shipping.latest_billing import (
    BillingStore,
    shipment_invoice_upsert,
)
from tallyboard.sources.tables import Tables
from tallyboard.sources.versioned import VersionedTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_job,
    make_location,
    make_payment,
    collect_sorted_rows,
    corrupt_file_preserving_metadata,
    run_reference_sql,
    stop_before_commit,
    write_rows,
)


def test_replayed_payment_batch_is_noop(spark, tables, output):
    deposits = deposit_table(spark, output)
    first_batch = [
        make_payment(1, "2026-03-05", id=5),
        make_payment(2, "2026-01-05", id=6),
    ]
    second_batch = [
        make_payment(1, "2026-03-05", id=4),
        make_payment(2, "2026-04-01", id=7),
    ]
    for batch in (first_batch, second_batch, second_batch, first_batch):
        merge_payments(deposits, Tables(spark, tables(customer_payment=batch)))
    assert collect_sorted_rows(deposits.read(), "job_id", "payment_id") == [
        (1, 4),
        (2, 6),
    ]
    assert deposits.commit().version == 2
    assert deposits.partitions_changed(1, 2) == {date(2026, 3, 1)}


class TestDailySales:
    HISTORY = [
        make_payment(1, "2026-01-10"),
        make_payment(2, "2026-03-10"),
        make_payment(3, "2026-04-10"),
    ]
    # Moves job 2 from March to February; the other two payments do not affect sales.
    LATE = [
        make_payment(2, "2026-02-10"),
        make_payment(1, "2026-04-11"),
        make_payment(99, "2026-01-11"),
    ]
    FINAL = [(date(2026, 1, 10),), (date(2026, 2, 10),), (date(2026, 4, 10),)]

    @pytest.fixture
    def daily(self, spark, output):
        return daily_sales_table(spark, output)

    @pytest.fixture
    def update(self, spark, tables, output, daily):
        def run_update(payments):
            jobs = [make_job(1), make_job(2), make_job(3)]
            source = tables(
                franchisee=[make_location(2)], job=jobs, customer_payment=payments
            )
            update_daily_sales(
                daily, deposit_table(spark, output), Tables(spark, source)
            )

        run_update(self.HISTORY)
        return run_update

    def test_rewrites_only_changed_month_partitions(self, daily, update):
        update(self.LATE)
        update(self.LATE)
        assert collect_sorted_rows(daily.read(), "sale_date") == self.FINAL
        assert daily.commit().version == 2
        assert daily.partitions_changed(1, 2) == {date(2026, 2, 1), date(2026, 3, 1)}

    @pytest.mark.parametrize("table", ["first_deposit", "daily_sales"])
    def test_interrupted_update_can_be_retried(self, daily, update, table):
        with stop_before_commit(table, version=2):
            update(self.LATE)
        assert daily.read().count() == 3
        update(self.LATE)
        assert collect_sorted_rows(daily.read(), "sale_date") == self.FINAL

    def test_next_update_completes_partially_committed_update(self, daily, update):
        with stop_before_commit("daily_sales", version=2):
            update(self.LATE)
        update([])
        assert collect_sorted_rows(daily.read(), "sale_date") == self.FINAL


def test_billing_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward, output
):
    lines_df = Tables(spark, awkward)["shipment"]
    early_df = lines_df.filter("invoice_date < '2026-03-01'")
    late_df = lines_df.filter("invoice_no >= 4")
    store = BillingStore(spark, output)
    store.merge(late_df)
    shipment_count = store.latest.read().count()
    with stop_before_commit("latest_billing", version=2):
        store.merge(early_df)
    assert store.latest.read().count() == shipment_count
    for batch_df in (early_df, lines_df, late_df):
        store.merge(batch_df)
    assert_matches_sql(
        store.latest.read().drop("month_start"), awkward, "shipment_invoice_upsert"
    )
    assert (
        store.untracked.read().count()
        == lines_df.filter("tracking_no IS NULL").distinct().count()
    )


MERGES = [
    (first_deposit_merge, "customer_payment", "entered_at"),
    (daily_sales_incremental, "customer_payment", "entered_at"),
    (shipment_invoice_upsert, "shipment", "invoice_date"),
]


def assert_equals_rebuild(merged_df, source_dir: str, query_name: str) -> None:
    columns = merged_df.drop("merge_action").columns
    expected = [
        repr([row[column] for column in columns])
        for row in run_reference_sql(source_dir, query_name)
    ]
    assert sorted(
        repr(list(row)) for row in merged_df.select(columns).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("merge, table, arrival", MERGES)
def test_incremental_merge_matches_full_rebuild(
    spark, awkward, output, merge, table, arrival
):
    inputs = Tables(spark, awkward)
    before_march_df = inputs[table].filter(f"{arrival} < '2026-03-01'")
    merge(spark, inputs.replacing(**{table: before_march_df}), output)
    assert_equals_rebuild(merge(spark, awkward, output), awkward, merge.__name__)


@pytest.mark.parametrize("merge, table, arrival", MERGES)
def test_incremental_merge_reads_only_new_files_and_includes_late_rows(
    spark, awkward, tmp_path, output, merge, table, arrival
):
    rows_by_table = generate_edge_case_tables(seed=1)
    for name in ("franchisee", "job"):
        write_rows(tmp_path / f"{name}.parquet", name, rows_by_table[name])
    rows = sorted(rows_by_table[table], key=lambda row: row[arrival], reverse=True)
    for file_index, batch in enumerate([rows[:400], rows[400:]]):
        write_rows(
            tmp_path / f"{table}.parquet" / f"{file_index}.parquet", table, batch
        )
        merge(spark, tmp_path, output)
        corrupt_file_preserving_metadata(
            tmp_path / f"{table}.parquet" / f"{file_index}.parquet"
        )
    for table_path in Path(output).iterdir():
        for unused_path in VersionedTable.open(spark, str(table_path)).unused_paths():
            for file in Path(unused_path).rglob("*.parquet"):
                corrupt_file_preserving_metadata(file)
    assert_equals_rebuild(merge(spark, tmp_path, output), awkward, merge.__name__)


def test_deposit_merge_actions_are_relative_to_initial_load(spark, tables, output):
    first_batch = [make_payment(1, "2026-03-05"), make_payment(2, "2026-03-05")]
    second_batch = [
        make_payment(1, "2026-03-06"),
        make_payment(2, "2026-02-01"),
        make_payment(3, "2026-01-01"),
    ]
    first_deposit_merge(spark, tables(customer_payment=first_batch), output)
    merged_df = first_deposit_merge(
        spark, tables(customer_payment=second_batch), output
    )
    actions = collect_sorted_rows(merged_df, "job_id", "merge_action")
    assert actions == [(1, "kept"), (2, "updated"), (3, "inserted")]


class TestBoard:
    MONDAY, TUESDAY = date(2026, 5, 18), date(2026, 5, 19)

    @pytest.fixture
    def published(self, spark, output):
        return board_table(spark, output)

    @pytest.fixture
    def publish(self, spark, published):
        def publish_rows(day, *rows):
            board_df = spark.createDataFrame(
                rows, "franchisee_id LONG, jobs LONG, sales_total LONG"
            )
            return publish_board(published, board_df, day)

        assert publish_rows(self.MONDAY, (1, 1, 10), (2, 1, 20), (3, 1, 30))
        return publish_rows

    def test_applies_inserts_updates_and_deletes_and_keeps_unchanged_rows(
        self, published, publish
    ):
        assert publish(self.TUESDAY, (1, 1, 10), (2, 2, 20), (4, 1, 40))
        assert collect_sorted_rows(published.read()) == [
            (1, 1, 10, self.MONDAY),
            (2, 2, 20, self.TUESDAY),
            (4, 1, 40, self.TUESDAY),
        ]

    def test_unchanged_board_writes_no_files(self, publish, output):
        files_before = set(Path(output).rglob("*"))
        assert not publish(self.TUESDAY, (3, 1, 30), (2, 1, 20), (1, 1, 10))
        assert set(Path(output).rglob("*")) == files_before

    @pytest.mark.parametrize(
        "rows", [[(1, None, 10)], [(None, 1, 10)], [(1, 1, 10), (1, 1, 10)]]
    )
    def test_rejects_nulls_and_duplicate_keys(self, published, publish, rows):
        with pytest.raises(InvalidResult):
            publish(self.TUESDAY, *rows)
        assert published.commit().version == 1

    def test_restart_ignores_uncommitted_files(self, published, publish):
        with stop_before_commit("sales_board", version=2):
            publish(self.TUESDAY, (9, 1, 90))
        assert published.read().count() == 3
        assert publish(self.TUESDAY, (8, 1, 80))
        assert collect_sorted_rows(published.read()) == [(8, 1, 80, self.TUESDAY)]


def test_board_publish_is_idempotent(spark, awkward, output):
    first_run_rows = collect_sorted_rows(
        board_publish_if_changed(spark, awkward, output, days_back=(2, 1, 0))
    )
    assert (
        collect_sorted_rows(
            board_publish_if_changed(spark, awkward, output, days_back=(2, 1, 0))
        )
        == first_run_rows
    )
    assert board_table(spark, output).commit().version == 3


def test_dataframe_source_extracts_are_cached_per_origin(spark, awkward, empty, output):
    def make_df_source(source_dir: str) -> Tables:
        names = ("franchisee", "job", "customer_payment")
        return Tables(
            spark, frames={name: Tables(spark, source_dir)[name] for name in names}
        )

    with pytest.raises(ValueError, match="origin"):
        cached_sales_extract(spark, make_df_source(awkward), output)
    assert not cached_sales_extract(
        spark, make_df_source(awkward), output, origin="east"
    ).isEmpty()
    assert cached_sales_extract(
        spark, make_df_source(empty), output, origin="west"
    ).isEmpty()


def test_cached_extract_preserves_decimal_precision_without_rereading_source(
    spark, tables, output
):
    total = Decimal("9999999999999999.99")
    source = tables(
        franchisee=[make_location(2)],
        job=[make_job(1, total=total), make_job(2, total=None)],
        customer_payment=[make_payment(1, "2026-01-01"), make_payment(2, "2026-05-21")],
    )
    expected = [(1, date(2026, 1, 1), total), (2, date(2026, 5, 21), 0)]
    assert collect_sorted_rows(cached_sales_extract(spark, source, output)) == expected
    Path(source, "job.parquet").write_bytes(b"made up: not a Parquet file")
    assert collect_sorted_rows(cached_sales_extract(spark, source, output)) == expected


def test_every_sheet_row_is_loaded_or_quarantined_after_rerun(spark, awkward, output):
    mfg_sheet_load(spark, awkward, output)
    loaded_df = mfg_sheet_load(spark, awkward, output)
    quarantine_df = VersionedTable.open(spark, f"{output}/mfg_quarantine").read()
    assert (
        loaded_df.count() + quarantine_df.count()
        == Tables(spark, awkward)["mfg_sheet"].count()
    )
    assert set(collect_sorted_rows(quarantine_df, "rejected_for")) == {
        ("no_date",),
        ("other_type",),
    }


def test_refacing_export_ends_with_single_total_row(spark, awkward, output):
    jobs = collect_sorted_rows(
        refacing_qualifying_jobs(spark, awkward, output), "job_id", "order_total"
    )
    total = sum(revenue for _, revenue in jobs)
    expected = [
        (str(job_id), str(revenue)) for job_id, revenue in [*jobs, ("TOTAL", total)]
    ]
    (export_dir,) = VersionedTable.open(spark, f"{output}/refacing_export").data_paths()
    assert collect_sorted_rows(spark.read.csv(export_dir, header=True)) == sorted(
        expected
    )
    assert (
        max(Path(export_dir).glob("*.csv")).read_text().endswith(f'"TOTAL","{total}"\n')
    )


@pytest.mark.parametrize(
    "export, table, trailers",
    [
        (refacing_qualifying_jobs, "refacing_export", 1),
        (lead_time_export, "lead_time_feed", 0),
    ],
)
def test_export_is_idempotent_after_interruption(
    spark, awkward, output, export, table, trailers
):
    with stop_before_commit(table, version=1):
        export(spark, awkward, output)
    export(spark, awkward, output)
    row_count = export(spark, awkward, output).count()
    assert (
        VersionedTable.open(spark, f"{output}/{table}").read().count()
        == row_count + trailers
    )
