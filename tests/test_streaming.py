"""Tests that streaming jobs match batch results despite out-of-order data and restarts."""

import random
from datetime import date
from pathlib import Path

import pytest

from tallyboard.catalog import JOBS
from tallyboard.sources.tables import Tables
from tallyboard.sources.versioned import VersionedTable
from tallyboard.streaming.runner import StreamSource
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_job,
    make_location,
    make_payment,
    collect_sorted_rows,
    run_reference_sql,
    stop_before_commit,
    write_rows,
)

# Job name -> (streaming input tables, last table written in each micro-batch).
STREAMS = {
    "stream_system_sales": (["customer_payment"], "location_sales"),
    "stream_deposit_watch": (["job", "customer_payment"], "deposit_watch"),
    "stream_appointment_outlook": (["appointment"], "outlook"),
    "stream_top_designers": (["appointment"], "leaderboard"),
    "stream_lead_time_median": (["lead_time_feed"], "monthly_lead_time"),
    "stream_claim_rate": (["mfg_sheet"], "weekly_claims"),
    "stream_invoice_dedup": (["shipment"], "invoice_lines"),
    "stream_anchored_shipping": (["shipment"], "anchored_shipping"),
}
NUM_FILES = 4


def write_landing_files(
    landing_dir: Path, input_tables: list[str], file_indices: range
) -> StreamSource:
    """Randomly split each table's edge-case rows into NUM_FILES parts and write the selected ones."""
    for table in input_tables:
        rows = generate_edge_case_tables(seed=1)[table]
        random.Random(table).shuffle(rows)
        for file_index in file_indices:
            write_rows(
                landing_dir / table / f"{file_index}.parquet",
                table,
                rows[file_index::NUM_FILES],
            )
    return StreamSource(str(landing_dir), files_per_batch=1)


def uncommit_last_batch(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between sink write and commit."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_with_restarts_and_out_of_order_data(
    spark, awkward, tmp_path, output, name
):
    input_tables, last_sink = STREAMS[name]
    stream_source = write_landing_files(
        tmp_path / "landing", input_tables, range(NUM_FILES - 1)
    )
    with stop_before_commit(last_sink, version=2):
        JOBS[name](spark, awkward, output, stream_source)
    assert not VersionedTable.open(spark, f"{output}/{last_sink}").read().isEmpty()
    JOBS[name](spark, awkward, output, stream_source)
    uncommit_last_batch(output)
    write_landing_files(
        tmp_path / "landing", input_tables, range(NUM_FILES - 1, NUM_FILES)
    )
    assert_matches_sql(JOBS[name](spark, awkward, output, stream_source), awkward, name)
    assert spark.streams.active == []


def test_replayed_batch_moves_backdated_sale_exactly_once(
    spark, tables, tmp_path, output
):
    source = tables(
        franchisee=[make_location(2)],
        job=[make_job(1, total=100), make_job(2, total=7)],
    )
    stream_source = StreamSource(str(tmp_path / "landing"))

    def ingest_payments(file_index: int, *payments: dict) -> list[tuple]:
        path = tmp_path / "landing" / "customer_payment" / f"{file_index}.parquet"
        write_rows(path, "customer_payment", list(payments))
        return collect_sorted_rows(
            JOBS["stream_system_sales"](spark, source, output, stream_source)
        )

    assert ingest_payments(
        0, make_payment(1, "2026-05-20"), make_payment(2, "2026-05-20")
    ) == [(2, 107, 0, 107)]
    with stop_before_commit("sales_by_day", version=2):
        ingest_payments(
            1,
            make_payment(1, "2026-04-01"),
            make_payment(1, "2026-05-01"),
            make_payment(2, "2026-05-20"),
        )
    assert ingest_payments(2, make_payment(2, "2025-12-31")) == [(2, 0, 100, 100)]


def test_deposit_watch_stores_one_current_row_per_timed_out_order(
    spark, empty, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    orders = [
        make_job(1, sold="2026-04-01"),
        make_job(2, sold="2026-05-06"),
        make_job(3, sold="2026-05-07"),
    ]
    write_rows(landing_dir / "job" / "0.parquet", "job", orders)
    for file_index, payment in enumerate(
        [make_payment(2, "2026-05-21"), make_payment(1, "2026-04-15")]
    ):
        write_rows(
            landing_dir / "customer_payment" / f"{file_index}.parquet",
            "customer_payment",
            [payment],
        )
        result_df = JOBS["stream_deposit_watch"](
            spark, empty, output, StreamSource(str(landing_dir))
        )
    stored_df = VersionedTable.open(spark, f"{output}/deposit_watch").read()
    assert collect_sorted_rows(stored_df, "job_id", "payments", "overdue") == [
        (1, 1, False),
        (2, 0, True),
    ]
    assert collect_sorted_rows(stored_df, *result_df.columns) == collect_sorted_rows(
        result_df
    )


@pytest.mark.parametrize(
    "name", ["stream_system_sales", "stream_deposit_watch", "stream_anchored_shipping"]
)
def test_stream_resumed_on_later_date_advances_windows(spark, awkward, output, name):
    JOBS[name](spark, awkward, output, as_of=date(2025, 12, 20))
    assert_matches_sql(JOBS[name](spark, awkward, output), awkward, name)


def test_rejected_sheet_rows_are_quarantined_once(spark, awkward, output):
    JOBS["stream_claim_rate"](spark, awkward, output)
    uncommit_last_batch(output)
    JOBS["stream_claim_rate"](spark, awkward, output)
    rejected_table = VersionedTable.open(spark, f"{output}/rejected_sheet_rows")
    valid_count, total_count = (
        len(run_reference_sql(awkward, name)) for name in ("sheet_orders", "sheet_rows")
    )
    assert rejected_table.read().count() == total_count - valid_count
    assert rejected_table.commit().version > 1


def test_skipped_lead_times_are_counted_by_reason(spark, awkward, output):
    JOBS["stream_lead_time_median"](spark, awkward, output)
    columns = ("month_start", "blank_rows", "non_integer_rows", "negative_rows")
    stored_df = VersionedTable.open(spark, f"{output}/monthly_lead_time").read()
    quality_df = JOBS["lead_time_row_quality"](spark, awkward)
    assert collect_sorted_rows(stored_df, *columns) == collect_sorted_rows(
        quality_df, *columns
    )


def test_multi_file_table_is_streamed_in_place(spark, awkward, tmp_path, output):
    rows = generate_edge_case_tables(seed=1)["lead_time_feed"]
    for file_index in range(NUM_FILES):
        path = tmp_path / "lead_time_feed.parquet" / f"{file_index}.parquet"
        write_rows(path, "lead_time_feed", rows[file_index::NUM_FILES])
    result_df = JOBS["stream_lead_time_median"](spark, tmp_path, output)
    assert_matches_sql(result_df, awkward, "stream_lead_time_median")
    assert not Path(output, "landed").exists()


INSTALL_ROW = {"install_date": date(2026, 5, 1), "days_deposit_to_install": "40"}


@pytest.mark.parametrize("at_first", [1, 2, 3])
def test_new_files_are_processed_regardless_of_initial_file_count(
    spark, tmp_path, output, at_first
):
    for file_indices in (range(at_first), range(at_first, 5)):
        for file_index in file_indices:
            path = tmp_path / "lead_time_feed.parquet" / f"{file_index}.parquet"
            write_rows(path, "lead_time_feed", [INSTALL_ROW])
        result_df = JOBS["stream_lead_time_median"](spark, tmp_path, output)
        assert collect_sorted_rows(result_df, "installs") == [(file_indices.stop,)]


def test_resumed_stream_processes_rows_appended_to_file_or_dataframe(
    spark, tmp_path, output
):
    for row_count, as_dataframe in [(2, False), (5, False), (5, True), (6, True)]:
        write_rows(
            tmp_path / "lead_time_feed.parquet",
            "lead_time_feed",
            [INSTALL_ROW] * row_count,
        )
        source = Tables(spark, tmp_path)
        if as_dataframe:
            source = Tables(spark, frames={"lead_time_feed": source["lead_time_feed"]})
        result_df = JOBS["stream_lead_time_median"](spark, source, output)
        assert collect_sorted_rows(result_df, "installs") == [(row_count,)]
