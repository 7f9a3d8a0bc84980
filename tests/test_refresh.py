"""Tests for scorecard job outputs and error handling."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyboard.operators.validation import InvalidResult
from tallyboard.plans.bonus.targets import Target
from tallyboard.plans.sales.incremental import first_deposit_merge
from tallyboard.plans.scorecard import refresh
from tallyboard.plans.scorecard.refresh import (
    daily_kpi_refresh,
    daily_table,
    location_scorecard,
    scorecard_backfill,
)
from tallyboard.reporting import AS_OF
from tallyboard.sources.tables import Tables
from tallyboard.sources.versioned import VersionedTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    make_failing_df,
    collect_sorted_rows,
    corrupt_file_preserving_metadata,
    run_reference_sql,
    stop_before_commit,
)


def test_refresh_writes_rankings_and_notices(spark, awkward, output, caplog):
    daily_kpi_refresh(spark, awkward, output)
    for name in ("top_locations", "top_designers"):
        stored_df = VersionedTable.open(spark, f"{output}/{name}").read([AS_OF])
        assert_matches_sql(stored_df.drop("as_of"), awkward, name)
    notices = collect_sorted_rows(
        daily_table(spark, output, "notices").read(), "subject", "notice"
    )
    assert {subject for subject, _ in notices} == {"lead_time", "location_codes"}
    assert all(notice in caplog.text for _, notice in notices)


def test_rerun_overwrites_only_its_date_partition(spark, awkward, empty, output):
    yesterday = date(2026, 5, 20)
    yesterday_rows = collect_sorted_rows(
        daily_kpi_refresh(spark, awkward, output, yesterday)
    )
    daily_kpi_refresh(spark, awkward, output)
    daily_kpi_refresh(spark, empty, output)
    scorecard = daily_table(spark, output, "scorecard")
    assert collect_sorted_rows(scorecard.read([yesterday])) == yesterday_rows
    assert_matches_sql(scorecard.read([AS_OF]), empty, "daily_kpi_refresh")
    assert daily_table(spark, output, "top_locations").partitions() == {yesterday}


@pytest.mark.parametrize(
    "table, blanked",
    [
        ("shipment", {"cost_per_lb", "pallet_pct", "surcharge_pct"}),
        ("franchisee", {"system_sales", "appointments"}),
        ("appointment", {"appointments"}),
        ("mfg_sheet", {"claim_pct"}),
        ("siteuser", set()),
    ],
)
def test_corrupt_source_nulls_only_dependent_kpis(
    spark, tables, output, table, blanked
):
    source = tables(**generate_edge_case_tables(seed=1))
    expected = {
        row["kpi"]: row["current_value"]
        for row in run_reference_sql(source, "daily_kpi_refresh")
    }
    Path(source, f"{table}.parquet").write_bytes(b"made up: not a Parquet file")
    actual = dict(
        collect_sorted_rows(
            daily_kpi_refresh(spark, source, output), "kpi", "current_value"
        )
    )
    assert actual == pytest.approx(expected | dict.fromkeys(blanked))
    notices_df = daily_table(spark, output, "notices").read()
    assert not notices_df.filter(f"notice LIKE '%{table}.parquet%'").isEmpty()


@pytest.mark.parametrize(
    "table, column, blanked",
    [
        ("job", "order_total", {"system_sales"}),
        ("customer_payment", "include_flag", {"system_sales"}),
        ("appointment", "customer_id", set()),
    ],
)
def test_renamed_column_nulls_only_dependent_kpis(
    spark, tables, output, table, column, blanked
):
    source = tables(**generate_edge_case_tables(seed=1))
    expected = {
        row["kpi"]: row["current_value"]
        for row in run_reference_sql(source, "daily_kpi_refresh")
    }
    path = Path(source, f"{table}.parquet")
    pq.write_table(pq.read_table(path).rename_columns({column: "renamed"}), path)
    scorecard_df = daily_kpi_refresh(spark, source, output)
    actual = dict(collect_sorted_rows(scorecard_df, "kpi", "current_value"))
    assert actual == pytest.approx(expected | dict.fromkeys(blanked))
    assert {(kpi, None) for kpi in blanked} <= set(
        collect_sorted_rows(scorecard_df, "kpi", "bonus_tier")
    )
    notices = collect_sorted_rows(
        daily_table(spark, output, "notices").read(), "notice"
    )
    assert ((f"Table {table} has no column {column}",) in notices) == bool(blanked)


def test_stored_deposits_avoid_rereading_processed_payments(
    spark, tables, tmp_path, awkward
):
    source = tables(**generate_edge_case_tables(seed=1))
    deposits_path = str(tmp_path / "deposits")
    first_deposit_merge(spark, source, deposits_path)
    corrupt_file_preserving_metadata(Path(source, "customer_payment.parquet"))
    scorecard_df = daily_kpi_refresh(spark, source, deposits=deposits_path)
    assert_matches_sql(scorecard_df, awkward, "daily_kpi_refresh")


def test_all_kpis_are_null_without_sources(spark, tmp_path, caplog):
    scorecard_df = daily_kpi_refresh(spark, tmp_path)
    assert collect_sorted_rows(scorecard_df, "current_value") == [(None,)] * 11
    assert ("claim_pct", "insufficient") in collect_sorted_rows(
        scorecard_df, "kpi", "change_state"
    )
    assert "There is no table lead_time_feed" in caplog.text


def test_non_source_error_aborts_refresh(spark, awkward, output):
    inputs = Tables(spark, awkward)
    with pytest.raises(Exception, match="stopped"):
        daily_kpi_refresh(
            spark,
            inputs.replacing(shipment=make_failing_df(inputs["shipment"])),
            output,
        )
    assert not Path(output).exists()


def test_refresh_accepts_custom_bonus_targets(spark, awkward):
    targets = {"system_sales": Target(1, 2, 3, cumulative=True)}
    tiers = dict(
        collect_sorted_rows(
            daily_kpi_refresh(spark, awkward, targets=targets), "kpi", "bonus_tier"
        )
    )
    assert (tiers["system_sales"], tiers["claim_pct"]) == ("beating", None)


# `builder` is resolved with getattr, so it must match the name under which `refresh`
# imports network_scorecard or location_scorecards.
@pytest.mark.parametrize(
    "job, builder",
    [
        (daily_kpi_refresh, "network_scorecard"),
        (scorecard_backfill, "network_scorecard"),
        (location_scorecard, "location_scorecards"),
    ],
)
def test_scorecard_with_missing_kpi_is_not_written(
    spark, awkward, output, monkeypatch, job, builder
):
    build = getattr(refresh, builder)
    monkeypatch.setattr(
        refresh, builder, lambda *args: build(*args).filter("kpi <> 'pallet_pct'")
    )
    with pytest.raises(InvalidResult, match="pallet_pct"):
        job(spark, awkward, output)
    assert not Path(output).exists()


def test_interrupted_backfill_resumes_and_preserves_other_partitions(
    spark, awkward, output
):
    out_of_range_date = date(2025, 12, 31)
    table = daily_table(spark, output, "scorecard")
    daily_kpi_refresh(spark, awkward, output, out_of_range_date)
    with stop_before_commit("scorecard", version=3):
        scorecard_backfill(spark, awkward, output, days_per_pass=60)
    committed_paths = table.data_paths()
    assert len(committed_paths) == 1 + 60
    assert_matches_sql(
        scorecard_backfill(spark, awkward, output), awkward, "scorecard_backfill"
    )
    assert set(committed_paths) < set(table.data_paths())
    scorecard_backfill(spark, awkward, output)
    assert table.commit().version == 3


def test_backfill_across_year_boundary_matches_daily_runs(spark, awkward):
    start_date = date(2025, 12, 31)
    end_date = date(2026, 1, 2)
    backfill_df = scorecard_backfill(spark, awkward, first=start_date, last=end_date)
    for day in (start_date, end_date):
        daily_df = daily_kpi_refresh(spark, awkward, as_of=day)
        assert_same_table(
            backfill_df.filter(f"as_of = '{day}'").toArrow(), daily_df.toArrow()
        )


def test_rerun_overwrites_location_scorecard(spark, awkward, output):
    location_scorecard(spark, awkward, output, date(2026, 2, 2))
    location_scorecard(spark, awkward, output)
    stored_df = VersionedTable.open(spark, f"{output}/location_scorecard").read()
    assert_matches_sql(stored_df, awkward, "location_scorecard")
