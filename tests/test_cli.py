"""Test that the CLI exposes every job and forwards its options."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from tallyboard import cli
from tallyboard.catalog import JOBS
from tallyboard.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows, make_shipment, write_rows


@pytest.fixture
def run(spark):
    return lambda command: cli.run(
        spark, cli.build_parser().parse_args(command.split())
    )


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--input" in capsys.readouterr().out


def test_job_guide_matches_catalog():
    guide = Path(__file__).parents[1].joinpath("JOBS.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"(?m)^\| `(\w+)`", guide)) == sorted(JOBS)


def test_publish_backfills_missed_days(run, awkward):
    board_df = run(f"board_publish_if_changed --input {awkward} --days-back 1,0")
    assert set(collect_sorted_rows(board_df, "changed_on")) == {
        (date(2026, 5, 20),),
        (date(2026, 5, 21),),
    }


def test_refresh_and_backfill_share_output_directory(
    spark, run, awkward, output, tmp_path
):
    thresholds = {"min85": 1, "target_value": 2, "max115": 3, "cumulative": True}
    (tmp_path / "targets.json").write_text(json.dumps({"system_sales": thresholds}))
    path_args = f"--input {awkward} --output {output}"
    scorecard_df = run(
        f"daily_kpi_refresh {path_args} --as-of 2026-05-18 --period 2026-04-01/2026-06-30"
        f" --targets {tmp_path}/targets.json"
    )
    assert ("system_sales", "beating") in collect_sorted_rows(
        scorecard_df, "kpi", "bonus_tier"
    )
    run(f"scorecard_backfill {path_args} --first 2026-05-15 --last 2026-05-19")
    partition_dates = VersionedTable.open(spark, f"{output}/scorecard").partitions()
    assert partition_dates == {date(2026, 5, 15), date(2026, 5, 18), date(2026, 5, 19)}


def test_streaming_job_reads_landing_directory_and_saves_result(
    spark, run, empty, tmp_path
):
    write_rows(
        tmp_path / "in" / "shipment" / "a.parquet", "shipment", [make_shipment()] * 2
    )
    run(
        f"stream_invoice_dedup --input {empty} --landing {tmp_path}/in --save {tmp_path}/saved"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/saved"), "shipments"
    ) == [(1,)]


def test_missing_table_exits_with_one_line_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(spark, "stop", lambda: None)
    with pytest.raises(
        SystemExit, match="Cannot read the input: There is no table appointment"
    ):
        cli.main(["top_locations", "--input", str(tmp_path)])


def test_invalid_date_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_locations", "--input", "anywhere", "--as-of", "5/21"])
    assert "--as-of" in capsys.readouterr().err
