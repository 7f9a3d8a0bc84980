"""Tests for reading the supported input formats and writing results atomically."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from tallyboard.plans.manufacturing.claims import claim_rate_windows
from tallyboard.plans.sales.totals import system_sales_windows
from tallyboard.plans.shipping.kpis import shipping_summary
from tallyboard.session import overriding
from tallyboard.sources.csv_feeds import MissingColumnsError, read_feed, write_csv
from tallyboard.sources.extracts import (
    ExtractStore,
    MissingExtractError,
    ExtractRequest,
)
from tallyboard.sources.storage import get_checkpoint_root, create_temp_folder
from tallyboard.sources.tables import Tables
from tallyboard.sources.versioned import VersionedTable
from tests.support import assert_matches_sql, make_failing_df, collect_sorted_rows

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def test_csv_round_trip_preserves_values(spark, output):
    cells = ["a,b", '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "a\rb", " a ", "#a", None]
    rows = [(cell, str(n), cell) for n, cell in enumerate([*cells, "é" * 50_000])]
    df = spark.createDataFrame(rows, "sold_at STRING, job_id STRING, revenue STRING")
    write_csv(df, output)
    assert collect_sorted_rows(
        read_feed(spark, output, "refacing_feed"), *df.columns
    ) == collect_sorted_rows(df)


def test_sheet_is_read_by_header_despite_invalid_utf8(spark, tmp_path):
    # Synthetic spreadsheet export with a byte order mark and an invalid UTF-8 byte.
    (tmp_path / "mfg_sheet.csv").write_bytes(
        b"\xef\xbb\xbfLine Items Count,Notes,Colour,Order Date,Type\r\n"
        b'3,"chipped, ""badly""\nsee \xff",red,5/20,Claim\r\n'
        b"9,,blue,05/01/2026,Job\r\n"
    )
    sheet_df = Tables(spark, tmp_path)["mfg_sheet"]
    assert collect_sorted_rows(sheet_df, "order_type", "notes", "job_id") == [
        ("Claim", 'chipped, "badly"\nsee \N{REPLACEMENT CHARACTER}', None),
        ("Job", None, None),
    ]
    rates_df = claim_rate_windows(spark, tmp_path)
    assert ("r30_current", 3, 12, 25.0, True) in collect_sorted_rows(rates_df)


def test_feed_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("job_id,sold_at\n1,2026-05-20\n")
    with pytest.raises(MissingColumnsError, match="revenue"):
        read_feed(spark, str(tmp_path / "feed.csv"), "refacing_feed")


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("job_id,sold_at,revenue\n1,2026-05-20,5\n")
    (tmp_path / "b [2] {x}.csv").write_text(
        "Revenue,Note,Sold At,Job ID\n6,x,2026-05-20,2\n"
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"sold_at,revenue,job_id\n2026-05-20,7,3\n")
    )
    (tmp_path / "empty.csv").touch()
    rows = collect_sorted_rows(read_feed(spark, str(tmp_path), "refacing_feed"))
    assert rows == [(None, str(n), "2026-05-20", str(n + 4)) for n in (1, 2, 3)]


@pytest.mark.parametrize("cell, is_split", [('1,""5""', True), ("1\n5", False)])
def test_large_csv_is_split_unless_multiline(spark, tmp_path, cell, is_split):
    lines = [f'{job_id},2026-05-20,"{cell}"\r\n' for job_id in range(500)]
    (tmp_path / "a.csv").write_text(
        "job_id,sold_at,revenue\r\n" + "".join(lines), newline=""
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        feed_df = read_feed(spark, str(tmp_path), "refacing_feed")
        rows = feed_df.selectExpr("revenue", "spark_partition_id()").collect()
    assert [revenue for revenue, _ in rows] == [cell.replace('""', '"')] * 500
    assert (len({partition_id for _, partition_id in rows}) > 1) == is_split


def test_reads_shipments_from_json(spark, tmp_path):
    charges = [
        {"charge_type": "Fuel", "amount": 5},
        {"charge_type": "Liftgate", "amount": 2},
    ]
    record = {
        "ship_date": "2026-05-07",
        "total": 20,
        "weight": 8,
        "surcharges": charges,
    }
    (tmp_path / "shipment.json").write_text(json.dumps(record))
    assert collect_sorted_rows(
        shipping_summary(spark, tmp_path), "cost_per_lb", "surcharge_pct"
    ) == [(2.5, 10)]


def test_tables_accepts_dataframes(spark, awkward):
    names = ("franchisee", "job", "customer_payment")
    dfs = {name: spark.read.parquet(f"{awkward}/{name}.parquet") for name in names}
    result_df = system_sales_windows(spark, Tables(spark, frames=dfs))
    assert_matches_sql(result_df, awkward, "system_sales_windows")


def test_temp_folders_are_under_session_checkpoint_root(spark):
    root = get_checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir", root)
    assert create_temp_folder(spark, "test").startswith(get_checkpoint_root(spark))


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_folder(spark, "test")


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, output):
        return VersionedTable(spark, output, "month DATE, x BIGINT", "month")

    @pytest.fixture
    def frame(self, spark):
        return lambda *rows: spark.createDataFrame(rows, "month DATE, x BIGINT")

    def test_new_table_is_empty(self, table):
        assert table.read().columns == ["month", "x"]
        assert table.read().isEmpty()

    def test_partition_overwrite_preserves_other_partition_files(self, table, frame):
        table.overwrite(frame((JANUARY, 1), (FEBRUARY, 2)))
        january_paths = table.data_paths([JANUARY])
        snapshot_df = table.read()
        table.replace_partitions(frame((FEBRUARY, 3)), [FEBRUARY])
        assert collect_sorted_rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 3)]
        assert table.data_paths([JANUARY]) == january_paths
        assert table.partitions_changed(1, 2) == {FEBRUARY}
        assert collect_sorted_rows(snapshot_df) == [(JANUARY, 1), (FEBRUARY, 2)]

    def test_empty_partition_overwrite_drops_partition(self, table, frame):
        table.overwrite(frame((JANUARY, 1), (FEBRUARY, 2)))
        table.replace_partitions(frame(), [JANUARY])
        assert table.partitions() == {FEBRUARY}

    def test_failed_write_is_not_visible_to_readers(self, spark, table, frame):
        table.overwrite(frame((JANUARY, 1)))
        with pytest.raises(Exception, match="stopped"):
            table.overwrite(make_failing_df(frame((JANUARY, 2))))
        assert collect_sorted_rows(VersionedTable.open(spark, table.path).read()) == [
            (JANUARY, 1)
        ]
        assert len(table.unused_paths()) == 1

    def test_unused_paths_lists_only_replaced_partition(self, table, frame):
        table.overwrite(frame((JANUARY, 1), (FEBRUARY, 2)))
        february_paths = table.data_paths([FEBRUARY])
        table.replace_partitions(frame((FEBRUARY, 3)), [FEBRUARY])
        assert table.unused_paths() == february_paths

    def test_open_finds_latest_version(self, spark, table, frame):
        table.overwrite(frame((JANUARY, 1)))
        first_commit_path = Path(table.path, "commits", f"{1:010}.json")
        for version in range(2, 20):
            commit_json = first_commit_path.read_text().replace(
                '"version": 1', f'"version": {version}'
            )
            first_commit_path.with_name(f"{version:010}.json").write_text(commit_json)
            assert VersionedTable.open(spark, table.path).commit().version == version

    def test_append_skips_replayed_batch_and_rejects_older_batch(self, table, frame):
        for batch_id in (0, 1, 1):
            table.append(frame((JANUARY, batch_id)), batch_id)
        assert collect_sorted_rows(table.read(), "x") == [(0,), (1,)]
        with pytest.raises(ValueError, match="checkpoint"):
            table.append(frame((JANUARY, 9)), 0)


class TestExtractStore:
    REQUEST = ExtractRequest("numbers", {"up_to": "3"}, "id BIGINT")

    def test_read_before_fetch_reports_missing_extract(self, spark, output):
        with pytest.raises(MissingExtractError, match="numbers.*fetch pass"):
            ExtractStore(spark, output).read(self.REQUEST)

    def test_restart_fetches_only_incomplete_extracts(self, spark, output):
        other_request = ExtractRequest("numbers", {"up_to": "5"}, "id BIGINT")
        store = ExtractStore(spark, output)
        manifest = store.write_manifest([self.REQUEST, other_request])
        assert set(json.loads(Path(manifest).read_text())) == {
            self.REQUEST.key,
            other_request.key,
        }

        def fetch_range(request):
            return spark.range(int(request.parameters["up_to"]))

        with pytest.raises(Exception, match="stopped"):
            store.fetch(
                manifest,
                lambda r: (
                    make_failing_df(fetch_range(r))
                    if r == other_request
                    else fetch_range(r)
                ),
            )
        with pytest.raises(MissingExtractError):
            store.read(other_request)
        assert store.fetch(manifest, fetch_range) == [other_request]
        assert store.fetch(manifest, fetch_range) == []
        assert (
            store.read(self.REQUEST).count(),
            store.read(other_request).count(),
        ) == (3, 5)
