"""Drop folder files are loaded exactly once or rejected. The malformed files are synthetic."""

from pathlib import Path

import pytest

from tallyboard.plans.loading.feed_folders import FeedStore, feed_folder_load
from tallyboard.plans.refacing.exports import refacing_summary
from tests.support import (
    collect_sorted_rows,
    corrupt_file_preserving_metadata,
    stop_before_commit,
)

PLAIN_CSV = b"job_id,sold_at,revenue\n1,2026-05-20,5\n1,2026-05-20,5\nTOTAL,,10\n"
REVERSED_COLUMNS_CSV = (
    b'Colour,Revenue,Sold At,Job ID\nred," 1,""0""\n\xff",2026-05-19,""\n'
)


@pytest.fixture
def drop(tmp_path) -> Path:
    folder = tmp_path / "drop" / "refacing_feed"
    folder.mkdir(parents=True)
    return folder


@pytest.fixture
def store(spark, output) -> FeedStore:
    return FeedStore(spark, output, "refacing_feed")


def get_rejected_files(store: FeedStore) -> dict[str, str]:
    return {
        Path(path).name: reason for path, reason in store.ledger.refused().collect()
    }


def test_each_file_is_loaded_once_or_rejected(spark, drop, store, output):
    (drop / "a.csv").write_bytes(PLAIN_CSV)
    store.load(drop.parent)
    corrupt_file_preserving_metadata(drop / "a.csv")
    new_files = {
        "b": REVERSED_COLUMNS_CSV,
        "empty": b"",
        "_c": PLAIN_CSV,
        "menu": b"dish\nsoup\n",
    }
    for name, content in new_files.items():
        (drop / f"{name}.csv").write_bytes(content)
    profile_df = feed_folder_load(spark, str(drop.parent), output)
    assert collect_sorted_rows(store.cells.read(), "job_id", "sold_at", "revenue") == [
        (None, "2026-05-19", ' 1,"0"\n\N{REPLACEMENT CHARACTER}'),
        ("1", "2026-05-20", "5"),
        ("1", "2026-05-20", "5"),
        ("TOTAL", None, "10"),
    ]
    assert set(get_rejected_files(store)) == {"empty.csv", "_c.csv", "menu.csv"}
    assert (
        get_rejected_files(store)["menu.csv"]
        == "no column for job_id, revenue, sold_at"
    )
    assert set(collect_sorted_rows(profile_df)) > {
        ("refacing_feed", "job_id", 4, 3, 3, 2, 7),
        ("refacing_feed", "export_id", 4, 3, 0, 0, 0),
        ("mfg_sheet", "notes", 0, 0, 0, 0, 0),
    }
    summary_df = refacing_summary(spark, output)
    assert ("ytd", 10) in collect_sorted_rows(
        summary_df, "window_name", "refacing_revenue"
    )


def test_loads_corrected_file_and_rejects_modified_loaded_file(drop, store):
    (drop / "a.csv").write_bytes(PLAIN_CSV)
    (drop / "b.csv").touch()
    store.load(drop.parent)
    (drop / "a.csv").write_bytes(PLAIN_CSV + b"2,2026-05-20,6\n")
    (drop / "b.csv").write_bytes(REVERSED_COLUMNS_CSV)
    store.load(drop.parent)
    assert store.cells.read().count() == 4
    assert (
        list(get_rejected_files(store)) == ["a.csv"]
        and "changed" in get_rejected_files(store)["a.csv"]
    )


@pytest.mark.parametrize("table", ["refacing_feed", "refacing_feed_files"])
def test_interrupted_load_does_not_lose_or_duplicate_rows(drop, store, table):
    (drop / "may 100% + [1].csv").write_bytes(PLAIN_CSV)
    with stop_before_commit(table, version=1):
        store.load(drop.parent)
    (drop / "b.csv").write_bytes(REVERSED_COLUMNS_CSV)
    store.load(drop.parent)
    assert (store.cells.read().count(), store.ledger.table.read().count()) == (4, 2)
