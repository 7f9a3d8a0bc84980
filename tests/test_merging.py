"""Tests for `append_new_rows`: deduplication and pruning of the anti-join inputs."""

import math

import pytest

from tallyboard.operators.merging import append_new_rows
from tallyboard.session import overriding
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows, make_shipment


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["shipment"])


@pytest.fixture
def lines(spark, output):
    return VersionedTable(spark, output, SCHEMAS["shipment"], "invoice_date")


@pytest.fixture
def plan_of_append(lines, capsys, monkeypatch):
    def explain_append(batch_df) -> list[str]:
        monkeypatch.setattr(lines, "append", lambda new_rows_df: new_rows_df.explain())
        append_new_rows(lines, batch_df)
        return capsys.readouterr().out.splitlines()

    return explain_append


def test_first_batch_is_written_without_caching(batch, plan_of_append):
    plan_lines = plan_of_append(batch(make_shipment()))
    assert plan_lines and not any("InMemory" in line for line in plan_lines)


def test_rows_in_new_partition_bypass_anti_join(
    no_broadcasts, lines, batch, plan_of_append
):
    append_new_rows(lines, batch(make_shipment(invoiced="2026-05-06")))
    plan_lines = plan_of_append(
        batch(
            make_shipment(invoiced="2026-05-06"), make_shipment(invoiced="2026-05-20")
        )
    )
    (join_index,) = [
        index for index, line in enumerate(plan_lines) if "LeftAnti" in line
    ]
    assert any(
        "Filter NOT" in line and "2026-05-20" in line
        for line in plan_lines[join_index:]
    )


def test_stored_rows_are_not_filtered_by_hash_range(
    no_broadcasts, lines, batch, plan_of_append
):
    append_new_rows(lines, batch(make_shipment()))
    plan_lines = plan_of_append(batch(make_shipment(), make_shipment()))
    assert plan_lines and not any("xxhash64" in line for line in plan_lines)


@pytest.mark.parametrize("partition_by", ["invoice_date", None])
@pytest.mark.parametrize("broadcast_limit", ["-1", "1k", "10m"])
def test_deduplicates_within_and_across_batches(
    spark, output, batch, partition_by, broadcast_limit
):
    # These malformed rows are synthetic test data.
    fuel_charge = {"charge_type": "Fuel", "amount": 1.0}
    null_charge = {"charge_type": None, "amount": None}
    surcharge_lists = [
        None,
        [],
        [None],
        [null_charge],
        [fuel_charge, null_charge],
        [null_charge, fuel_charge],
    ]
    edge_cases = [
        make_shipment(None, tracking_no=None, surcharges=surcharges)
        for surcharges in surcharge_lists
    ]
    edge_cases += [
        make_shipment(tracking_no="", total=total)
        for total in (None, math.nan, math.inf, 0.0)
    ]
    negative_zero = {**edge_cases[-1], "total": -0.0}
    rebilled = make_shipment(invoiced="2026-06-03", tracking_no="", total=0.0)
    table = VersionedTable(spark, output, SCHEMAS["shipment"], partition_by)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for rows in (
            edge_cases[::2] * 2,
            [],
            [*edge_cases, rebilled] * 2,
            [*edge_cases[:-1], negative_zero],
        ):
            append_new_rows(table, batch(*rows))
    actual = table.read().collect()
    expected = batch(*edge_cases, rebilled).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_keeps_row_with_null_invoice_date(lines, batch):
    append_new_rows(lines, batch(make_shipment(invoiced="2026-05-06", tracking_no="A")))
    undated = make_shipment(tracking_no="C", invoice_date=None)
    append_new_rows(lines, batch(make_shipment(tracking_no="B"), undated, undated))
    assert collect_sorted_rows(lines.read(), "tracking_no") == [("A",), ("B",), ("C",)]
