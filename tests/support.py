"""Test helpers for building small input tables and comparing results."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyboard import crosscheck
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.storage import SharedPath

_ids = count(1000)


@cache
def arrow_schema(name: str) -> pa.Schema:
    columns_ddl = SCHEMAS[name].replace("TIMESTAMP_NTZ", "TIMESTAMP").replace(":", "")
    columns_ddl = columns_ddl.replace("ARRAY<STRUCT<", "STRUCT(").replace(">>", ")[]")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE declared ({columns_ddl})")
        return connection.table("declared").to_arrow_table().schema


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(name)), path)


def write_tables(directory: Path, **rows: list[dict]) -> str:
    for name in SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, rows.get(name, []))
    return str(directory)


def make_location(
    id: int, name: str | None = "Ondrava Cabinets Elm", **overrides
) -> dict:
    return {
        "id": id,
        "display_name": name,
        "active": "y",
        "exclude_from_reports": "n",
        **overrides,
    }


def make_job(
    id: int, at: int = 2, total: object = 100, sold: str = "2026-01-02", **overrides
) -> dict:
    return {
        "id": id,
        "franchisee_id": at,
        "job_type_id": 1,
        "current_status_id": 2,
        "active": "y",
        "order_total": None if total is None else Decimal(total),
        "date_added": datetime.fromisoformat(sold),
        **overrides,
    }


def make_payment(
    job_id: int | None, paid: str, entered: str | None = None, **overrides
) -> dict:
    return {
        "id": next(_ids),
        "job_id": job_id,
        "amount": Decimal(10),
        "date_added": datetime.fromisoformat(paid),
        "entered_at": datetime.fromisoformat(entered or paid),
        "active": "y",
        "include_flag": "y",
        **overrides,
    }


def make_appointment(
    at: int = 2, start_time: str = "2026-05-22", by: int | None = None, **overrides
) -> dict:
    return {
        "id": next(_ids),
        "franchisee_id": at,
        "siteuser_id": by,
        "appointment_type_id": 4,
        "cancelled": "n",
        "active": "y",
        "date_and_time_starts": datetime.fromisoformat(start_time),
        **overrides,
    }


def make_person(
    id: int, first_name: str | None, last_name: str | None, active: str = "y"
) -> dict:
    return {"id": id, "firstname": first_name, "lastname": last_name, "active": active}


def make_shipment(
    shipped: str | None = "2026-05-07", invoiced: str = "2026-05-20", **overrides
) -> dict:
    return {
        "tracking_no": f"T{next(_ids)}",
        "invoice_no": 1,
        "invoice_date": date.fromisoformat(invoiced),
        "ship_date": shipped,
        "weight": 10.0,
        "total": 20.0,
        **overrides,
    }


def query(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(input_dir: str, name: str) -> list[dict]:
    """Return the rows of a relation defined in the library's reference SQL files."""
    return query(input_dir, crosscheck.build_relation_sql(name)).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_matches_sql(result_df: DataFrame, input_dir: str, name: str) -> None:
    assert_same_table(
        result_df.toArrow(), query(input_dir, crosscheck.build_relation_sql(name))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows in any row order, tolerating float summation error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return repr(a) == repr(b) if isinstance(a, list) else a == b


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is not None, _value_sort_key(value))
        for value in row
        if type(value) is not float
    ]
    return [
        non_float_keys,
        [f"{round(value, 6) + 0.0:030.6f}" for value in row if type(value) is float],
    ]


def _value_sort_key(value: object) -> tuple:
    return (0, value, "") if isinstance(value, int | Decimal) else (1, 0, str(value))


def make_failing_df(rows: DataFrame) -> DataFrame:
    """Return a DataFrame that fails on evaluation, simulating a job interrupted mid-write."""
    return rows.filter("assert_true(spark_partition_id() < 0, 'stopped') IS NULL")


def corrupt_file_preserving_metadata(path: Path) -> None:
    """Zero out a file, preserving its size and timestamps, to verify it is not read again."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def stop_before_commit(table: str, version: int) -> Iterator[None]:
    """Inject a failure between writing and committing a version, and expect the block to raise."""
    original_create_text = SharedPath.create_text

    def fail_on_commit(path: SharedPath, text: str) -> None:
        if str(path).endswith(f"/{table}/commits/{version:010}.json"):
            raise RuntimeError("stopped")
        original_create_text(path, text)

    with patch.object(SharedPath, "create_text", fail_on_commit):
        with pytest.raises(Exception, match="stopped"):
            yield
