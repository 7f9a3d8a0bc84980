"""Test that training samples respect row and byte limits regardless of text length."""

import pytest

from tallyboard.llm.training import sample_by_hash, text_sample, downsample_long_texts
from tests.support import collect_sorted_rows

ROWS, BYTES = 500, 200_000


def texts(spark, num_rows: int, text_length: int, num_partitions: int = 4):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        f"rpad(id, {text_length}, ' ka') AS text"
    )


def test_long_texts_are_downsampled_before_single_partition_stage(spark):
    candidates_df = sample_by_hash(texts(spark, 1000, 20_000), ROWS)
    assert candidates_df.count() * 20_000 > 40 * BYTES
    assert (
        downsample_long_texts(candidates_df, ROWS, BYTES).count() * 20_000 < 6 * BYTES
    )
    sample_df = text_sample(candidates_df, ROWS, BYTES)
    assert [len(row.text) for row in sample_df.collect()] == [20_000] * 10


@pytest.mark.parametrize("count, size", [(ROWS, 100), (1, 3 * BYTES), (0, 1)])
def test_sample_keeps_all_rows_when_input_is_within_limits(spark, count, size):
    assert (
        text_sample(
            sample_by_hash(texts(spark, count, size), ROWS), ROWS, BYTES
        ).count()
        == count
    )


def test_partitioning_does_not_change_the_sample(spark):
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            text_sample(
                sample_by_hash(texts(spark, 5000, 100, num_partitions), ROWS),
                ROWS,
                BYTES,
            )
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and 0.8 * ROWS < len(single_partition_rows) <= ROWS
    )
