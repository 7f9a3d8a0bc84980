"""Materialize a DataFrame for reuse. All three strategies tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyboard.sources.storage import get_checkpoint_root, create_temp_folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it when the context exits.

    Lost partitions are recomputed. Joins inside the context use accurate size statistics.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame to the shared checkpoint directory."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Write a large DataFrame to Parquet in the shared checkpoint directory and read it back.

    Unlike a checkpoint, this supports column pruning and gives joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
