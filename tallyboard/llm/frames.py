"""Small DataFrame helpers shared by several operators."""

from pyspark.sql import DataFrame

from tallyboard.operators.joins import estimated_bytes
from tallyboard.operators.reuse import stage_to_parquet
from tallyboard.session import overriding

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEAST_PER_CORE = 512 << 10
_MOST_PER_CORE = 8 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a medium-sized DataFrame across all cores if it has fewer files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_medium_sized = (
        _LEAST_PER_CORE < estimated_bytes(df) // num_cores < _MOST_PER_CORE
    )
    return (
        df.repartition(num_cores)
        if is_medium_sized and len(df.inputFiles()) < num_cores
        else df
    )


def stage_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Stage a DataFrame to Parquet and have Spark delete its shuffle files right after the write.

    Otherwise they remain until garbage collection and accumulate on disk during long jobs.
    """
    with overriding(df.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        return stage_to_parquet(df.select("*"))
