"""Spark session configuration. None of these settings affect job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most joins are one-to-one by job. On small partitions, a shuffled hash join avoids the sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Tasks hold a sketch or histogram per day or location. Above this, aggregation is sort-based.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Jobs and micro-batches share much of their generated code. These two settings enable reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("tallyboard")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        _tune_for_local_mode(spark)
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _tune_for_local_mode(spark: SparkSession) -> None:
    """Replace Spark's cluster-oriented defaults with values suited to local mode."""
    local_defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 1000,
        # On a local disk, the default manager spawns several processes for each file it renames.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    for key, value in local_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
