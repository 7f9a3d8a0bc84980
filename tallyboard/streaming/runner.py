"""Shared source, sink and query lifecycle handling for streaming jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyboard.session import overriding
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.storage import SharedPath, create_temp_folder
from tallyboard.sources.tables import Source, Tables
from tallyboard.sources.versioned import VersionedTable

# Minimum number of micro-batches used to replay a table's history, given enough files.
REPLAY_BATCHES = 3

# By default Spark ignores files a week older than the newest one. Late files must be processed.
_UNLIMITED_FILE_AGE = "36500d"

_POLL_SECONDS = 1

# Keep larger-than-memory state on executor disks, and checkpoint only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so jobs sharing a session must start serially.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSource:
    """File source and trigger options for a streaming job.

    New Parquet files for a table arrive in `landing/<table>/`. Without `landing`, each run reads
    incrementally from the table's own source. With an `interval` such as '5 minutes' the job runs
    indefinitely; otherwise it processes the available files and returns.
    """

    landing: str | None = None
    files_per_batch: int = 1000
    interval: str | None = None


class StreamJob:
    """One run of a streaming job. A later run with the same `output` resumes from checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        arrivals: StreamSource,
    ):
        self.spark = spark
        self.tables = Tables.of(spark, source)
        self.output = output or create_temp_folder(spark, "stream")
        self._arrivals = arrivals

    def table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> VersionedTable:
        """Return a versioned table in the job's output directory."""
        return VersionedTable(self.spark, f"{self.output}/{name}", schema, partition_by)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        if self._arrivals.landing:
            path = f"{self._arrivals.landing}/{name}"
            max_files = self._arrivals.files_per_batch
        else:
            path = self._own_files(name)
            file_count = len(
                self.spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
            )
            max_files = min(
                ceil(max(file_count, 1) / REPLAY_BATCHES),
                self._arrivals.files_per_batch,
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.options(
            maxFilesPerTrigger=max_files, maxFileAge=_UNLIMITED_FILE_AGE
        ).parquet(path)

    def streaming(self, name: str) -> Tables:
        """Return the input tables with `name` as a stream, for reusing batch transformations."""
        return self.tables.replacing(**{name: self.stream(name)})

    def sink(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str,
    ) -> DataStreamWriter:
        """Build a `foreachBatch` sink that calls `write_batch`, which must be idempotent."""
        interval = self._arrivals.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            df.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.output}/checkpoints/{name}")
            .trigger(**trigger)
        )

    def run(self, *sinks: DataStreamWriter, large_state: bool = False) -> None:
        """Run the sinks concurrently until they terminate. If one fails, stop all and raise."""
        queries: list[StreamingQuery] = []
        try:
            with _QUERY_START_LOCK, overriding(
                self.spark, _ROCKSDB_STATE_SETTINGS if large_state else {}
            ):
                for sink in sinks:
                    queries.append(sink.start())
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _own_files(self, name: str) -> str:
        """Return an append-only Parquet path containing the table's source rows.

        A Parquet directory is used directly. Any other source can be modified in place, so each run
        writes the rows that earlier runs have not staged to a new staging directory.
        """
        source_path = SharedPath(self.spark, self.tables.path(name, "parquet"))
        if self.tables.stored_as(name) == "parquet" and source_path.is_folder():
            return str(source_path)
        staging_path = SharedPath(self.spark, f"{self.output}/landed/{name}")
        df = self.tables[name].to(StructType.fromDDL(SCHEMAS[name]))
        if is_resumed := bool(staging_path.names()):
            df = df.exceptAll(
                self.spark.read.schema(SCHEMAS[name]).parquet(f"{staging_path}/*")
            )
        if (row_count := df.count()) or not is_resumed:
            writer = df.write.option(
                "maxRecordsPerFile", ceil(row_count / REPLAY_BATCHES)
            )
            writer.parquet(f"{staging_path}/{uuid.uuid4().hex}")
        return f"{staging_path}/*"
