"""Track processed files so that later runs can ingest incrementally."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.storage import ListedFile, SharedPath
from tallyboard.sources.tables import Tables
from tallyboard.sources.versioned import VersionedTable

_LEDGER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "problem": pa.string(),
    }
)


class FileLedger:
    """A versioned table of ingested and rejected files; `problem` holds the rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "path STRING, size BIGINT, modified BIGINT, problem STRING, run BIGINT"
        self.table = VersionedTable(spark, path, schema)

    def unseen(self, files: list[ListedFile]) -> list[ListedFile]:
        """Return files with no ledger entry matching their path, size and modification time."""
        if not self.table.exists():
            return files
        join_keys = ["path", "size", "modified"]
        new_files_df = self._entries(dict.fromkeys(files)).join(
            self.table.read(), join_keys, "left_anti"
        )
        return [ListedFile(*row) for row in new_files_df.select(*join_keys).collect()]

    def taken_before(self, files: Iterable[ListedFile]) -> set[str]:
        """Return the paths of the given files for which any version was already ingested."""
        if not self.table.exists():
            return set()
        ingested_df = self.table.read().filter("problem IS NULL")
        matched_df = self._entries(dict.fromkeys(files)).join(
            ingested_df, "path", "left_semi"
        )
        return {row.path for row in matched_df.collect()}

    def record(
        self,
        errors_by_file: Mapping[ListedFile, str | None],
        progress: int | None = None,
    ) -> None:
        """Append an entry for each file; an error of None marks it as successfully ingested."""
        run_id = F.lit(self.table.commit().version + 1)
        self.table.append(
            self._entries(errors_by_file).withColumn("run", run_id).coalesce(1),
            progress,
        )

    def refused(self) -> DataFrame:
        """Return the `path` and `problem` of files whose latest entry is a rejection."""
        latest_df = (
            self.table.read()
            .groupBy("path")
            .agg(F.expr("max_by(problem, run) AS problem"))
        )
        return latest_df.filter("problem IS NOT NULL")

    def _entries(self, errors_by_file: Mapping[ListedFile, str | None]) -> DataFrame:
        entries = [
            {**asdict(file), "problem": error} for file, error in errors_by_file.items()
        ]
        return self.table.spark.createDataFrame(
            pa.Table.from_pylist(entries, _LEDGER_SCHEMA)
        )


@contextmanager
def newly_arrived(tables: Tables, name: str, folder: str) -> Iterator[Tables]:
    """Yield `tables` with table `name` limited to its new and modified Parquet files.

    Non-Parquet sources are read in full. Files are recorded in a ledger in `folder` only after the
    block succeeds, so the block must be idempotent. Row dates are not used, so late-arriving data
    is picked up regardless of the delay.
    """
    if tables.stored_as(name) != "parquet":
        yield tables
        return
    spark = tables.spark
    path = SharedPath(tables.spark, tables.path(name, "parquet"))
    ledger = FileLedger(spark, f"{folder}/{name}_files")
    new_files = ledger.unseen([file for file in path.files() if not file.why_skipped])
    reader = spark.read.schema(SCHEMAS[name])
    if new_files and path.is_folder():
        reader = reader.option("basePath", str(path))
    yield tables.replacing(
        **{name: reader.parquet(*[file.pattern for file in new_files])}
    )
    if new_files:
        ledger.record(dict.fromkeys(new_files))
