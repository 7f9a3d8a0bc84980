"""Incrementally load CSV feeds from their drop folders, ingesting each file exactly once."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyboard.operators.concurrency import run_concurrently
from tallyboard.sources.csv_feeds import REQUIRED_COLUMNS, inspect_files, read_cells
from tallyboard.sources.ledger import FileLedger
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.storage import SharedPath, create_temp_folder
from tallyboard.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

FEEDS = tuple(REQUIRED_COLUMNS)

_FILE_CHANGED_MESSAGE = (
    "the file changed after it was loaded; send new rows under a new name"
)


class FeedStore:
    """A feed's raw table and its `<feed>_files` ledger of loaded and rejected files."""

    def __init__(self, spark: SparkSession, folder: str, feed: str):
        self._spark, self._feed = spark, feed
        self._columns = StructType.fromDDL(SCHEMAS[feed]).names
        schema = ", ".join(f"{name} STRING" for name in [*self._columns, "source_file"])
        self.cells = VersionedTable(spark, f"{folder}/{feed}", schema)
        self.ledger = FileLedger(spark, f"{folder}/{feed}_files")

    def load(self, drop_folder: str) -> None:
        """Load or reject each new or modified file, leaving the source files in place."""
        folder = SharedPath(self._spark, f"{drop_folder}/{self._feed}")
        if not (
            pending := self.ledger.unseen(folder.files()) if folder.exists() else []
        ):
            return
        files = inspect_files(self._spark, pending, self._feed)
        loaded = self.ledger.taken_before(pending)
        errors = {
            f.listed: _FILE_CHANGED_MESSAGE if f.listed.path in loaded else f.problem
            for f in files
        }
        unrecorded = self._stored_but_not_recorded()
        to_load = [
            f for f in files if not errors[f.listed] and f.listed.path not in unrecorded
        ]
        batch = (
            read_cells(self._spark, to_load, self._feed)
            if to_load
            else self.cells.read().limit(0)
        )
        self.cells.append(batch)
        self.ledger.record(errors, progress=self.cells.commit().version)
        for file, error in errors.items():
            if error:
                log.warning("Refused %s: %s", file.path, error)

    def profile(self) -> DataFrame:
        """Return one row of profiling statistics per feed column, to verify that it was loaded."""
        stack_args = ", ".join(f"'{name}', {name}" for name in self._columns)
        unpivoted = self.cells.read().selectExpr(
            f"stack({len(self._columns)}, {stack_args}) AS (column_name, cell)"
        )
        # Hash long values before the shuffle. Unhashed values are too short to collide with a hash.
        value = F.expr("if(octet_length(cell) < 64, cell, sha2(cell, 256)) AS value")
        counts = unpivoted.groupBy(
            "column_name", value, F.length("cell").alias("length")
        ).count()
        column_names = self._spark.range(0, 1, 1, 1).select(
            F.explode(F.lit(self._columns))
        )
        return (
            counts.unionByName(
                column_names.toDF("column_name"), allowMissingColumns=True
            )
            .groupBy(F.lit(self._feed).alias("source_name"), "column_name")
            .agg(
                F.expr("sum(count) AS stored_rows"),
                F.lit(self.ledger.refused().count())
                .cast("bigint")
                .alias("refused_files"),
                F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS filled_cells"),
                F.expr("count(value) AS distinct_cells"),
                F.expr("sum(count * length) AS characters"),
            )
            .fillna(0)
        )

    def _stored_but_not_recorded(self) -> set[str]:
        """Return the paths of files loaded by a run that stopped before updating the ledger."""
        recorded_version = max(self.ledger.table.commit().progress, 0)
        if recorded_version == self.cells.commit().version:
            return set()
        files = (
            self.cells.read_added_since(recorded_version)
            .select("source_file")
            .distinct()
        )
        return {path for (path,) in files.collect()}


def load_feed_folders(spark: SparkSession, source: str, output: str) -> list[FeedStore]:
    """Load new files from each feed's subfolder of `source` and return the stores."""
    stores = [FeedStore(spark, output, feed) for feed in FEEDS]
    run_concurrently(spark, *[partial(store.load, source) for store in stores])
    return stores


def feed_folder_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load new CSV files from each feed's drop folder and profile all stored data.

    `source` has one subfolder per feed. Each file is read using its own header, and its values are
    stored unchanged. A file that is empty or missing a required column is rejected with a reason,
    and is loaded once corrected. If `output` is the input table folder, other jobs read this data.
    """
    stores = load_feed_folders(
        spark, source, output or create_temp_folder(spark, "feeds")
    )
    return reduce(
        DataFrame.union, run_concurrently(spark, *[store.profile for store in stores])
    )
