"""Look up a run's input tables by name."""

from __future__ import annotations

import re
from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.sources import csv_feeds
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.storage import SharedPath, create_temp_folder
from tallyboard.sources.versioned import VersionedTable

# Matches Spark's error conditions for missing or corrupt files, and our missing-column error.
_READ_FAILURE_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA)\b.*|Table \w+ has no column \w+"
)


class Tables:
    """Lazily loads each input table with its declared schema.

    Tables in `folder` resolve in this order: the file or subfolder `NAME.parquet`, `NAME.json`,
    `NAME.csv` (text feeds only), then the versioned table `NAME` written by a load job.
    DataFrames in `frames` are used as is, so they can come from a catalog or a database.

    Spark reads a missing Parquet column as null, which would turn a sum into 0. With `strict`, a
    job that uses a missing column fails instead, at the cost of one schema read per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        strict: bool = False,
    ):
        self.spark = spark
        self.folder = None if folder is None else str(folder)
        self._given = dict(frames or {})
        self._strict = strict
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source, strict: bool = False) -> Tables:
        """Resolve a job's `source` argument to a `Tables` instance."""
        tables = source if isinstance(source, Tables) else cls(spark, source)
        return cls(spark, tables.folder, tables._given, strict) if strict else tables

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a copy with the named tables overridden."""
        return Tables(self.spark, self.folder, {**self._given, **frames}, self._strict)

    def is_given(self, name: str) -> bool:
        """Return whether a table was provided in `frames` rather than read from the folder."""
        return name in self._given

    def empty_if_missing(self, name: str) -> Tables:
        """Return these tables, using an empty DataFrame if the optional table `name` is missing."""
        if self.is_given(name) or self.stored_as(name) or self._is_stored_table(name):
            return self
        return self.replacing(**{name: self.spark.createDataFrame([], SCHEMAS[name])})

    def landed(self, feed: str, folder: str | None = None) -> Tables:
        """Return these tables with `feed` read from CSV files.

        A non-CSV feed is first written as CSV to the new landing `folder` (a temporary folder by
        default), which leaves a human-readable snapshot of the exact report input.
        """
        if self.stored_as(feed) == "csv":
            return self
        folder = folder or f"{create_temp_folder(self.spark, 'landing')}/{feed}.csv"
        csv_feeds.write_csv(self[feed], folder)
        return self.replacing(**{feed: csv_feeds.read_feed(self.spark, folder, feed)})

    def stored_as(self, name: str) -> str | None:
        """Return the table's file format, or None if it isn't read from unversioned files."""
        if name in self._given or self.folder is None:
            return None
        formats = ["parquet", "json"] + (
            ["csv"] if name in csv_feeds.REQUIRED_COLUMNS else []
        )
        for file_format in formats:
            if SharedPath(self.spark, self.path(name, file_format)).exists():
                return file_format
        return None

    def path(self, name: str, file_format: str) -> str:
        return f"{self.folder}/{name}.{file_format}"

    def _open(self, name: str) -> DataFrame:
        file_format = self.stored_as(name)
        if file_format is None:
            return self._open_stored(name)
        path = self.path(name, file_format)
        if file_format == "csv":
            return csv_feeds.read_feed(self.spark, path, name)
        df = self.spark.read.load(path, file_format, SCHEMAS[name], mode="FAILFAST")
        if self._strict and file_format == "parquet":
            file_columns = {
                column.lower() for column in self.spark.read.parquet(path).columns
            }
            for column in set(df.columns) - file_columns:
                error_expr = F.raise_error(f"Table {name} has no column {column}")
                df = df.withColumn(column, F.coalesce(column, error_expr))
        return df

    def _is_stored_table(self, name: str) -> bool:
        return (
            self.folder is not None
            and SharedPath(self.spark, f"{self.folder}/{name}").exists()
        )

    def _open_stored(self, name: str) -> DataFrame:
        if not self._is_stored_table(name):
            raise FileNotFoundError(
                f"There is no table {name} in {self.folder or 'the frames'}"
            )
        df = VersionedTable.open(self.spark, f"{self.folder}/{name}").read()
        return (
            csv_feeds.cast_to_feed_schema(df, name)
            if name in csv_feeds.REQUIRED_COLUMNS
            else df
        )


Source = str | PathLike | Tables


def describe_read_failure(error: Exception) -> str | None:
    """Return a one-line reason if the error indicates a missing or corrupt input, else None."""
    if isinstance(error, FileNotFoundError | csv_feeds.MissingColumnsError):
        return str(error)
    match = _READ_FAILURE_PATTERN.search(str(error))
    return match.group() if match else None
