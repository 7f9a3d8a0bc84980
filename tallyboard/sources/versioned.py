"""Versioned result tables with atomic commits.

Overwriting a Parquet directory in place exposes partial results to readers and loses data if the
job fails. Instead, each write goes to a new directory, and a small commit file then lists the
directories that make up the table:

    data/write=<id>/[<column>=<date>/]part-*.parquet
    commits/0000000007.json

Files are never deleted. Files left by a failed write are uncommitted and invisible to readers.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyboard.sources.csv_feeds import CSV_OPTIONS
from tallyboard.sources.storage import SharedPath


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    `progress` is the writer's position, such as a batch ID. `label` is free-form metadata that the
    writer can read back on its next run.
    """

    version: int = 0
    progress: int = -1
    folders: list[str] = field(default_factory=list)
    label: str = ""


class VersionedTable:
    """A versioned table, optionally partitioned by a non-null date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self._file_format = file_format
        self._options = CSV_OPTIONS if file_format == "csv" else {}
        self._latest_seen = 0
        self._ddl = " ".join(schema.split())
        self._schema = StructType.fromDDL(schema)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table by path, using the layout in its latest commit."""
        if not (version := _find_latest_version(spark, path)):
            raise FileNotFoundError(f"No table has been written to {path}")
        metadata = json.loads(_commit_file(spark, path, version).read_text())
        return cls(spark, path, **metadata["layout"])

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for `version` (default: latest). Version 0 is the empty table."""
        if version is None:
            version = self._latest_seen = _find_latest_version(
                self.spark, self.path, self._latest_seen
            )
        if version == 0:
            return Commit()
        metadata = json.loads(_commit_file(self.spark, self.path, version).read_text())
        return Commit(**metadata["commit"])

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.commit().version > 0

    def partitions(self) -> set[date]:
        """Return the partition dates in the latest version."""
        return {_parse_partition_date(folder) for folder in self.commit().folders}

    def partitions_changed(self, old_version: int, new_version: int) -> set[date]:
        """Return the partition dates whose files differ between two versions."""
        changed = set(self.commit(old_version).folders) ^ set(
            self.commit(new_version).folders
        )
        return {_parse_partition_date(folder) for folder in changed}

    def data_paths(
        self, partitions: Iterable[date] | None = None, version: int | None = None
    ) -> list[str]:
        """Return the data directories, which any Parquet reader can open."""
        folders = self.commit(version).folders
        if partitions is not None:
            requested = set(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_date(folder) in requested
            ]
        return [f"{self.path}/data/{folder}" for folder in folders]

    def read(
        self, partitions: Iterable[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of all or selected partitions, unaffected by later writes."""
        return self._read_paths(self.data_paths(partitions, version))

    def read_added_since(self, version: int) -> DataFrame:
        """Read the rows in data directories added after `version`."""
        old_paths = set(self.data_paths(version=version))
        return self._read_paths(
            [path for path in self.data_paths() if path not in old_paths]
        )

    def overwrite(
        self, df: DataFrame, progress: int | None = None, label: str = ""
    ) -> None:
        """Replace all rows.

        Like the other write methods, this is a no-op if the table is already at `progress`, which
        makes batch replays idempotent.
        """
        self._write(df, lambda folder: False, progress, label)

    def append(self, df: DataFrame, progress: int | None = None) -> None:
        """Append rows to the table."""
        self._write(df, lambda folder: True, progress)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[date], progress: int | None = None
    ) -> None:
        """Overwrite only the given partitions, clearing any that have no rows in `df`."""
        replaced = set(partitions)
        self._write(
            df, lambda folder: _parse_partition_date(folder) not in replaced, progress
        )

    def unused_paths(self) -> list[str]:
        """Return directories from superseded or failed writes, for a retention job to delete."""
        data_dir = SharedPath(self.spark, f"{self.path}/data")
        active = set(self.commit().folders)
        active_writes = {folder.split("/")[0] for folder in active}
        all_folders = [
            folder
            for name in data_dir.names("write=*")
            for folder in (self._folders_of(name) if name in active_writes else [name])
        ]
        return [
            f"{data_dir}/{folder}" for folder in all_folders if folder not in active
        ]

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0).drop("id").to(self._schema).limit(0)
        reader = self.spark.read.schema(self._schema).options(
            mode="FAILFAST", **self._options
        )
        if self.partition_by:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.load(paths, self._file_format).select(*self._schema.names)

    def _write(
        self,
        df: DataFrame,
        should_keep: Callable[[str], bool],
        progress: int | None,
        label: str = "",
    ) -> None:
        previous = self.commit()
        if progress == previous.progress:
            return
        if progress is not None and progress < previous.progress:
            raise ValueError(
                f"{self.path} has reached step {previous.progress}, but its writer is at {progress}; "
                "was the writer's checkpoint lost?"
            )
        commit = Commit(
            version=previous.version + 1,
            progress=previous.progress if progress is None else progress,
            folders=[*filter(should_keep, previous.folders), *self._write_files(df)],
            label=label,
        )
        layout = {
            "schema": self._ddl,
            "partition_by": self.partition_by,
            "file_format": self._file_format,
        }
        metadata_json = json.dumps(
            {"layout": layout, "commit": asdict(commit)}, indent=1
        )
        _commit_file(self.spark, self.path, commit.version).create_text(metadata_json)

    def _write_files(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        writer = df.to(self._schema).write.options(**self._options)
        writer.save(
            f"{self.path}/data/{write_dir}",
            self._file_format,
            partitionBy=self.partition_by,
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if self.partition_by is None:
            return [write_dir]
        partitions = SharedPath(self.spark, f"{self.path}/data/{write_dir}").names(
            f"{self.partition_by}=*"
        )
        return [f"{write_dir}/{partition}" for partition in partitions]


def _commit_file(spark: SparkSession, path: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{path}/commits/{version:010}.json")


def _find_latest_version(spark: SparkSession, path: str, known_version: int = 0) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so skip listing."""

    def is_missing(version: int) -> bool:
        return not _commit_file(spark, path, version).exists()

    step = 1
    while not is_missing(known_version + step):
        known_version = known_version + step
        step = 2 * step
    return known_version + bisect(
        range(known_version + 1, known_version + step), False, key=is_missing
    )


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
