"""Utilities for small files and temporary folders on the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class ListedFile:
    """File metadata from a directory listing; `modified` is in epoch milliseconds."""

    path: str
    size: int
    modified: int

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    @property
    def why_skipped(self) -> str | None:
        """The reason Spark readers would silently skip this file, or None."""
        if self.path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES):
            return "the name begins with '_' or '.', which hides it from Spark"
        return None if self.size else "the file is empty"


class SharedPath:
    """A path on any file system that Spark can read: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = self._hadoop("fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        return [status.getPath().getName() for status in statuses]

    def files(self) -> list[ListedFile]:
        """List files at or under this path recursively, skipping `_SUCCESS` and hidden folders."""
        files = []
        for status in self._files.listStatus(self._path):
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if status.isDirectory():
                files += (
                    []
                    if name.startswith(_HIDDEN_PREFIXES)
                    else SharedPath(self._spark, path).files()
                )
            elif name != "_SUCCESS":
                files.append(
                    ListedFile(path, status.getLen(), status.getModificationTime())
                )
        return sorted(files, key=lambda file: file.path)

    def head(self, num_bytes: int) -> bytes:
        """Read the first `num_bytes` bytes, decompressing if the file extension matches a codec."""
        codec_factory = self._hadoop("io.compress.CompressionCodecFactory")(
            self._files.getConf()
        )
        codec = codec_factory.getCodec(self._path)
        stream = self._files.open(self._path)
        try:
            stream = stream if codec is None else codec.createInputStream(stream)
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. It must not already exist."""
        temp_path = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: SharedPath) -> None:
        """Rename this file to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot create {target}: another run was there first"
            )

    def publish_as(self, target: SharedPath) -> None:
        """Atomically publish this completed file to `target`, replacing any existing file."""
        self._files.mkdirs(target._path.getParent())
        scheme = self._files.getUri().getScheme()
        hadoop_conf = self._files.getConf()
        if scheme == "file":
            if not self._files.getRawFileSystem().rename(self._path, target._path):
                raise OSError(f"Cannot move {self} to {target}")
        elif scheme in ("hdfs", "viewfs"):
            rename_enum = self._hadoop("fs.Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop("fs.FileContext").getFileContext(
                self._files.getUri(), hadoop_conf
            )
            file_context.rename(self._path, target._path, options)
        else:
            # Object stores have no atomic rename, but an upload is only visible once complete.
            copy = self._hadoop("fs.FileUtil").copy
            copy(
                self._files,
                self._path,
                self._files,
                target._path,
                False,
                True,
                hadoop_conf,
            )

    def _hadoop(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{name}")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; in local mode, a new one if unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tallyboard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_temp_folder(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Create an empty shared folder that is deleted when the Spark application exits."""
    folder = SharedPath(
        spark, f"{parent_dir or get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    folder._files.mkdirs(folder._path)
    folder._files.deleteOnExit(folder._path)
    return str(folder)
