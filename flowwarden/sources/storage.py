"""Shared storage helpers that use Hadoop's FileSystem API for local disks, HDFS and object stores."""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowwarden.session import is_local, preferring

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class StoragePath:
    """A file or folder path for marker files, listings and renames. Bulk I/O belongs in tasks."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def parent(self) -> "StoragePath":
        return StoragePath(self.spark, self._open()[1].getParent().toString())

    @property
    def is_hidden(self) -> bool:
        """Whether the name starts with ``_`` or ``.``, which Spark's file sources skip."""
        return self.location.rpartition("/")[2].startswith(("_", "."))

    def draft(self) -> "StoragePath":
        """Return a unique staging path in this folder that Spark's file sources skip."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not use Hadoop's defaults."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._open()
        return file_system.exists(path)

    def size(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under this path."""
        file_system, path = self._open()
        summary = file_system.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def children(self) -> list[tuple["StoragePath", bool]]:
        """List this folder's entries as ``(path, is_folder)`` pairs."""
        file_system, path = self._open()
        return self._described(file_system.listStatus(path))

    def matches(self) -> list[tuple["StoragePath", bool]]:
        """Expand this path as a glob into ``(path, is_folder)`` pairs."""
        file_system, path = self._open()
        return self._described(file_system.globStatus(path) or [])

    def _described(self, statuses) -> list[tuple["StoragePath", bool]]:
        return [
            (StoragePath(self.spark, s.getPath().toString()), s.isDirectory())
            for s in statuses
        ]

    def make_folder(self) -> None:
        file_system, path = self._open()
        file_system.mkdirs(path)

    def rename(self, target: "StoragePath") -> None:
        """Rename this path to ``target``. Raise FileExistsError if the target exists."""
        (file_system, source), (_, destination) = self._open(), target._open()
        if file_system.exists(destination):
            raise FileExistsError(target.location)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"Could not rename {self} to {target}")

    def supersede(self, target: "StoragePath") -> None:
        """Rename to ``target``, archiving any existing target in a sibling ``_replaced`` folder."""
        if target.exists():
            name = target._open()[1].getName()
            target.rename(target.parent / f"_replaced/{name}-{time.time_ns()}")
        self.rename(target)

    def delete(self) -> None:
        """Delete a folder recursively. Use only on folders that the caller wrote in this run."""
        file_system, path = self._open()
        file_system.delete(path, True)

    def read_text(self) -> str:
        file_system, path = self._open()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        file_system, path = self._open()
        stream = file_system.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, which a cluster names in spark.checkpoint.dir.

    Only a session on one machine falls back to a temporary folder when the setting is missing.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="flowwarden-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, with a name that starts with ``prefix``."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/flowwarden/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(
    rows: DataFrame, prefix: str, partition_by: str | None = None, **options
) -> DataFrame:
    """Like `materialize`, but write compressed Parquet so that readers get column pruning.

    Reading the table back truncates the lineage, so Spark is asked to clean up the shuffle files.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, prefix)
    with preferring(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(
            path, partitionBy=partition_by, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)
