"""Read, write and move whole files in Spark tasks, with full control over file names.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and fail on names
containing a colon. Its writers generate their own file names. When names matter, tasks use
``pyarrow.fs`` instead, which supports local disks, HDFS, S3, GCS and Azure. All operations in this
module are idempotent.

A *listing* has one row per file: ``file_path``, ``arrived_at``, ``byte_count``, and the ``folder``
that the path is relative to.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.session import preferring
from flowwarden.sources.storage import StoragePath, stored
from flowwarden.sources.tables import create_small_df

LISTING_SCHEMA = (
    "file_path string, arrived_at timestamp, byte_count bigint, folder string"
)
_TASK_BYTES = 128 << 20
_CHUNK_BYTES = 2 << 20
_MAX_STEM_LENGTH = 160
# Whole files fill default Arrow batches to 64 MB, and each Python worker holds several copies.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES)}

# (relative path, modification time in microseconds, size in bytes)
FileEntry = tuple[str, int, int]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_entries(uri: str, recursive: bool = False) -> list[FileEntry]:
    """List the files in a folder, or return an empty list if it does not exist."""
    file_system, root = open_folder(uri)
    file_infos = file_system.get_file_info(fs.FileSelector(root, True, recursive))
    return [
        (posixpath.relpath(info.path, root), *_file_version(info))
        for info in file_infos
        if info.is_file
    ]


def estimate_read_tasks(entries: list[FileEntry], cores: int) -> int:
    """Estimate the number of read tasks from the file count, total size and available cores."""
    return max(
        1,
        min(len(entries), max(cores, sum(size for *_, size in entries) // _TASK_BYTES)),
    )


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Return a folder's listing, repartitioned so that tasks can read the files in parallel."""
    uri = StoragePath(spark, folder).uri()
    entries = list_entries(uri, recursive)
    listing_df = create_small_df(
        spark, ((*entry, uri) for entry in entries), LISTING_SCHEMA
    )
    return listing_df.repartition(
        estimate_read_tasks(entries, spark.sparkContext.defaultParallelism)
    )


def with_content(listing_df: DataFrame) -> DataFrame:
    """Add each file's ``content``, skipping files removed or modified since they were listed."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row, file_system, path in _iter_unchanged_files(batches):
            with file_system.open_input_file(path) as source:
                buffer.append(
                    row.append_column("content", pa.array([source.read()], pa.binary()))
                )
            buffered_bytes += row["byte_count"][0].as_py()
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    schema = listing_df.withColumn("content", F.lit(None).cast("binary")).schema
    return listing_df.mapInArrow(read_partition, schema)


def write_files(chunks_df: DataFrame, folder: str, replace: bool = False) -> None:
    """Write one file per ``file_path`` by concatenating the ``content`` of its rows.

    A file's rows must be contiguous within a single partition. Each file is written under a
    temporary name and renamed once complete. Existing files are skipped unless ``replace`` is set.
    """
    with preferring(chunks_df.sparkSession, ARROW_BATCH_CONF):
        _force_evaluation(_build_write_plan(chunks_df, folder, replace))


def write_and_list(chunks_df: DataFrame, folder: str) -> DataFrame:
    """Like `write_files`, but return the listing plus the other columns of each file's first row."""
    return stored(_build_write_plan(chunks_df, folder, replace=False), "written-files")


def move_files(listing_df: DataFrame, target_folder: str) -> None:
    """Move files to a folder on the same file system, skipping any modified since being listed.

    On a name collision, the file keeps its name and goes into a subfolder: ``copy-2``, and so on.
    """
    uri = StoragePath(listing_df.sparkSession, target_folder).uri()

    def move_partition(batches: Iterator[pa.RecordBatch]) -> None:
        _, root = open_folder(uri)
        for _, file_system, path in _iter_unchanged_files(batches):
            name = posixpath.basename(path)
            candidates = chain([root], (f"{root}/copy-{number}" for number in count(2)))
            destination = next(
                folder
                for folder in candidates
                if not _exists(file_system, f"{folder}/{name}")
            )
            file_system.create_dir(destination)
            file_system.move(path, f"{destination}/{name}")

    _for_each_partition(listing_df, move_partition)


def copy_files(spark: SparkSession, source_to_target: dict[str, str]) -> None:
    """Copy each source URI to its target URI, using one task per file."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            (source_fs, source_path), (target_fs, target_path) = map(
                open_folder, row.values()
            )
            target_fs.create_dir(posixpath.dirname(target_path))
            fs.copy_files(source_path, target_path, source_fs, target_fs)

    pairs_df = create_small_df(
        spark, source_to_target.items(), "source string, target string"
    )
    _for_each_partition(pairs_df.repartition(len(source_to_target)), copy_partition)


def make_safe_stem(stem: Column, *key_cols: Column | str) -> Column:
    """Sanitize and truncate a file stem, appending a hash of it and ``key_cols`` for uniqueness."""
    sanitized_stem = F.left(
        F.regexp_replace(stem, "[^A-Za-z0-9._-]", "_"), F.lit(_MAX_STEM_LENGTH)
    )
    return F.format_string("%s-%016x", sanitized_stem, F.xxhash64(stem, *key_cols))


def _build_write_plan(chunks_df: DataFrame, folder: str, replace: bool) -> DataFrame:
    uri = StoragePath(chunks_df.sparkSession, folder).uri()
    passthrough_schema = chunks_df.drop("file_path", "content").schema
    schema = StructType(
        StructType.fromDDL(LISTING_SCHEMA).fields + passthrough_schema.fields
    )
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(uri)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, file_rows in groupby(rows, itemgetter("file_path")):
            first_row, path, staging_path = (
                next(file_rows),
                f"{root}/{name}",
                f"{root}/.{uuid.uuid4()}.part",
            )
            if replace or not _exists(file_system, path):
                file_system.create_dir(posixpath.dirname(path))
                with file_system.open_output_stream(
                    staging_path, None, 1 << 16
                ) as sink:
                    sink.writelines(
                        row["content"] for row in chain([first_row], file_rows)
                    )
                file_system.move(staging_path, path)
            mtime, size = _file_version(file_system.get_file_info(path))
            listing_row = first_row | {
                "arrived_at": mtime,
                "byte_count": size,
                "folder": uri,
            }
            yield pa.RecordBatch.from_pylist([listing_row], arrow_schema)

    binary_df = chunks_df.withColumn("content", F.col("content").cast("binary"))
    return binary_df.mapInArrow(write_partition, schema)


def _for_each_partition(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        return iter(())

    _force_evaluation(df.mapInArrow(process_partition, "nothing int"))


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _iter_unchanged_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, fs.FileSystem, str]]:
    """Yield ``(row, file_system, path)`` for each listed file whose mtime and size still match."""
    folder_cache = {}
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        uri = row["folder"][0].as_py()
        if uri not in folder_cache:
            folder_cache[uri] = open_folder(uri)
        file_system, root = folder_cache[uri]
        info = file_system.get_file_info(f"{root}/{row['file_path'][0]}")
        listed_version = row["arrived_at"][0].value, row["byte_count"][0].as_py()
        if info.is_file and _file_version(info) == listed_version:
            yield row, file_system, info.path


def _file_version(info: fs.FileInfo) -> tuple[int, int]:
    return info.mtime_ns // 1_000, info.size


def _exists(file_system: fs.FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type != fs.FileType.NotFound
