"""Batch and streaming ingestion of whole files that other programs place in drop folders.

Each file is read as one delivery row: ``delivery_id``, ``file_path``, ``arrived_at`` and
``content``. The ID is a hash of the file's name, modification time and size, so a rewritten file is
a new delivery. Writers must give a file its final suffix only once it is complete. Subfolders are
not scanned.
"""

import base64
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.sources.storage import StoragePath
from flowwarden.sources.whole_files import (
    LISTING_SCHEMA,
    FileEntry,
    list_entries,
    list_files,
    estimate_read_tasks,
    with_content,
)


@dataclass(frozen=True)
class DropFolder:
    """A reader for all files in a folder with a given suffix, including old and hidden files."""

    spark: SparkSession
    path: str
    suffix: str

    def read(self) -> DataFrame:
        """Read the deliveries currently in the folder."""
        listing_df = list_files(self.spark, self.path)
        return _load_deliveries(
            listing_df.where(F.col("file_path").endswith(self.suffix))
        )

    def watch(self) -> DataFrame:
        """Return a stream that emits each existing or newly arrived delivery once."""
        folder = StoragePath(self.spark, self.path)
        folder.make_folder()
        self.spark.dataSource.register(FolderChanges)
        reader = self.spark.readStream.format(FolderChanges.name()).schema(
            LISTING_SCHEMA
        )
        cores = self.spark.sparkContext.defaultParallelism
        return _load_deliveries(
            reader.load(folder=folder.uri(), suffix=self.suffix, cores=cores)
        )


def read_captures(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read a folder's ``*.pcap`` files with the schema of the captures table."""
    drop_folder = DropFolder(spark, folder, ".pcap")
    deliveries_df = drop_folder.watch() if streaming else drop_folder.read()
    return deliveries_df.withColumnRenamed("delivery_id", "capture_id")


def watch_flow_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's ``*.csv`` files with the schema of the inbox table."""
    deliveries_df = DropFolder(spark, folder, ".csv").watch()
    return deliveries_df.withColumn("content", F.col("content").cast("string"))


class FolderChanges(DataSource):
    """A streaming source that lists new or modified files in a folder."""

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        folder, suffix, cores = (
            self.options[name] for name in ("folder", "suffix", "cores")
        )
        return _ChangeReader(folder, suffix, int(cores), to_arrow_schema(schema))


@dataclass
class _ChangeReader(DataSourceStreamReader):
    """A stream reader whose offsets are compressed folder listings; a batch is the diff of two.

    As a result, a replayed batch lists the same files, an idle trigger costs one listing, and no
    state is retained for files that have been moved out of the folder.
    """

    folder: str
    suffix: str
    cores: int
    schema: pa.Schema

    def initialOffset(self) -> dict:
        return _encode_offset([])

    def latestOffset(self) -> dict:
        return _encode_offset(
            [e for e in list_entries(self.folder) if e[0].endswith(self.suffix)]
        )

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        new_entries = sorted(_decode_offset(end) - _decode_offset(start))
        num_tasks = estimate_read_tasks(new_entries, self.cores)
        return [InputPartition(new_entries[i::num_tasks]) for i in range(num_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if rows := [(*entry, self.folder) for entry in partition.value]:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=self.schema)


def _encode_offset(entries: list[FileEntry]) -> dict:
    compressed = zlib.compress(json.dumps(sorted(entries)).encode())
    return {"listing": base64.b64encode(compressed).decode()}


def _decode_offset(offset: dict) -> set[FileEntry]:
    return set(
        map(tuple, json.loads(zlib.decompress(base64.b64decode(offset["listing"]))))
    )


def _load_deliveries(listing_df: DataFrame) -> DataFrame:
    delivery_id = F.xxhash64("file_path", "arrived_at", "byte_count").alias(
        "delivery_id"
    )
    return with_content(listing_df).select(
        delivery_id, "file_path", "arrived_at", "content"
    )
