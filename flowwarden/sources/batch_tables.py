"""Parquet table layouts for ``foreachBatch`` sinks, where any batch may be replayed after a failure.

Like Spark's own streaming checkpoints, they rely on atomic renames. Batch IDs are scoped to one
checkpoint, so each table is stored in the same job folder as the checkpoint of its query.
"""

import json
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowwarden.sources.storage import StoragePath
from flowwarden.sources.tables import create_small_df

_PARTITIONS_FILE = "_partitions.json"

# Partition pruning predicate: takes a partition ID and returns whether to read it.
PartitionFilter = Callable[[int], bool]


def write_atomically(folder: StoragePath, write_fn: Callable[[str], None]) -> bool:
    """Write to a staging path and rename it to ``folder``. Return False if it already exists."""
    if folder.exists():
        return False
    staging_path = folder.parent.draft()
    write_fn(str(staging_path))
    staging_path.rename(folder)
    return True


def _list_numeric_suffixes(prefix: str, folder: StoragePath) -> list[int]:
    names = (name for name in folder.names() if name.startswith(prefix))
    return sorted(int(name.removeprefix(prefix)) for name in names)


class BatchTable:
    """An append-only table with one folder per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = schema

    def append(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append a batch idempotently. Return False without writing if it is a replay."""
        writer = df.select(*StructType.fromDDL(self.schema).names).write
        return write_atomically(
            self.batch_folder(batch_id), writer.partitionBy(*partition_by).parquet
        )

    def batch_folder(self, batch_id: int) -> StoragePath:
        """Return the folder that holds the given batch."""
        return self.folder / f"batch_id={batch_id}"

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below ``before``."""
        committed_ids = _list_numeric_suffixes("batch_id=", self.folder)
        return (
            committed_ids
            if before is None
            else [batch_id for batch_id in committed_ids if batch_id < before]
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given batch."""
        return self.spark.read.schema(self.schema).parquet(
            str(self.batch_folder(batch_id))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches with an ID below ``before``."""
        return self.read_numbered(before).drop("batch_id")

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """Like `read`, but include the ``batch_id`` column."""
        schema = f"{self.schema}, batch_id bigint"
        if not self.folder.exists():
            return create_small_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(str(self.folder))
        return df if before is None else df.filter(F.col("batch_id") < before)


class CompactedTable:
    """An append-only table that its job also reads in every batch. No batch ID may be skipped.

    Every ``compact_every`` batches form a generation. When a generation ends, its rows are
    compacted into their partitions; unaffected partitions are not rewritten. ``partition`` computes
    the partition ID, such as the event hour, and defaults to one partition per generation.
    Compacted files are sorted by ``cluster_by`` to enable data skipping on that column. Cleanup of
    superseded files is left to the retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        cluster_by: str,
        partition: Column | None = None,
        compact_every: int = 100,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = schema
        self.cluster_by = cluster_by
        self.partition = partition
        self.compact_every = compact_every

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Append a batch idempotently. Return False without writing if it is a replay."""
        generation = self._generation_of(batch_id)
        if generation > 0 and batch_id % self.compact_every == 0:
            write_atomically(
                self._merged(generation - 1),
                lambda path: self._merge(generation - 1, path),
            )
        return self._batches(generation).append(batch_id, df)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given batch."""
        return self._batches(self._generation_of(batch_id)).batch(batch_id)

    def read(
        self, before: int | None = None, partitions: PartitionFilter = lambda _: True
    ) -> DataFrame:
        """Read the current table, or its state just before batch ``before``.

        ``partitions`` prunes only compacted partitions, so callers must still filter the rows.
        """
        if before is None:
            generation = max(
                _list_numeric_suffixes("generation-", self.folder), default=0
            )
        else:
            generation = self._generation_of(before - 1)
        return self._versions(generation, before, partitions).drop("batch_id")

    def _versions(
        self, generation: int, before: int | None, partition_filter: PartitionFilter
    ) -> DataFrame:
        """Union a generation's rows with the selected earlier partitions, keeping ``batch_id``."""
        df = self._batches(generation).read_numbered(before)
        paths = [
            str(self._merged(compacted_generation) / f"part={partition_id}")
            for partition_id, compacted_generation in self._partitions(
                generation - 1
            ).items()
            if partition_filter(partition_id)
        ]
        return (
            df.union(self.spark.read.schema(df.schema).parquet(*paths)) if paths else df
        )

    def _merge(self, generation: int, path: str) -> None:
        partition_col = (
            F.lit(generation)
            if self.partition is None
            else F.zeroifnull(self.partition)
        )
        affected_df = self._batches(generation).read().select(partition_col).distinct()
        affected_ids = {partition_id for (partition_id,) in affected_df.collect()}
        df = self._versions(generation, None, affected_ids.__contains__).withColumn(
            "part", partition_col
        )
        df.orderBy("part", self.cluster_by).write.partitionBy("part").parquet(path)
        manifest = self._partitions(generation - 1) | dict.fromkeys(
            affected_ids, generation
        )
        (StoragePath(self.spark, path) / _PARTITIONS_FILE).write_text(
            json.dumps([*manifest.items()])
        )

    def _partitions(self, generation: int) -> dict[int, int]:
        """Map each partition ID to the generation that last compacted it, as of ``generation``."""
        manifest_path = self._merged(generation) / _PARTITIONS_FILE
        return dict(json.loads(manifest_path.read_text())) if generation >= 0 else {}

    def _generation_of(self, batch_id: int) -> int:
        return max(batch_id, 0) // self.compact_every

    def _batches(self, generation: int) -> BatchTable:
        return BatchTable(
            self.spark, str(self.folder / f"generation-{generation}"), self.schema
        )

    def _merged(self, generation: int) -> StoragePath:
        return self.folder / f"merged-{generation}"


class KeyedTable(CompactedTable):
    """A merge-on-read table with one row per key, where each batch writes only its changes.

    Reads return the latest version of each key. Filters on key columns are pushed down to the
    Parquet scan, and the table is clustered by the first key column. ``partition`` must depend only
    on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, f"{schema}, _removed boolean", keys[0], **options)
        self.keys = keys

    def merge(
        self, batch_id: int, upserts: DataFrame, removals: DataFrame | None = None
    ) -> bool:
        """Delete the keys in ``removals``, then apply ``upserts``. Return False for a replay."""
        changes_df = upserts.withColumn("_removed", F.lit(False))
        if removals is not None:
            tombstones_df = removals.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self.append(batch_id, changes_df)

    def read(
        self, before: int | None = None, partitions: PartitionFilter = lambda _: True
    ) -> DataFrame:
        return super().read(before, partitions).filter("NOT _removed").drop("_removed")

    def _versions(
        self, generation: int, before: int | None, partition_filter: PartitionFilter
    ) -> DataFrame:
        versions_df = super()._versions(generation, before, partition_filter)
        if generation == 0 and len(self._batches(generation).batch_ids(before)) <= 1:
            return versions_df
        version_window = Window.partitionBy(*self.keys).orderBy(
            F.desc("batch_id"), "_removed"
        )
        ranked_df = versions_df.withColumn("_age", F.row_number().over(version_window))
        return ranked_df.filter("_age = 1").drop("_age")


class SnapshotTable:
    """A table for which every batch writes a full snapshot.

    The last ``keep`` snapshots are retained for slow readers and batch replays. An instance deletes
    only the snapshots it wrote, so each restart leaves a few for the retention policy to clean up.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int = 10):
        self.snapshots = BatchTable(spark, path, schema)
        self.keep = keep
        self._written: deque[int] = deque()

    def replace(self, batch_id: int, df: DataFrame) -> bool:
        """Write a batch's snapshot idempotently. Return False without writing if it is a replay."""
        if not self.snapshots.append(batch_id, df):
            return False
        self._written.append(batch_id)
        if len(self._written) > self.keep:
            self.snapshots.batch_folder(self._written.popleft()).delete()
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one with a batch ID below ``before``."""
        batch_ids = self.snapshots.batch_ids(before)
        return (
            self.snapshots.batch(batch_ids[-1])
            if batch_ids
            else self.snapshots.read(before)
        )
