"""Streaming job base classes for four sink patterns, and query lifecycle helpers."""

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowwarden.session import is_local, overriding, preferring
from flowwarden.sources.batch_tables import KeyedTable, SnapshotTable
from flowwarden.sources.storage import StoragePath

DEFAULT_TRIGGER = "5 seconds"
AVAILABLE_NOW = "available-now"
_CONSOLE_LOCK = threading.Lock()


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings to use unless the session overrides them.

    Late rows are never dropped, so state never expires and must live on disk, not on the heap. The
    state partition count is fixed at the first start, and each partition adds overhead per batch.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, 200)
        ),
    }


class StreamJob(ABC):
    """Base class for a streaming query whose checkpoint and tables are stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is a processing interval or `AVAILABLE_NOW`."""
        kwargs = (
            {"availableNow": True}
            if trigger == AVAILABLE_NOW
            else {"processingTime": trigger}
        )
        writer = self.writer(stream).option(
            "checkpointLocation", self.path("checkpoint")
        )
        with preferring(stream.sparkSession, _state_store_defaults(self.spark)):
            # With some sources, an available-now run stops after replaying an uncommitted batch,
            # so replay it in a separate run first.
            if trigger == AVAILABLE_NOW and self._stopped_inside_a_batch():
                await_all([writer.trigger(**kwargs).start()])
            return writer.trigger(**kwargs).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        await_all([self.start(stream, AVAILABLE_NOW)])
        return self.result()

    def _stopped_inside_a_batch(self) -> bool:
        checkpoint = StoragePath(self.spark, self.path("checkpoint"))
        batch_ids = [
            int(name) for name in (checkpoint / "offsets").names() if name.isdigit()
        ]
        return (
            bool(batch_ids) and not (checkpoint / f"commits/{max(batch_ids)}").exists()
        )


class LogJob(StreamJob):
    """Appends the output of `transform` to a Parquet log that other jobs can read as a stream."""

    schema: str

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame: ...

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream)
            .writeStream.format("parquet")
            .option("path", self.path("log"))
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path("log"))


class SummaryJob(StreamJob):
    """Overwrites the table ``name`` with the complete output of `aggregate` after every batch.

    If ``console_rows`` is set, that many rows are also printed, without truncation.

    Every batch commits and writes each state partition, so the job uses one partition per core
    instead of the session's shuffle partition count. Set ``spark.flowwarden.summaryPartitions`` to
    override this. The partition count is fixed at the first start.
    """

    name: str
    schema: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str | None = None,
        console_rows: int = 0,
    ):
        super().__init__(spark, folder)
        self.name = name or self.name
        self.console_rows = console_rows
        self.table = SnapshotTable(spark, self.path(self.name), self.schema)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame: ...

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.aggregate(stream).writeStream.queryName(
            f"{self.name} in {self.folder}"
        )
        return writer.outputMode("complete").foreachBatch(self.emit)

    def start(
        self, stream: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        cores = str(self.spark.sparkContext.defaultParallelism)
        num_partitions = self.spark.conf.get(
            "spark.flowwarden.summaryPartitions", cores
        )
        with overriding(
            stream.sparkSession, {"spark.sql.shuffle.partitions": num_partitions}
        ):
            return super().start(stream, trigger)

    def emit(self, summary: DataFrame, batch_id: int) -> None:
        if not self.table.replace(batch_id, summary):
            commit_batch_state(summary)
        if self.console_rows:
            with _CONSOLE_LOCK:
                print(f"{self.name} after batch {batch_id}")
                self.result().show(self.console_rows, truncate=False)

    def result(self) -> DataFrame:
        return self.table.read()


class UpsertJob(StreamJob):
    """Runs `aggregate` in update mode and upserts each batch's changed rows into a table."""

    schema: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, self.path("table"), self.schema, self.keys)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame: ...

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.upsert)
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        if not self.table.merge(batch_id, updates):
            commit_batch_state(updates)

    def result(self) -> DataFrame:
        return self.table.read()


class ForeachBatchJob(StreamJob):
    """Calls `process` on each micro-batch, for jobs that need ordered windows or multiple sinks."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. Must be idempotent."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def batch_name(self, batch_id: int) -> str:
        """Return a unique batch name for shared sinks. The query id is stable across restarts."""
        metadata = StoragePath(self.spark, self.path("checkpoint/metadata")).read_text()
        return f"{json.loads(metadata)['id']}-{batch_id}"


def commit_batch_state(batch: DataFrame) -> None:
    """Force evaluation of an already written, replayed batch so that Spark commits its state."""
    batch.write.format("noop").mode("append").save()


def start_all(queries: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Start the queries from a generator. If one fails to start, stop those already started."""
    with ExitStack() as cleanup:
        started = []
        for query in queries:
            cleanup.callback(query.stop)
            started.append(query)
        cleanup.pop_all()
    return started


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Start the queries and stop them when the context exits."""
    started = start_all(queries)
    try:
        yield started
    finally:
        for query in started:
            query.stop()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest and raise its error."""
    with running(queries) as started:
        for query in started:
            query.awaitTermination()


def await_any(queries: Iterable[StreamingQuery]) -> None:
    """Wait for any query to terminate, then stop the rest and raise its error if it failed."""
    with running(queries) as started:
        while not any(query.awaitTermination(1) for query in started):
            pass
