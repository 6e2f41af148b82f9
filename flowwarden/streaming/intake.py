"""Drop folder ingestion jobs: the flow meter and the publishers.

Each micro-batch first assigns a status to every delivered file, using rows without the content. It
then stores all deliveries in one write, partitioned by status: accepted files form the ``archive``
and failed ones, with their error, the ``quarantine``. The archive is processed in size-limited file
batches (the ``lot`` column), so a backlog is emitted incrementally and a replayed micro-batch
resumes from the file batch where it stopped.
"""

import logging
from abc import abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowwarden.functions.text import quoted
from flowwarden.operators import captures, inbox
from flowwarden.operators.deliveries import FAILED
from flowwarden.operators.flows import (
    IDLE_TIMEOUT,
    METERED_SCHEMA,
    meter_flows,
    with_flow_id,
)
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.messages import encode_flows
from flowwarden.operators.ordered import OrderedGroups, sum_preceding
from flowwarden.schema import FEATURES
from flowwarden.session import preferring
from flowwarden.sources.batch_tables import BatchTable, CompactedTable, write_atomically
from flowwarden.sources.day_files import CSV_OUTPUT, write_flow_csv
from flowwarden.sources.drop_folders import read_captures, watch_flow_csv
from flowwarden.sources.storage import StoragePath, cached
from flowwarden.sources.tables import get_max_batch_bytes
from flowwarden.sources.topics import Topic
from flowwarden.sources.whole_files import (
    ARROW_BATCH_CONF,
    list_files,
    move_files,
    make_safe_stem,
    with_content,
)
from flowwarden.streaming.job import DEFAULT_TRIGGER, ForeachBatchJob

log = logging.getLogger(__name__)

_DELIVERY_SCHEMA = (
    "delivery_id bigint, file_path string, arrived_at timestamp, byte_count bigint"
)
_SOURCE_COLUMN = "source_file"
_MIN_ROWS_TO_REPARTITION = 20_000


@dataclass(frozen=True)
class FileBatch:
    """A group of accepted files that are processed together."""

    batch_id: int
    number: int
    files: DataFrame
    file_count: int
    # Whether the batch is skewed: one file has too large a share of the rows for a single task.
    lopsided: bool


class FileIntake(ForeachBatchJob):
    """Ingests the first valid delivery of each path, deduplicating across restarts.

    A file batch has at most ``max_files`` files and, excluding its last file, at most
    ``max_bytes``. The byte limit defaults to a few input splits per core.
    """

    accepted: str
    # Per-file count columns in the ledger. The first must be the number of rows the file yields.
    ledger_counts: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_files: int | None = None,
        max_bytes: int | None = None,
    ):
        super().__init__(spark, folder)
        self.max_files = max_files
        self.max_bytes = max_bytes or get_max_batch_bytes(spark)
        self.folders: dict[str, str] = {}
        count_fields = ", ".join(f"{name} bigint" for name in self.ledger_counts)
        schema = f"{_DELIVERY_SCHEMA}, status string, error string, {count_fields}"
        self.ledger = CompactedTable(
            spark, self.path("ledger"), schema, cluster_by="file_path"
        )
        self.files = BatchTable(
            spark, self.path("files"), f"{schema}, content binary, lot bigint"
        )

    @abstractmethod
    def deliveries_in(self, path: str) -> DataFrame:
        """Return a stream of this job's input files from a drop folder."""

    @abstractmethod
    def inspect(self, deliveries: DataFrame) -> DataFrame:
        """Inspect the content of each delivered file."""

    @abstractmethod
    def decide(self, inspected: DataFrame, accepted_paths: DataFrame) -> DataFrame:
        """Build the ledger rows for a micro-batch, given the previously accepted paths."""

    @abstractmethod
    def consume(self, file_batch: FileBatch) -> None:
        """Process a batch of accepted files. Must be idempotent."""

    def start(
        self, stream: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        with preferring(stream.sparkSession, ARROW_BATCH_CONF):
            return super().start(stream, trigger)

    def watch(
        self,
        path: str,
        trigger: str = DEFAULT_TRIGGER,
        processed_dir: str | None = None,
        failed_dir: str | None = None,
    ) -> StreamingQuery:
        """Start ingesting existing and newly arriving files from a folder.

        Accepted files are moved to ``processed_dir`` once their rows are written, and failed ones
        to ``failed_dir``. If that folder is not set they stay in place, as duplicates and ignored
        files always do.
        """
        folders = {"drop": path, "processed": processed_dir, "failed": failed_dir}
        self.folders = {role: folder for role, folder in folders.items() if folder}
        return self.start(self.deliveries_in(path), trigger)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.files.batch_folder(batch_id).exists():
            self._store(batch, batch_id)
        files = self.files.batch(batch_id)
        count_col = self.ledger_counts[0]
        self.ledger.append(batch_id, files)
        stats = files.groupBy("lot", "status").agg(
            F.count("*"), F.max(count_col), F.sum(count_col)
        )
        for number, status, file_count, max_file_rows, total_rows in sorted(
            stats.collect()
        ):
            level = logging.WARNING if status == FAILED else logging.INFO
            log.log(
                level,
                "Batch %d, lot %d: %d files %s",
                batch_id,
                number,
                file_count,
                status,
            )
            group_files = files.filter(
                (F.col("lot") == number) & (F.col("status") == status)
            )
            success_marker = self.files.batch_folder(batch_id) / f"_consumed-{number}"
            if status == FAILED:
                self._move(group_files, "failed")
            elif status == self.accepted and not success_marker.exists():
                rows_per_core = total_rows / self.spark.sparkContext.defaultParallelism
                is_skewed = max_file_rows > max(_MIN_ROWS_TO_REPARTITION, rows_per_core)
                self.consume(
                    FileBatch(batch_id, number, group_files, file_count, is_skewed)
                )
                self._move(group_files, "processed")
                success_marker.write_text("")

    def archive(self) -> DataFrame:
        """Return the accepted deliveries with their content."""
        return self.files.read().filter(F.col("status") == self.accepted)

    def quarantine(self) -> DataFrame:
        """Return the failed deliveries with their content and ``error``."""
        return self.files.read().filter(F.col("status") == FAILED)

    def whereabouts(self) -> DataFrame:
        """List all files in the ``drop``, ``processed`` and ``failed`` folders set by `watch`."""
        all_files = None
        for role, folder in self.folders.items():
            files = list_files(self.spark, folder, recursive=True).withColumn(
                "role", F.lit(role)
            )
            all_files = files if all_files is None else all_files.union(files)
        moved_name = F.when(
            F.col("role") != "drop", F.substring_index("file_path", "/", -1)
        )
        return with_content(all_files).select(
            F.col("role").alias("folder"),
            F.coalesce(moved_name, "file_path").alias("file_path"),
            "byte_count",
            F.md5("content").alias("content_md5"),
        )

    def result(self) -> DataFrame:
        return self.ledger.read()

    def taken(
        self, deliveries: DataFrame, delivery_count: int, batch_id: int
    ) -> DataFrame:
        """Return the paths in ``deliveries`` that an earlier micro-batch already accepted."""
        accepted_files = self.ledger.read(before=batch_id).filter(
            F.col("status") == self.accepted
        )
        paths = broadcast_if_small(deliveries.select("file_path"), delivery_count)
        return accepted_files.select("file_path").join(paths, "file_path", "semi")

    def lot_name(self, file_batch: FileBatch) -> str:
        """Return a unique file batch name for sinks shared with other jobs."""
        return f"{self.batch_name(file_batch.batch_id)}-{file_batch.number}"

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Assign and write delivery statuses, keeping the content of accepted and failed files."""
        with_size = batch.withColumn(
            "byte_count", F.octet_length("content").cast("bigint")
        )
        with cached(self.inspect(with_size)) as inspected:
            aggs = F.min("file_path"), F.max("file_path")
            count, size, *bounds = inspected.agg(
                F.count("*"), F.sum("byte_count"), *aggs
            ).first()
            # Most file names contain a timestamp, so a range filter skips nearly all ledger files.
            seen = self.taken(inspected, count, batch_id).filter(
                F.col("file_path").between(*bounds)
            )
            statuses = self._in_lots(self.decide(inspected, seen), count, size or 0)
            contents = batch.select("delivery_id", F.col("content").cast("binary"))
            content_col = F.when(
                F.col("status").isin(self.accepted, FAILED), F.col("content")
            )
            files = contents.join(broadcast_if_small(statuses, count), "delivery_id")
            self.files.append(
                batch_id, files.withColumn("content", content_col), ["status", "lot"]
            )

    def _in_lots(
        self, statuses: DataFrame, file_count: int, total_bytes: int
    ) -> DataFrame:
        """Add a ``lot`` number that increases in arrival order whenever a limit is reached."""
        max_files = self.max_files or file_count
        if file_count <= max_files and total_bytes <= self.max_bytes:
            return statuses.withColumn("lot", F.lit(0))
        accepted = (F.col("status") == self.accepted).cast("bigint")
        running_totals = OrderedGroups.of(
            statuses, [], ["arrived_at", "delivery_id"]
        ).look_back(
            files_ahead=sum_preceding(accepted),
            bytes_ahead=sum_preceding(accepted * F.col("byte_count")),
        )
        lot_expr = f"files_ahead div {max_files} + bytes_ahead div {self.max_bytes}"
        return running_totals.rows.withColumn("lot", F.expr(lot_expr))

    def _move(self, files: DataFrame, role: str) -> None:
        if role in self.folders:
            drop_folder = F.lit(
                StoragePath(self.spark, self.folders["drop"]).uri()
            ).alias("folder")
            listing = files.select("file_path", "arrived_at", "byte_count", drop_folder)
            move_files(listing, self.folders[role])


class CaptureIngestJob(FileIntake):
    """Ingests packet captures and meters their flows. Flows do not span capture files."""

    accepted = captures.PROCESSED
    ledger_counts = ("packet_count", "skipped_count")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        idle_timeout: timedelta = IDLE_TIMEOUT,
        **limits,
    ):
        super().__init__(spark, folder, **limits)
        self.idle_timeout = idle_timeout

    def deliveries_in(self, path: str) -> DataFrame:
        return read_captures(self.spark, path, streaming=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch.withColumnRenamed("capture_id", "delivery_id"), batch_id)

    def inspect(self, deliveries: DataFrame) -> DataFrame:
        return captures.inspect_captures(deliveries)

    def decide(self, inspected: DataFrame, accepted_paths: DataFrame) -> DataFrame:
        return captures.assign_capture_status(inspected, accepted_paths)

    def consume(self, file_batch: FileBatch) -> None:
        packets = captures.decode_headers(
            file_batch.files.withColumnRenamed("delivery_id", "capture_id")
        )
        # A connection is never larger than its capture, so only skewed batches can have hot keys.
        with cached(packets) if file_batch.lopsided else nullcontext():
            flows = meter_flows(
                packets, self.idle_timeout, split_hot=file_batch.lopsided
            )
            self.hand_over(
                with_flow_id(captures.format_ip_addresses(flows)), file_batch
            )

    @abstractmethod
    def hand_over(self, flows: DataFrame, file_batch: FileBatch) -> None:
        """Write the flows of a file batch to the downstream sink."""


class CaptureMeter(CaptureIngestJob):
    """Converts each capture to a flow CSV file with a header in the inbox, named after the capture.

    The inbox format has no quoting, so the capture name in ``source_file`` is URL-encoded.
    """

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str, **options):
        super().__init__(spark, folder, **options)
        self.inbox = StoragePath(spark, inbox_dir)

    def hand_over(self, flows: DataFrame, file_batch: FileBatch) -> None:
        names = file_batch.files.select(
            F.col("file_path").alias(_SOURCE_COLUMN), _csv_file_name()
        )
        joined = flows.join(
            broadcast_if_small(names, file_batch.file_count), _SOURCE_COLUMN
        )
        csv_rows = joined.withColumn(_SOURCE_COLUMN, F.url_encode(_SOURCE_COLUMN))
        write_flow_csv(csv_rows, str(self.inbox), "csv_file")

    def csv_files(self) -> DataFrame:
        """Map each processed capture to the CSV file name that identifies its flows downstream."""
        processed = self.ledger.read().filter(F.col("status") == self.accepted)
        return processed.select(
            F.col("delivery_id").alias("capture_id"),
            F.col("file_path").alias("capture_file"),
            _csv_file_name(),
        )

    def result(self) -> DataFrame:
        """Read the flows from the meter's CSV files currently in the inbox."""
        self.inbox.make_folder()
        reader = self.spark.read.options(**CSV_OUTPUT, pathGlobFilter="flows-*.csv")
        csv_rows = reader.csv(
            str(self.inbox), schema=f"{METERED_SCHEMA}, flow_id string"
        )
        return csv_rows.withColumn(_SOURCE_COLUMN, F.url_decode(_SOURCE_COLUMN))


class CapturePublisher(CaptureIngestJob):
    """Publishes flows directly to a topic, with the capture name as ``source_file``."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic, **options):
        super().__init__(spark, folder, **options)
        self.topic = topic

    def hand_over(self, flows: DataFrame, file_batch: FileBatch) -> None:
        self.topic.publish(encode_flows(flows), self.lot_name(file_batch))


class InboxIngestJob(FileIntake):
    """Ingests flow CSV files. Fields may be double-quoted if ``quoting`` is enabled."""

    accepted = inbox.PUBLISHED
    ledger_counts = ("line_count",)

    def __init__(
        self, spark: SparkSession, folder: str, quoting: bool = False, **limits
    ):
        super().__init__(spark, folder, **limits)
        self.quoting = quoting

    def deliveries_in(self, path: str) -> DataFrame:
        return watch_flow_csv(self.spark, path)

    def inspect(self, deliveries: DataFrame) -> DataFrame:
        return inbox.inspect_inbox_files(deliveries, self.quoting)

    def decide(self, inspected: DataFrame, accepted_paths: DataFrame) -> DataFrame:
        return inbox.build_inbox_ledger(inspected, accepted_paths)


class InboxPublisher(InboxIngestJob):
    """Publishes every data line as one message."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic, **options):
        super().__init__(spark, folder, **options)
        self.topic = topic

    def consume(self, file_batch: FileBatch) -> None:
        messages = inbox.build_inbox_messages(
            file_batch.files, file_batch.lopsided, self.quoting
        )
        self.topic.publish(messages, self.lot_name(file_batch))


class InboxLoader(InboxIngestJob):
    """Appends every data line to a typed flow table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: Sequence[str] = FEATURES,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self.features = features
        feature_ddl = "".join(
            f", {quoted(name)} double" for name in features if name != "protocol"
        )
        self.flows = BatchTable(
            spark,
            self.path("flows"),
            "source_file string, line_no bigint, flow_id string, src_ip string, src_port int, "
            f"dst_ip string, dst_port int, protocol int, ts timestamp{feature_ddl}, lot bigint",
        )

    def consume(self, file_batch: FileBatch) -> None:
        flows = inbox.inbox_flows(
            file_batch.files, self.features, file_batch.lopsided, self.quoting
        )
        write_atomically(
            self.flows.batch_folder(file_batch.batch_id) / f"lot={file_batch.number}",
            flows.write.parquet,
        )

    def result(self) -> DataFrame:
        return self.flows.read().drop("lot")


def _csv_file_name() -> Column:
    """Build a file name that is stable across replays and does not collide across meters."""
    stem = make_safe_stem(
        captures.stem("file_path"), "delivery_id", "arrived_at", "byte_count"
    )
    return F.concat(F.lit("flows-"), stem, F.lit(inbox.INBOX_SUFFIX)).alias("csv_file")
