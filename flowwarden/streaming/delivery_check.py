"""End-to-end reconciliation of the messages published to and consumed from a topic."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators.inbox import PUBLISHED
from flowwarden.operators.messages import project_payload
from flowwarden.sources.batch_tables import CompactedTable, write_atomically
from flowwarden.sources.storage import StoragePath
from flowwarden.sources.topics import DEFAULT_BATCH_CAP, Topic
from flowwarden.streaming.intake import InboxPublisher
from flowwarden.streaming.job import ForeachBatchJob

# Below this many messages, the overhead of an extra task and its shuffle outweighs the counting.
_MESSAGES_PER_TASK = 25_000


class TopicMessageCounter(ForeachBatchJob):
    """Counts consumed messages per source file.

    Each batch appends its own counts, which are summed on read. A stateful aggregation would cost
    a task and a commit for every state partition, regardless of batch size.
    """

    schema = "source_file string, consumed_count bigint"

    def __init__(
        self, spark: SparkSession, folder: str, max_messages: int | None = None
    ):
        super().__init__(spark, folder)
        self.max_messages = max_messages
        self.counts = CompactedTable(
            spark, self.path("counts"), self.schema, "source_file"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.max_messages:
            batch = batch.coalesce(math.ceil(self.max_messages / _MESSAGES_PER_TASK))
        source_files = project_payload(batch, []).select("fields.source_file")
        counts = source_files.groupBy("source_file").agg(
            F.count("*").alias("consumed_count")
        )
        self.counts.append(batch_id, counts)

    def result(self) -> DataFrame:
        total = F.sum("consumed_count").alias("consumed_count")
        return self.counts.read().groupBy("source_file").agg(total)


def check_delivery(
    deliveries: DataFrame,
    topic: Topic,
    folder: str,
    max_messages: int | None = DEFAULT_BATCH_CAP,
) -> DataFrame:
    """Publish inbox files, consume the topic from the beginning, and reconcile counts per file.

    Consumers silently skip lost data and publishers may send a batch twice. These cases are
    reported as ``lost_count`` and ``surplus_count``. Messages already in the topic before the
    first run with this ``folder`` are excluded.
    """
    spark = deliveries.sparkSession
    consumer = TopicMessageCounter(spark, f"{folder}/consumer", max_messages)
    messages = topic.subscribe(max_messages)
    baseline_path = StoragePath(spark, f"{folder}/earlier")
    write_atomically(
        baseline_path, lambda path: consumer.catch_up(messages).write.parquet(path)
    )
    ledger = InboxPublisher(spark, f"{folder}/publisher", topic).catch_up(deliveries)
    baseline_counts = spark.read.schema(consumer.schema).parquet(str(baseline_path))
    consumed_counts = (
        consumer.catch_up(messages)
        .union(baseline_counts.withColumn("consumed_count", -F.col("consumed_count")))
        .groupBy("source_file")
        .agg(F.sum("consumed_count").alias("consumed_count"))
    )
    return (
        ledger.filter(F.col("status") == PUBLISHED)
        .selectExpr("file_path AS source_file", "line_count AS published_count")
        .join(consumed_counts, "source_file", "left")
        .fillna({"consumed_count": 0})
        .selectExpr(
            "*",
            "greatest(published_count - consumed_count, 0) AS lost_count",
            "greatest(consumed_count - published_count, 0) AS surplus_count",
        )
    )
