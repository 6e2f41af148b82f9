"""Plans for ingesting the flow inbox and for publishing to and monitoring the flow topic."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.numbers import number_text
from flowwarden.jobs.replay import replay_flows
from flowwarden.models.stored import read_model_bundles
from flowwarden.operators import inbox, topic_health
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.messages import decode_messages, with_message_stats
from flowwarden.plans.flows import read_labelled_flows
from flowwarden.schema import HEADERS
from flowwarden.sources.storage import make_unique_path, materialize
from flowwarden.sources.tables import read_table, stream_deliveries, stream_table
from flowwarden.sources.topics import (
    DEFAULT_BATCH_CAP,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
)
from flowwarden.streaming.delivery_check import check_delivery
from flowwarden.streaming.intake import InboxLoader, InboxPublisher
from flowwarden.streaming.messages import MessageValidator, MessageDeduplicator

_FILES_PER_BATCH = 8


def get_max_batch_size(spark: SparkSession) -> int:
    """The most messages that plans consume at once: ``spark.flowwarden.batchCap``, 0 for all."""
    return int(spark.conf.get("spark.flowwarden.batchCap", str(DEFAULT_BATCH_CAP)))


def create_temp_topic(spark: SparkSession, *tag_columns: str) -> FolderTopic:
    """Create a file-backed flow topic for a single run, to be read without a batch size limit."""
    return FolderTopic(spark, make_unique_path(spark, "topic"), 0, tag_columns)


def create_rate_limited_topic(spark: SparkSession) -> FolderTopic:
    """Create a temporary file-backed topic for consumers limited by `get_max_batch_size`."""
    messages_per_file = math.ceil(get_max_batch_size(spark) / _FILES_PER_BATCH)
    return FolderTopic(spark, make_unique_path(spark, "topic"), messages_per_file)


def _build_inbox_ledger(deliveries: DataFrame) -> DataFrame:
    return inbox.build_inbox_ledger(materialize(inbox.inspect_inbox_files(deliveries)))


def inbox_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the processing status of every file delivered to the flow inbox."""
    ledger_df = _build_inbox_ledger(read_table(spark, data_dir, "inbox_files"))
    return ledger_df.select("delivery_id", "file_path", "status", "line_count")


def infer_inbox_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types across the published inbox files, whose headers differ."""
    deliveries = read_table(spark, data_dir, "inbox_files", spread=True)
    published_df = _build_inbox_ledger(deliveries).filter(
        F.col("status") == inbox.PUBLISHED
    )
    published_ids_df = broadcast_if_small(
        published_df.select("delivery_id"), published_df.count()
    )
    return inbox.infer_columns(deliveries.join(published_ids_df, "delivery_id", "semi"))


def ingest_inbox_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox into one typed flow table."""
    loader = InboxLoader(spark, make_unique_path(spark, "inbox-loader"))
    return loader.catch_up(stream_deliveries(spark, data_dir, "inbox_files"))


def publish_flow_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each inbox line once and return the resulting messages with their statistics."""
    topic = create_temp_topic(spark, "source_file string", "line_no bigint")
    publisher = InboxPublisher(spark, make_unique_path(spark, "inbox-publisher"), topic)
    publisher.catch_up(stream_deliveries(spark, data_dir, "inbox_files"))
    return with_message_stats(topic.read()).select(
        "source_file",
        "line_no",
        "key_count",
        "null_count",
        F.col("data")[HEADERS["flow_id"]].alias("flow_id"),
        number_text(F.col("data")[HEADERS["flow_bytes_s"]]).alias("flow_bytes_s"),
        "message",
    )


def broker_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inbox to the flow topic and report the messages consumed per file.

    Uses the topic ``spark.flowwarden.topic`` on the Kafka brokers in ``spark.flowwarden.brokers``.
    If no brokers are configured, it falls back to a file-backed topic, which does not verify Kafka
    delivery. The ``transport`` column records which was used.
    """
    brokers = spark.conf.get("spark.flowwarden.brokers", None)
    topic_name = spark.conf.get("spark.flowwarden.topic", DEFAULT_TOPIC)
    report_df = check_delivery(
        stream_deliveries(spark, data_dir, "inbox_files"),
        (
            KafkaTopic(spark, brokers, topic_name)
            if brokers
            else create_rate_limited_topic(spark)
        ),
        make_unique_path(spark, "delivery-check"),
        get_max_batch_size(spark),
    )
    return report_df.withColumn("transport", F.lit("kafka" if brokers else "folder"))


def replay_flows_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the historical labelled flows as live messages and return the topic's contents."""
    topic = create_temp_topic(
        spark, "id bigint", "source_file string", "null_count int"
    )
    replay_flows(read_labelled_flows(spark, data_dir, spread=True), topic)
    return topic.read().selectExpr(
        "id", "source_file", "null_count", "string(payload) AS message"
    )


def decode_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the topic into a typed flow record."""
    messages = read_table(spark, data_dir, "flow_messages", spread=True)
    return decode_messages(messages).drop("sent_at", "payload")


def validate_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages with missing or invalid values for the random forest's features."""
    feature_names = read_model_bundles(spark, data_dir)["forest"].feature_names
    validator = MessageValidator(
        spark, make_unique_path(spark, "message-gate"), feature_names
    )
    quarantined_df = validator.catch_up(
        stream_table(spark, data_dir, "flow_messages", spread=True)
    )
    return quarantined_df.drop("sent_at", "payload")


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by payload and count the duplicates per source file."""
    job = MessageDeduplicator(spark, make_unique_path(spark, "resent-filter"))
    return job.catch_up(stream_table(spark, data_dir, "flow_messages", spread=True))


def message_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys to detect schema drift: columns a meter renamed, dropped or added."""
    return topic_health.profile_message_keys(
        read_table(spark, data_dir, "flow_messages", spread=True)
    )


def publish_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from a flow's first packet to its publish time, per source file."""
    return topic_health.compute_publish_lag(
        read_table(spark, data_dir, "flow_messages", spread=True)
    )


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic, which the detector silently skips."""
    return topic_health.find_offset_gaps(read_table(spark, data_dir, "flow_messages"))
