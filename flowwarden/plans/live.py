"""End-to-end plans for the live detection pipeline."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs.evidence import export_evidence
from flowwarden.jobs.training import train_and_evaluate
from flowwarden.models.bundle import load_model_bundle
from flowwarden.models.scoring import Classifier
from flowwarden.models.stored import load_stored_models
from flowwarden.plans.flows import read_labelled_flows
from flowwarden.plans.messages import get_max_batch_size, create_rate_limited_topic
from flowwarden.plans.scoring import read_forest
from flowwarden.sources.storage import make_unique_path
from flowwarden.sources.tables import (
    read_table,
    read_taxonomy,
    stream_deliveries,
    stream_table,
)
from flowwarden.streaming.detection import Detector, run_files_to_alerts
from flowwarden.streaming.intake import CaptureMeter, CapturePublisher, InboxPublisher
from flowwarden.streaming.job import AVAILABLE_NOW, await_all
from flowwarden.streaming.messages import ShadowComparison
from flowwarden.streaming.tracing import trace_captures


def _run_detector(spark: SparkSession, data_dir: str, model: Classifier) -> DataFrame:
    if max_batch_size := get_max_batch_size(spark):
        # Table files can hold any number of messages, so enforcing the batch size needs a topic.
        topic = create_rate_limited_topic(spark)
        recorded_df = read_table(spark, data_dir, "flow_messages")
        topic.publish(recorded_df.withColumnRenamed("payload", "message"), "recorded")
        messages = topic.subscribe(max_batch_size)
    else:
        messages = stream_table(spark, data_dir, "flow_messages", spread=True)
    detector = Detector(spark, make_unique_path(spark, "detector"), model)
    detector.run(messages, AVAILABLE_NOW)
    return detector.predictions.result().drop("msg_partition", "model_name")


def _run_alert_pipeline(
    spark: SparkSession,
    data_dir: str,
    table: str,
    publisher_cls: type[CapturePublisher | InboxPublisher],
) -> DataFrame:
    publisher = publisher_cls(
        spark, make_unique_path(spark, "publisher"), create_rate_limited_topic(spark)
    )
    detector = Detector(
        spark, make_unique_path(spark, "detector"), read_forest(spark, data_dir)
    )
    file_stream = stream_deliveries(spark, data_dir, table)
    run_files_to_alerts(
        file_stream, publisher, detector, AVAILABLE_NOW, get_max_batch_size(spark)
    )
    return detector.attack_summary.result()


def live_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector on the topic with the saved random forest and return its prediction log."""
    return _run_detector(spark, data_dir, read_forest(spark, data_dir))


def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then reload it from its bundle and run the detector."""
    bundle_path = make_unique_path(spark, "forest")
    taxonomy = read_taxonomy(spark, data_dir)
    train_and_evaluate(
        read_labelled_flows(spark, data_dir), taxonomy=taxonomy, bundle_path=bundle_path
    )
    return _run_detector(spark, data_dir, load_model_bundle(spark, bundle_path))


def capture_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and score flows from incoming captures, and count attacks per file and host pair."""
    return _run_alert_pipeline(spark, data_dir, "captures", CapturePublisher)


def inbox_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and score incoming flow files, and count attacks per file and host pair."""
    return _run_alert_pipeline(spark, data_dir, "inbox_files", InboxPublisher)


def trace_alerts_to_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flow meter, publisher and detector in sequence, and trace each capture's lineage."""
    inbox_dir = make_unique_path(spark, "inbox")
    topic = create_rate_limited_topic(spark)
    meter = CaptureMeter(spark, make_unique_path(spark, "meter"), inbox_dir)
    await_all(
        [meter.start(stream_deliveries(spark, data_dir, "captures"), AVAILABLE_NOW)]
    )
    publisher = InboxPublisher(spark, make_unique_path(spark, "publisher"), topic)
    await_all([publisher.watch(inbox_dir, AVAILABLE_NOW)])
    detector = Detector(
        spark, make_unique_path(spark, "detector"), read_forest(spark, data_dir)
    )
    detector.run(topic.subscribe(get_max_batch_size(spark)), AVAILABLE_NOW)
    return trace_captures(meter, publisher, topic.read(), detector)


def export_alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a small capture per attack the saved random forest detects; return file metadata."""
    captures = read_table(spark, data_dir, "captures")
    forest = read_forest(spark, data_dir)
    manifest_df = export_evidence(
        spark, captures, forest, make_unique_path(spark, "evidence")
    )
    return manifest_df.drop("evidence_file")


def shadow_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linear model in shadow mode and count its (dis)agreements with the random forest."""
    models = load_stored_models(spark, data_dir)
    job = ShadowComparison(
        spark, make_unique_path(spark, "shadow"), [models["forest"], models["linear"]]
    )
    return job.catch_up(stream_table(spark, data_dir, "flow_messages", spread=True))
