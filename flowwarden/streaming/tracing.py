"""Trace each capture through the three services using the output each one has written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.messages import project_payload
from flowwarden.streaming.detection import Detector
from flowwarden.streaming.intake import CaptureMeter, InboxPublisher


def trace_captures(
    meter: CaptureMeter,
    publisher: InboxPublisher,
    messages: DataFrame,
    detector: Detector,
) -> DataFrame:
    """Return each processed capture with its ``csv_file`` and its row count at every stage.

    ``flow_count`` is the number of data lines in the file when it was ingested from the inbox,
    and ``messages`` is the content of the topic. Once the services have caught up, the flow,
    message and prediction counts are equal; a lower count shows where rows are pending or lost.
    """
    stages = {
        "message_count": project_payload(messages, []).select("fields.source_file"),
        "prediction_count": detector.predictions.result(),
        "attack_count": detector.attacks.result(),
    }
    combined_df = publisher.ledger.read().selectExpr(
        "file_path AS csv_file", "line_count AS flow_count"
    )
    for name, stage_df in stages.items():
        indicator_df = stage_df.select(
            F.col("source_file").alias("csv_file"), F.lit(1).alias(name)
        )
        combined_df = combined_df.unionByName(indicator_df, allowMissingColumns=True)
    count_cols = ["flow_count", *stages]
    counts_df = combined_df.groupBy("csv_file").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    traced_df = (
        meter.csv_files().join(counts_df, "csv_file", "left").fillna(0, count_cols)
    )
    return traced_df.select("capture_id", "capture_file", "csv_file", *count_cols)
