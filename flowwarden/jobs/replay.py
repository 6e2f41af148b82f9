"""Replay recorded flows through the streaming pipeline."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.text import base_name
from flowwarden.operators.cleaning import feature_columns
from flowwarden.operators.messages import encode_flows
from flowwarden.sources.topics import Topic


def replay_flows(flows: DataFrame, topic: Topic, batch_name: str | None = None) -> None:
    """Publish labelled flows as live flow meter messages, to backfill a topic or test a detector.

    A folder topic accepts each ``batch_name`` only once, so a named replay to it is idempotent.
    """
    source_col = "source_file" if "source_file" in flows.columns else "file_name"
    replay_df = flows.withColumn("source_file", base_name(F.col(source_col)))
    topic.publish(
        encode_flows(replay_df, feature_columns(flows)),
        batch_name or f"replay-{uuid4()}",
    )
