"""Append-only log of the events posted to the monitored service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators.service import EVENT_SCHEMA, extract_posted_events
from flowwarden.sources.storage import StoragePath


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all events logged so far."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def append_events(requests: DataFrame, path: str) -> None:
    """Append the posted events that are not in the log yet, creating the log if needed.

    The append is idempotent: existing files are never modified, and a rerun or a retry after a
    failure adds only the missing events. Concurrent writers are not supported.
    """
    spark = requests.sparkSession
    events = extract_posted_events(requests)
    StoragePath(spark, path).make_folder()
    # IDs increase over time, so filtering on their range lets the scan skip most of a large log.
    min_id, max_id = events.agg(F.min("id"), F.max("id")).first()
    existing_ids = (
        read_event_log(spark, path)
        .filter(F.col("id").between(min_id, max_id))
        .select("id")
    )
    events.distinct().join(existing_ids, "id", "anti").write.parquet(
        path, mode="append"
    )
