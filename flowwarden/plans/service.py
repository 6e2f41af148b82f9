"""Plans for the monitored service's event log and request counters."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs.event_log import append_events, read_event_log
from flowwarden.operators import service
from flowwarden.sources.storage import make_unique_path
from flowwarden.sources.tables import read_table, stream_table
from flowwarden.streaming.counters import RequestCounters


def append_api_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the posted events to a new event log and read it back."""
    path = make_unique_path(spark, "event-log")
    append_events(read_table(spark, data_dir, "api_requests"), path)
    return read_event_log(spark, path)


def latest_api_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent events."""
    return service.get_latest_events(
        service.extract_posted_events(read_table(spark, data_dir, "api_requests"))
    )


def upsert_api_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed request counts into a copy of the counters and list them by name."""
    initial_counters_df = read_table(spark, data_dir, "api_counters")
    job = RequestCounters(
        spark, make_unique_path(spark, "counters"), initial_counters_df
    )
    return service.list_counters(
        job.catch_up(stream_table(spark, data_dir, "api_requests"))
    )
