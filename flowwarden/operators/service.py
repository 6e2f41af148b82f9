"""Derive events and counters from the monitored web service's requests.

Requests may be delivered more than once; duplicates share the same ``request_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.ordered import OrderedGroups, sum_preceding
from flowwarden.operators.ranking import top_rows
from flowwarden.sources.tables import TABLE_SCHEMAS, create_small_df

# Default values the service records for fields missing from a posted event.
EVENT_DEFAULTS = {
    "event_type": "generic_event",
    "event_source": "unknown",
    "message": "No message",
}
EVENT_SCHEMA = "id bigint, event_type string, event_source string, message string, created_at timestamp"
COUNTER_SCHEMA = TABLE_SCHEMAS["api_counters"]
SEEDED_COUNTER = "requests"


def extract_posted_events(requests: DataFrame) -> DataFrame:
    """Extract posted events from requests, filling nulls with defaults. Duplicates are kept."""
    post_requests_df = requests.filter(F.col("posted").isNotNull())
    events_df = post_requests_df.selectExpr(
        "request_id AS id", "posted.*", "received_at AS created_at"
    )
    return events_df.fillna(EVENT_DEFAULTS)


def get_latest_events(events: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` latest events after deduplication, breaking ties by highest ID."""
    sort_order = [F.desc_nulls_last("created_at"), F.desc("id")]
    # Shuffle only IDs and timestamps, then fetch the large text columns for just the top n events.
    top_keys_df = (
        events.select("created_at", "id").distinct().orderBy(*sort_order).limit(n)
    )
    latest_df = events.join(
        F.broadcast(top_keys_df.select("id")), "id", "semi"
    ).distinct()
    return top_rows(latest_df, sort_order, n).select("position", *events.columns)


def extract_counter_increments(requests: DataFrame) -> DataFrame:
    """Map each request that updates a counter to an increment of 1, keeping its ``request_id``."""
    return requests.filter(F.col("counter_name").isNotNull()).selectExpr(
        "request_id", "counter_name", "1L AS counter_value", "received_at AS updated_at"
    )


def sum_counters(increments: DataFrame) -> DataFrame:
    """Sum the increments per counter name and keep the latest update time."""
    return increments.groupBy("counter_name").agg(
        F.sum("counter_value").alias("counter_value"),
        F.max("updated_at").alias("updated_at"),
    )


def merge_counters(counters: DataFrame, increments: DataFrame) -> DataFrame:
    """Add increments to the counters. New counters start from 0."""
    return sum_counters(counters.unionByName(increments.select(*counters.columns)))


def seed_counters(counters: DataFrame, name: str = SEEDED_COUNTER) -> DataFrame:
    """Initialize the named counter to 0 if it does not already exist."""
    seed_df = create_small_df(counters.sparkSession, [(name, 0, None)], COUNTER_SCHEMA)
    return merge_counters(counters, seed_df)


def list_counters(counters: DataFrame) -> DataFrame:
    """Return the counters sorted by name, with a 1-based ``position``."""
    ranked = OrderedGroups.of(counters, [], ["counter_name"]).look_back(
        ahead=sum_preceding(F.lit(1))
    )
    numbered_df = ranked.rows.selectExpr(
        *counters.columns, "int(ahead + 1) AS position"
    )
    return numbered_df.orderBy("position")
