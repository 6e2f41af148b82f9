"""Streaming job that updates the monitored service's counters from its request stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowwarden.operators import service
from flowwarden.sources.batch_tables import BatchTable
from flowwarden.sources.storage import cached
from flowwarden.streaming.copies import deduplicate_stream
from flowwarden.streaming.job import DEFAULT_TRIGGER, UpsertJob

_INITIAL_BATCH_ID = -1


class RequestCounters(UpsertJob):
    """Maintain a table of counters, incremented once per distinct request.

    The ``initial`` counters seed the table on the job's first run and are ignored on restart.
    """

    schema = service.COUNTER_SCHEMA
    keys = ("counter_name",)

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        super().__init__(spark, folder)
        self.initial = initial
        self.opening = BatchTable(spark, self.path("opening"), self.schema)

    def start(
        self, stream_df: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        self.opening.append(_INITIAL_BATCH_ID, service.seed_counters(self.initial))
        self.table.merge(_INITIAL_BATCH_ID, self.opening.read())
        return super().start(stream_df, trigger)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return service.sum_counters(
            deduplicate_stream(
                service.extract_counter_increments(stream_df), ["request_id"]
            )
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        # The state holds cumulative totals, so add them to the initial values, not the current ones.
        with cached(updates_df) as totals_df:
            initial_df = self.opening.read().join(totals_df, "counter_name", "semi")
            super().upsert(service.merge_counters(totals_df, initial_df), batch_id)
