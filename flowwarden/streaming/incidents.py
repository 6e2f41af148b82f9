"""Incident and post-scan attack tracking that stays exact with arbitrarily late alerts.

Session windows and stream-stream joins need a watermark, which drops late data. These jobs keep
their state in tables instead and recompute only the time ranges affected by each batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.times import MICROSECOND, micros_between
from flowwarden.operators import incidents
from flowwarden.operators.incidents import (
    ATTACK_KEYS,
    HOST_PAIR,
    INCIDENT_GAP,
    SCAN_HORIZON,
)
from flowwarden.operators.joins import skew_aware_join
from flowwarden.sources.batch_tables import CompactedTable, KeyedTable
from flowwarden.sources.storage import cached
from flowwarden.streaming.job import ForeachBatchJob
from flowwarden.streaming.neighbourhood import Neighbourhood, event_hour

_ATTACK_KEY_SCHEMA = "src_ip string, dst_ip string, predicted_class string"


class IncidentTracker(ForeachBatchJob):
    """Sessionizes alerts by host pair and attack class. A late alert may merge two incidents."""

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = INCIDENT_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.table = KeyedTable(
            spark,
            self.path("incidents"),
            f"{_ATTACK_KEY_SCHEMA}, started_at timestamp, ended_at timestamp, flow_count bigint, "
            "port_count bigint, max_confidence double, ports array<int>",
            keys=["ended_at", "started_at", *ATTACK_KEYS],
            partition=event_hour("ended_at"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with (
            cached(incidents.aggregate_alert_bursts(batch, self.gap)) as bursts,
            cached(self._reopened(bursts, batch_id)) as reopened,
        ):
            unioned = bursts.unionByName(incidents.incidents_to_bursts(reopened))
            self.table.merge(
                batch_id, incidents.merge_bursts(unioned, self.gap), removals=reopened
            )

    def _reopened(self, bursts: DataFrame, batch_id: int) -> DataFrame:
        """Return stored incidents within ``gap`` of new alerts with the same attack key."""
        # A burst is shorter than the gap, so it only affects rows within two gaps of its start.
        time_filter = Neighbourhood.of(bursts, "started_at", reach=2 * self.gap)
        stored = self.table.read(batch_id, time_filter.begins_by)
        stored = stored.filter(time_filter.overlaps("started_at", "ended_at"))
        new_bounds = bursts.groupBy(*ATTACK_KEYS).agg(
            F.min("started_at").alias("new_from"), F.max("ended_at").alias("new_until")
        )
        gap_micros = F.greatest(
            micros_between(F.col("ended_at"), F.col("new_from")),
            micros_between(F.col("new_until"), F.col("started_at")),
        )
        candidates = skew_aware_join(stored, new_bounds, ATTACK_KEYS)
        return candidates.filter(gap_micros <= self.gap // MICROSECOND).select(
            *stored.columns
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("ports")


class ScanFollowUps(ForeachBatchJob):
    """Tracks attacks within ``horizon`` after a port scan with the same source and target."""

    def __init__(
        self, spark: SparkSession, folder: str, horizon: timedelta = SCAN_HORIZON
    ):
        super().__init__(spark, folder)
        self.horizon = horizon
        self.moments = CompactedTable(
            spark,
            self.path("moments"),
            f"{_ATTACK_KEY_SCHEMA}, processed_at timestamp, flow_count bigint, period bigint",
            cluster_by="processed_at",
            partition=event_hour("processed_at"),
        )
        self.table = KeyedTable(
            spark,
            self.path("follow_ups"),
            f"{_ATTACK_KEY_SCHEMA}, period bigint, attack_count bigint, first_attack_at timestamp, "
            "last_attack_at timestamp, first_scan_at timestamp",
            keys=["period", *ATTACK_KEYS],
            partition=F.col("period"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.moments.append(
            batch_id, incidents.count_alerts_by_time(batch, self.horizon)
        )
        new_counts = self.moments.batch(batch_id)

        def filter_periods(df: DataFrame, *offsets: int) -> DataFrame:
            periods = F.explode(
                F.array(*(F.col("period") + offset for offset in offsets))
            )
            affected_keys = new_counts.select(
                *HOST_PAIR, periods.alias("period")
            ).distinct()
            return skew_aware_join(df, affected_keys, affected_keys.columns, "semi")

        # New alerts affect their own period and the next; each also depends on its previous period.
        ranges = Neighbourhood.of(new_counts, "processed_at", reach=2 * self.horizon)
        history = self.moments.read(batch_id + 1, ranges.touches).filter(
            ranges.overlaps("processed_at")
        )
        follow_ups = incidents.scan_follow_ups(
            filter_periods(history, -1, 0, 1), self.horizon
        )
        self.table.merge(batch_id, filter_periods(follow_ups, 0, 1))

    def result(self) -> DataFrame:
        return incidents.sum_follow_ups(self.table.read())
