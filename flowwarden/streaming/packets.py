"""Streaming jobs over packet headers: flow assembly and heavy hitter detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.times import MICROSECOND, micros_between
from flowwarden.operators.flows import (
    CONNECTION_KEY_COLUMNS,
    IDLE_TIMEOUT,
    sessionize_packets,
    five_tuple,
    normalize_endpoints,
)
from flowwarden.operators.joins import skew_aware_join
from flowwarden.schema import PACKET_SCHEMA
from flowwarden.sources.batch_tables import CompactedTable, KeyedTable, SnapshotTable
from flowwarden.sources.storage import cached
from flowwarden.sources.tables import create_small_df
from flowwarden.streaming.job import ForeachBatchJob
from flowwarden.streaming.neighbourhood import Neighbourhood, event_hour

_SENSOR_CONNECTION_KEYS = ["sensor", *CONNECTION_KEY_COLUMNS]
_PACKET_ORDER = ["ts", "source_file", "packet_no"]
_VOLUME_COLUMNS = ("low_packets", "high_packets", "low_bytes", "high_bytes")


class SensorFlowAssembler(ForeachBatchJob):
    """Assembles flows per sensor across capture files, regardless of packet arrival order.

    Each batch reopens only the stored flows within the idle timeout of its packets. A flow that
    the new packets only extend is merged as one pre-aggregated row, so a long transfer has a
    constant cost per batch. A late packet may split a flow or reverse its direction, so such a
    flow is rebuilt from its stored packets, which are partitioned by hour to allow partition
    pruning. ``table_options`` are passed to both tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        idle_timeout: timedelta = IDLE_TIMEOUT,
        **table_options,
    ):
        super().__init__(spark, folder)
        self.idle_timeout = idle_timeout
        self.packets = CompactedTable(
            spark,
            self.path("packets"),
            PACKET_SCHEMA,
            "ts",
            event_hour("ts"),
            **table_options,
        )
        self.table = KeyedTable(
            spark,
            self.path("flows"),
            "sensor string, protocol int, low_ip string, low_port int, high_ip string, "
            "high_port int, ts timestamp, source_file string, packet_no bigint, from_low boolean, "
            "last_ts timestamp, "
            "last_packet struct<ts: timestamp, source_file: string, packet_no: bigint>, "
            "tcp_flags int, low_packets bigint, high_packets bigint, low_bytes bigint, "
            "high_bytes bigint, file_count bigint, greatest_file string",
            keys=["last_ts", "ts", "source_file", "packet_no"],
            partition=event_hour("last_ts"),
            **table_options,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.packets.append(batch_id, batch)
        new_packets = normalize_endpoints(self.packets.batch(batch_id))
        with cached(self._reopened(new_packets, batch_id)) as reopened:
            packets = self._with_packets_of(
                new_packets, reopened.filter("NOT continued"), batch_id
            )
            partial_flows = _packets_to_partial_flows(packets).unionByName(
                reopened.filter("continued").drop("continued"), allowMissingColumns=True
            )
            self.table.merge(batch_id, self._assemble(partial_flows), removals=reopened)

    def _reopened(self, new_packets: DataFrame, batch_id: int) -> DataFrame:
        """Return stored flows within the idle timeout of new packets, with a ``continued`` flag.

        The flag is true only if all new packets of the connection are later and come from later
        files, so that none falls inside a stored flow and no file is counted twice.
        """
        ranges = Neighbourhood.of(new_packets, "ts", reach=self.idle_timeout)
        stored = self.table.read(batch_id, ranges.begins_by).filter(
            ranges.overlaps("ts", "last_ts")
        )
        new_bounds = new_packets.groupBy(*_SENSOR_CONNECTION_KEYS).agg(
            F.min("ts").alias("new_from"),
            F.max("ts").alias("new_until"),
            F.min("source_file").alias("least_new_file"),
        )
        gap_micros = F.greatest(
            micros_between(F.col("last_ts"), F.col("new_from")),
            micros_between(F.col("new_until"), F.col("ts")),
        )
        affected = skew_aware_join(stored, new_bounds, _SENSOR_CONNECTION_KEYS).filter(
            gap_micros <= self.idle_timeout // MICROSECOND
        )
        flags = affected.groupBy(*_SENSOR_CONNECTION_KEYS).agg(
            F.expr(
                "bool_and(last_ts <= new_from AND greatest_file < least_new_file) AS continued"
            )
        )
        return skew_aware_join(
            affected.select(*stored.columns), flags, _SENSOR_CONNECTION_KEYS
        )

    def _with_packets_of(
        self, new_packets: DataFrame, flows: DataFrame, batch_id: int
    ) -> DataFrame:
        """Union in the stored packets of ``flows``, which must be consecutive per connection."""
        ranges = Neighbourhood.of(flows, "ts", timedelta(0), until="last_ts")
        if not ranges.stretches:
            return new_packets
        packets = self.packets.read(batch_id, ranges.touches).filter(
            ranges.overlaps("ts")
        )
        bounds = flows.groupBy(*_SENSOR_CONNECTION_KEYS).agg(
            F.min(F.struct(*_PACKET_ORDER)).alias("first"),
            F.max("last_packet").alias("last"),
        )
        in_bounds = F.struct(*_PACKET_ORDER).between(F.col("first"), F.col("last"))
        candidates = skew_aware_join(
            normalize_endpoints(packets), bounds, _SENSOR_CONNECTION_KEYS
        )
        return new_packets.unionByName(
            candidates.filter(in_bounds).select(*new_packets.columns)
        )

    def _assemble(self, partial_flows: DataFrame) -> DataFrame:
        sessionized = sessionize_packets(
            partial_flows, "sensor", _PACKET_ORDER, self.idle_timeout, "last_ts"
        )
        first_cols = [
            F.col(f"first.{name}").alias(name) for name in (*_PACKET_ORDER, "from_low")
        ]
        return sessionized.groupBy(*_SENSOR_CONNECTION_KEYS, *first_cols).agg(
            F.max("last_ts").alias("last_ts"),
            F.max("last_packet").alias("last_packet"),
            F.bit_or("tcp_flags").alias("tcp_flags"),
            *(F.sum(name).alias(name) for name in _VOLUME_COLUMNS),
            (F.zeroifnull(F.sum("file_count")) + F.count_distinct("new_file")).alias(
                "file_count"
            ),
            F.max("greatest_file").alias("greatest_file"),
        )

    def result(self) -> DataFrame:
        volume_exprs = (
            f"if(from_low, {side}_{unit}, {other_side}_{unit}) AS {direction}_{unit}"
            for unit in ("packets", "bytes")
            for direction, side, other_side in (
                ("fwd", "low", "high"),
                ("bwd", "high", "low"),
            )
        )
        return self.table.read().select(
            F.col("source_file").alias("first_file"),
            F.col("packet_no").alias("first_packet_no"),
            "sensor",
            *five_tuple("from_low"),
            "ts",
            micros_between(F.col("ts"), F.col("last_ts")).alias("flow_duration"),
            *map(F.expr, volume_exprs),
            "file_count",
        )


def _packets_to_partial_flows(packets: DataFrame) -> DataFrame:
    """Convert each packet to a single-packet flow that can be unioned with stored flows."""
    return packets.selectExpr(
        *_SENSOR_CONNECTION_KEYS,
        *_PACKET_ORDER,
        "from_low",
        "ts AS last_ts",
        f"struct({', '.join(_PACKET_ORDER)}) AS last_packet",
        "tcp_flags",
        "if(from_low, 1L, 0L) AS low_packets",
        "if(from_low, 0L, 1L) AS high_packets",
        "if(from_low, payload_len, 0L) AS low_bytes",
        "if(from_low, 0L, payload_len) AS high_bytes",
        "source_file AS greatest_file",
        "source_file AS new_file",
    )


class HeavyHitterDestinations(ForeachBatchJob):
    """Finds the addresses that receive at least ``min_share`` of all packets, using bounded state.

    Between batches only ``counters`` rows are kept: a Misra-Gries summary, merged with each
    batch's exact counts as in Agarwal et al., "Mergeable Summaries" (2012). Estimates never
    overcount, and undercount by at most ``total_packets / (counters + 1)``.
    """

    SCHEMA = "dst_ip string, packet_estimate bigint, total_packets bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_share: float = 0.01,
        counters: int = 1_000,
    ):
        super().__init__(spark, folder)
        if min_share * (counters + 1) <= 1:
            raise ValueError(f"{counters} counters cannot find a share of {min_share}")
        self.share = min_share
        self.counters = counters
        self.summary = SnapshotTable(spark, self.path("summary"), self.SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_summary = self.summary.read(before=batch_id)
        with cached(
            batch.groupBy("dst_ip").agg(F.count("*").alias("packet_estimate"))
        ) as counts:
            total = (
                counts.agg(F.sum("packet_estimate").alias("packets"))
                .union(previous_summary.agg(F.max("total_packets")))
                .agg(F.sum("packets"))
                .first()[0]
            )
            top_counts = (
                counts.union(previous_summary.drop("total_packets"))
                .groupBy("dst_ip")
                .agg(F.sum("packet_estimate").alias("packets"))
                .orderBy(F.desc("packets"), "dst_ip")
                .take(self.counters + 1)
            )
        # Subtract the largest evicted count. Lower-ranked counts would drop to zero or below, so
        # they need not be collected.
        decrement = top_counts.pop().packets if len(top_counts) > self.counters else 0
        rows = [(dst_ip, packets - decrement, total) for dst_ip, packets in top_counts]
        self.summary.replace(batch_id, create_small_df(self.spark, rows, self.SCHEMA))

    def result(self) -> DataFrame:
        min_estimate = F.col("total_packets") * (self.share - 1 / (self.counters + 1))
        return self.summary.read().filter(F.col("packet_estimate") >= min_estimate)
