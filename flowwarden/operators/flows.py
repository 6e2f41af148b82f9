"""Flow meter: sessionize packets into bidirectional flows and compute per-flow features.

Packets belong to the same connection if they have the same scope (capture file or sensor),
protocol and unordered pair of endpoints. A connection starts a new flow after a gap longer than
the idle timeout or after an RST packet; FIN does not end a flow. The first packet of a flow
defines the forward direction.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.times import MICROSECOND, micros_between
from flowwarden.operators.ordered import OrderedGroups
from flowwarden.schema import (
    FIVE_TUPLE,
    FLOW_COLUMNS,
    RATES,
    STATISTICS,
    TCP,
    TCP_FLAGS,
)

IDLE_TIMEOUT = timedelta(seconds=120)
CONNECTION_KEY_COLUMNS = ("protocol", "low_ip", "low_port", "high_ip", "high_port")

METERED_SCHEMA = "source_file string, first_packet_no bigint, " + ", ".join(
    f"{name} {'double' if name in RATES else dtype}"
    for name, _, dtype in FLOW_COLUMNS
    if name in (*FIVE_TUPLE, "ts", *STATISTICS)
)


def has_flag(name: str) -> Column:
    """Return whether a packet has the given TCP flag set."""
    return F.expr(f"tcp_flags & {TCP_FLAGS[name]} != 0")


def normalize_endpoints(df: DataFrame) -> DataFrame:
    """Replace source and destination with low and high endpoints and a ``from_low`` flag."""
    from_low = F.expr("src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)")
    endpoints = {
        f"{side}_{field}": F.expr(f"if(from_low, {first}_{field}, {second}_{field})")
        for side, first, second in (("low", "src", "dst"), ("high", "dst", "src"))
        for field in ("ip", "port")
    }
    normalized = df.withColumn("from_low", from_low).withColumns(endpoints)
    return normalized.drop("src_ip", "src_port", "dst_ip", "dst_port")


def five_tuple(from_low_col: str) -> list[Column]:
    """Return the five-tuple columns; the low endpoint is the source if ``from_low_col`` is true."""
    endpoints = [
        F.expr(
            f"if({from_low_col}, {first}_{field}, {second}_{field}) AS {side}_{field}"
        )
        for side, first, second in (("src", "low", "high"), ("dst", "high", "low"))
        for field in ("ip", "port")
    ]
    return [*endpoints, F.col("protocol")]


def sessionize_packets(
    packets: DataFrame,
    scope_col: str,
    order_by: Sequence[str],
    idle_timeout: timedelta = IDLE_TIMEOUT,
    end_time_col: str = "ts",
    split_hot: bool = True,
) -> DataFrame:
    """Sessionize normalized packets, adding ``position``, ``gap``, ``first`` and ``is_forward``.

    ``first`` holds the ``order_by`` columns and ``from_low`` of the flow's first packet. ``gap`` is
    the microseconds since the flow's previous packet. A row may also represent consecutive packets
    known to be in one flow; ``end_time_col`` then names the timestamp of the last of them.
    """
    end_fields = F.col(end_time_col).alias("end"), has_flag("rst").alias("reset")

    def is_same_flow(previous: Column, current: Column) -> Column:
        idle_micros = micros_between(previous["end"], current["ts"])
        return (idle_micros <= idle_timeout // MICROSECOND) & ~previous["reset"]

    connections = OrderedGroups.of(
        packets, [scope_col, *CONNECTION_KEY_COLUMNS], order_by, split_hot
    )
    sessionized = connections.runs(
        F.struct(*order_by, "from_low", *end_fields), is_same_flow
    )
    derived_cols = {
        "gap": micros_between(F.col("previous.end"), F.col("ts")),
        "is_forward": F.expr("from_low = first.from_low"),
    }
    return sessionized.withColumns(derived_cols).drop("previous")


def assemble_flows(
    packets: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT, split_hot: bool = True
) -> DataFrame:
    """Assign every packet to a flow within its capture file.

    Adds ``first_packet_no``, which identifies the flow together with ``source_file``, the packet's
    1-based ``position``, ``is_forward`` and ``gap``. Endpoints come from `normalize_endpoints`.
    """
    normalized = normalize_endpoints(packets)
    order_by = ["ts", "packet_no"]
    sessionized = sessionize_packets(
        normalized, "source_file", order_by, idle_timeout, split_hot=split_hot
    )
    first_cols = {
        "first_packet_no": F.col("first.packet_no"),
        "opened_low": F.col("first.from_low"),
    }
    return sessionized.withColumns(first_cols).drop("first")


def _aggregate_per_flow(flow_packets: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate assembled packets per flow, reusing the shuffle from flow assembly."""
    flows = flow_packets.groupBy(
        "source_file", *CONNECTION_KEY_COLUMNS, "first_packet_no", "opened_low"
    )
    aggregated = flows.agg(F.struct(*aggregates).alias("measures"))
    return aggregated.select(
        "source_file", "first_packet_no", *five_tuple("opened_low"), "measures.*"
    )


def _summary_stats(column: str, prefix: str) -> list[Column]:
    """Return min, max, mean and sample standard deviation, each 0 if there are too few values."""
    agg_funcs = {"min": F.min, "max": F.max, "mean": F.avg, "std": F.stddev_samp}
    return [
        F.zeroifnull(fn(column)).alias(f"{prefix}_{name}")
        for name, fn in agg_funcs.items()
    ]


def compute_flow_features(flow_packets: DataFrame) -> DataFrame:
    """Return one row per flow with its first packet's identity columns and the model features.

    Lengths are payload lengths, and inter-arrival times cover both directions. Rates are null for
    zero-duration flows.
    """
    flows = _aggregate_per_flow(
        flow_packets,
        F.min("ts").alias("ts"),
        micros_between(F.min("ts"), F.max("ts")).alias("flow_duration"),
        F.expr("int(count_if(is_forward)) AS fwd_packets"),
        F.expr("int(count_if(NOT is_forward)) AS bwd_packets"),
        F.expr("sum(if(is_forward, payload_len, 0)) AS fwd_bytes"),
        F.expr("sum(if(is_forward, 0, payload_len)) AS bwd_bytes"),
        *_summary_stats("payload_len", "packet_length"),
        *_summary_stats("gap", "flow_iat"),
        *(
            F.count_if(has_flag(flag)).cast("int").alias(f"{flag}_flag_count")
            for flag in TCP_FLAGS
        ),
    )

    def rate_per_second(unit: str) -> Column:
        return F.expr(
            f"try_divide((bigint(fwd_{unit}) + bwd_{unit}) * 1e6, flow_duration)"
        )

    derived_cols = {
        "flow_bytes_s": rate_per_second("bytes"),
        "flow_packets_s": rate_per_second("packets"),
        "total_tcp_flow_time": F.expr(f"if(protocol = {TCP}, flow_duration, 0)"),
    }
    return flows.withColumns(derived_cols).select(
        "source_file", "first_packet_no", *FIVE_TUPLE, "ts", *STATISTICS
    )


def meter_flows(
    packets: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT, split_hot: bool = True
) -> DataFrame:
    """Assemble flows and compute their features; see `OrderedGroups` for ``split_hot``."""
    return compute_flow_features(assemble_flows(packets, idle_timeout, split_hot))


def with_flow_id(flows: DataFrame) -> DataFrame:
    """Add ``flow_id`` in the flow file format: both addresses, both ports, then the protocol."""
    id_cols = ("src_ip", "dst_ip", "src_port", "dst_port", "protocol")
    return flows.withColumn("flow_id", F.concat_ws("-", *id_cols))


def summarize_handshakes(
    packets: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Count TCP connection attempts and their outcomes per host pair.

    An attempt is a flow that opens with SYN and no ACK. If the target replies with SYN-ACK it is
    ``completed`` once the source acknowledges that, and ``half_open`` otherwise. Without a SYN-ACK
    it is ``refused`` if the target sends RST, and ``unanswered`` otherwise.
    """
    syn = has_flag("syn")
    ack = has_flag("ack")
    rst = has_flag("rst")
    is_forward = F.col("is_forward")
    position = F.col("position")
    flows = _aggregate_per_flow(
        assemble_flows(packets.filter(F.col("protocol") == TCP), idle_timeout),
        F.bool_or((position == 1) & syn & ~ack).alias("is_attempt"),
        F.min(F.when(~is_forward & syn & ack, position)).alias("answered_at"),
        F.max(F.when(is_forward & ack & ~syn & ~rst, position)).alias(
            "acknowledged_at"
        ),
        F.bool_or(~is_forward & rst).alias("was_reset"),
    )
    outcome = (
        F.when(F.col("acknowledged_at") > F.col("answered_at"), "completed")
        .when(F.col("answered_at").isNotNull(), "half_open")
        .when(F.col("was_reset"), "refused")
        .otherwise("unanswered")
    )
    outcomes = ("completed", "half_open", "refused", "unanswered")
    return (
        flows.filter("is_attempt")
        .groupBy("src_ip", "dst_ip")
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("dst_port").alias("port_count"),
            *(F.count_if(outcome == name).alias(name) for name in outcomes),
        )
    )
