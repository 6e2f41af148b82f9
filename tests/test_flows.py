from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from flowwarden.operators import flows
from flowwarden.plans import packets as plans
from flowwarden.plans import packets_sql
from flowwarden.schema import PACKET_SCHEMA
from flowwarden.streaming.packets import HeavyHitterDestinations, SensorFlowAssembler
from tests.builders import (
    ACK,
    FIN,
    RST,
    SYN,
    ParquetFeed,
    make_arrow_table,
    make_packet,
    make_random_packets,
    run_with_crash,
    read_stored_rows,
    table,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)


def test_flow_ends_only_on_idle_timeout_or_rst(spark):
    rows = [
        make_packet(2, 0, SYN),
        make_packet(1, 120, FIN, forward=False),
        make_packet(3, 121),
        make_packet(4, 241.000001, forward=False),
        make_packet(5, 242, RST),
        make_packet(6, 242),
        make_packet(7, 242, source_file="b.pcap"),
        make_packet(8, 242, protocol=17),
    ]
    assigned_df = flows.assemble_flows(table(spark, rows, PACKET_SCHEMA))
    assert_same_rows(
        assigned_df.select("packet_no", "first_packet_no", "position", "is_forward"),
        [
            (2, 2, 1, True),
            (1, 2, 2, False),
            (3, 2, 3, True),
            (4, 4, 1, True),
            (5, 4, 2, False),
        ]
        + [(packet_no, packet_no, 1, True) for packet_no in (6, 7, 8)],
    )


def test_idle_timeout_is_configurable(spark):
    packets_df = table(spark, [make_packet(1, 0), make_packet(2, 6)], PACKET_SCHEMA)
    assert flows.meter_flows(packets_df, timedelta(seconds=5)).count() == 2


def test_single_packet_flow_has_null_rates_and_zero_duration_and_iat(spark):
    (flow,) = collect_dicts(
        flows.meter_flows(table(spark, [make_packet(1, 0)], PACKET_SCHEMA))
    )
    assert (flow["flow_bytes_s"], flow["flow_packets_s"]) == (None, None)
    zero_columns = [
        "flow_duration",
        "packet_length_std",
        "flow_iat_min",
        "flow_iat_mean",
        "bwd_bytes",
    ]
    assert [flow[name] for name in zero_columns] == [0] * len(zero_columns)


def test_each_handshake_attempt_has_one_outcome(spark):
    exchanges = [
        [(SYN, True), (SYN | ACK, False), (ACK, True)],
        [(SYN, True), (ACK, True), (SYN | ACK, False), (RST | ACK, True)],
        [(SYN, True), (SYN | ACK, False), (RST, False)],
        [(SYN, True), (RST | ACK, False)],
        [(SYN, True), (SYN | ACK, True), (RST, True)],
        [(SYN | ACK, True), (ACK, False)],
    ]
    rows = [
        make_packet(packet_no, packet_no, flags, forward, source_file=f"{i}.pcap")
        for i, exchange in enumerate(exchanges)
        for packet_no, (flags, forward) in enumerate(exchange)
    ]
    outcomes_df = flows.summarize_handshakes(table(spark, rows, PACKET_SCHEMA))
    assert collect_tuples(outcomes_df) == [("10.0.0.1", "10.0.0.2", 5, 1, 1, 2, 1, 1)]


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.assign_packets_to_flows, packets_sql.ASSIGN_PACKETS_TO_FLOWS),
        (plans.packet_flow_features, packets_sql.PACKET_FLOW_FEATURES),
        (plans.tcp_handshake_outcomes, packets_sql.TCP_HANDSHAKE_OUTCOMES),
        (plans.stream_flows_across_captures, packets_sql.STREAM_FLOWS_ACROSS_CAPTURES),
    ],
    ids=["assigned", "measured", "handshakes", "across captures"],
)
def test_flows_of_skewed_connection_match_reference_sql(spark, tmp_path, plan, sql):
    packets = make_random_packets(6_000, seed=5, seconds=900)
    pq.write_table(
        make_arrow_table(packets, PACKET_SCHEMA), tmp_path / "packets.parquet"
    )
    assert_matches_sql(plan(spark, str(tmp_path)), sql, str(tmp_path))


@pytest.mark.parametrize("arrival", ["shuffled", "in order"])
def test_sensor_flows_are_independent_of_arrival_order_and_restarts(
    spark, tmp_path, arrival
):
    packets = make_random_packets(300, seed=7)
    if arrival == "in order":
        packets.sort(key=lambda row: row["ts"])
        for i, row in enumerate(packets):
            row["source_file"] = f"{i // 20:03}.pcap"
    feed = ParquetFeed(spark, tmp_path / "packets.parquet", PACKET_SCHEMA)
    batches = [packets[:100], packets[100:200], packets[200:]]
    result_df = run_with_crash(
        lambda: SensorFlowAssembler(spark, str(tmp_path / "job")), feed, batches
    )
    assert_matches_sql(
        result_df, packets_sql.STREAM_FLOWS_ACROSS_CAPTURES, str(tmp_path)
    )


def test_late_packets_merge_split_and_reverse_stored_flows(spark, tmp_path):
    feed = ParquetFeed(spark, tmp_path / "feed", PACKET_SCHEMA)
    job = SensorFlowAssembler(spark, str(tmp_path / "job"))
    job.catch_up(
        feed.add(
            [
                make_packet(1, 10),
                make_packet(2, 200),
                make_packet(3, 1000),
                make_packet(4, 1010),
            ]
        )
    )
    late_packets = [
        make_packet(5, 0, forward=False),
        make_packet(6, 100, source_file="b.pcap"),
        make_packet(7, 1005, RST),
    ]
    result_df = job.catch_up(feed.add(late_packets))
    assert_same_rows(
        result_df.select(
            "first_packet_no", "src_port", "fwd_packets", "bwd_packets", "file_count"
        ),
        [(5, 80, 1, 3, 2), (3, 40000, 2, 0, 1), (4, 40000, 1, 0, 1)],
    )


def test_late_packet_reads_only_its_hourly_partition(spark, tmp_path):
    feed = ParquetFeed(spark, tmp_path / "packets.parquet", PACKET_SCHEMA)
    job = SensorFlowAssembler(spark, str(tmp_path / "job"), compact_every=2)
    for day in range(3):
        timestamps = [
            (24 * day + hour) * 3_600 + 600 + offset
            for hour in range(24)
            for offset in (0, 9)
        ]
        job.catch_up(feed.add([make_packet(ts, ts) for ts in timestamps]))
    partitions = sorted((tmp_path / "job/packets").glob("merged-*/part=*"))
    assert len(partitions) == 48
    # Corrupt all other compacted hourly partitions so the job fails if it reads any of them.
    for file in (
        file
        for partition in partitions
        if partition != partitions[5]
        for file in partition.glob("*.parquet")
    ):
        file.write_bytes(b"not Parquet")
    result_df = job.catch_up(feed.add([make_packet(1, 5 * 3_600 + 605, RST)]))
    assert_matches_sql(
        result_df, packets_sql.STREAM_FLOWS_ACROSS_CAPTURES, str(tmp_path)
    )


def assert_finds_heavy_hitters(result_df, packets: list[dict]) -> None:
    counts = Counter(row["dst_ip"] for row in packets)
    total = len(packets)
    rows = collect_tuples(result_df)
    assert {ip for ip, count in counts.items() if count >= total / 100} <= {
        row[0] for row in rows
    }
    for dst_ip, estimate, total_packets in rows:
        assert total_packets == total and counts[dst_ip] >= total / 200
        assert 0 <= counts[dst_ip] - estimate <= total / 200


def test_heavy_hitter_summary_size_is_bounded(spark, tmp_path):
    dst_ips = [f"rare-{i}" for i in range(9_000)] + ["steady"] * 100 + ["light"] * 49
    batches = [
        [
            make_packet(0, 0, dst_ip=ip)
            for ip in dst_ips[i::3] + ["late"] * 851 * (i == 2)
        ]
        for i in range(3)
    ]

    def make_job() -> HeavyHitterDestinations:
        return HeavyHitterDestinations(spark, str(tmp_path / "job"), counters=200)

    result_df = run_with_crash(
        make_job, ParquetFeed(spark, tmp_path / "feed", PACKET_SCHEMA), batches
    )
    assert_finds_heavy_hitters(result_df, [row for batch in batches for row in batch])
    assert make_job().summary.read().count() <= 200


def test_finds_heavy_hitter_destinations_in_stored_packets(spark, data_dir):
    result_df = plans.stream_heavy_destinations(spark, data_dir)
    assert_finds_heavy_hitters(result_df, read_stored_rows(data_dir, "packets"))
