"""Tests for pcap decoding, auditing and metering. All captures, valid or corrupt, are synthetic."""

import random

import pytest

from flowwarden.jobs.capture_audit import audit_captures
from flowwarden.operators.captures import decode_packets
from flowwarden.plans import packets as plans
from flowwarden.sources.drop_folders import read_captures
from flowwarden.sources.tables import TABLE_SCHEMAS
from flowwarden.streaming.intake import CaptureMeter
from tests import brute_force
from tests.builders import (
    CLIENT,
    RST,
    SERVER,
    SYN,
    ParquetFeed,
    at,
    make_pcap,
    frame,
    read_stored_rows,
    table,
)
from tests.compare import assert_same_rows, collect_dicts

VALID_CAPTURE = make_pcap([frame(), frame(ether_type=0x0806)])


def make_capture_rows(*files: tuple[str, bytes]) -> list[dict]:
    return [
        {"capture_id": i, "file_path": path, "arrived_at": at(0), "content": content}
        for i, (path, content) in enumerate(files)
    ]


def reference_packets(captures: list[dict]) -> list[tuple]:
    return [
        (
            row["capture_id"],
            record["packet_no"],
            row["file_path"],
            *list(record.values())[1:],
        )
        for row, status, records in brute_force.classify_captures(captures)
        for record in records
        if record and status != "ignored"
    ]


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("nanos", [False, True])
def test_decodes_headers_for_each_byte_order_and_timestamp_resolution(
    spark, order, nanos
):
    frames = [
        frame(flags=SYN | 0x80, payload_len=1400, ip_options=8, tcp_options=12),
        frame(ether_type=0x86DD),
        frame(fragment=185),
        frame(protocol=47),
        frame()[:-1],
        frame(("255.255.255.255", 65535), protocol=17, fragment=0x2000) + bytes(18),
        frame(protocol=1, payload_len=-5),
        b"",
    ]
    rows = make_capture_rows(("a.pcap", make_pcap(frames, order, nanos)))
    packets_df = decode_packets(table(spark, rows, TABLE_SCHEMAS["captures"]))
    assert_same_rows(
        packets_df.drop("capture_id", "source_file"),
        [
            (1, at(0.000123), *CLIENT, *SERVER, 6, 1400, SYN | 0x80),
            (6, at(5.000123), "255.255.255.255", 65535, *SERVER, 17, 10, 0),
            (7, at(6.000123), CLIENT[0], 0, SERVER[0], 0, 1, 0, 0),
        ],
    )


def test_decoding_fuzzed_captures_matches_reference(spark):
    rng, files = random.Random(3), []
    for i in range(400):
        content = bytearray(
            make_pcap([frame(tcp_options=4), frame(protocol=17), frame(protocol=1)])
        )
        for _ in range(rng.randrange(6)):
            content[rng.randrange(len(content))] = rng.choice(
                [0, 1, 6, 0x46, 0x4F, 255]
            )
        files.append(
            (
                f"{i}.pcap",
                bytes(content[: rng.choice([None] * 5 + [rng.randrange(99)])]),
            )
        )
    rows = make_capture_rows(*files)
    packets_df = decode_packets(table(spark, rows, TABLE_SCHEMAS["captures"]))
    assert_same_rows(packets_df, reference_packets(rows))


def test_audit_assigns_status_to_every_capture_and_quarantines_failures(
    spark, tmp_path
):
    rows = make_capture_rows(
        ("a.pcap", VALID_CAPTURE[:-3]),
        ("a.pcap", VALID_CAPTURE),
        ("a.pcap", b"junk"),
        ("b.pcap", make_pcap([frame()], link=113)),
        ("c.pcap", make_pcap([])),
        ("d.pcap", bytes(40)),
        ("e.pcap", b""),
        ("f.PCAP", VALID_CAPTURE),
        ("old/g.pcap", VALID_CAPTURE),
    )
    status_df = audit_captures(
        table(spark, rows, TABLE_SCHEMAS["captures"]), str(tmp_path / "bad")
    )
    expected = ["failed", "processed", "duplicate"] + ["failed"] * 3 + ["ignored"] * 3
    assert_same_rows(
        status_df.select("capture_id", "status", "packet_count", "skipped_count"),
        [
            (i, s, *([1, 1] if s == "processed" else [None, None]))
            for i, s in enumerate(expected)
        ],
    )
    quarantined_rows = collect_dicts(spark.read.parquet(str(tmp_path / "bad")))
    assert {row["capture_id"]: row["error"] for row in quarantined_rows} == {
        0: "the last record is cut short",
        3: "the link type is not Ethernet",
        4: "no IPv4 TCP, UDP or ICMP packet",
        5: "not a classic pcap file",
    }
    assert all(
        row["content"] == rows[row["capture_id"]]["content"] for row in quarantined_rows
    )


def test_decodes_only_top_level_pcap_files_from_directory(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name in ("a 100%.pcap", "b.pcap.tmp", "old/c.pcap"):
        (tmp_path / name).write_bytes(VALID_CAPTURE)
    packets_df = decode_packets(read_captures(spark, str(tmp_path)))
    assert_same_rows(
        packets_df.select("source_file", "packet_no"), [("a 100%.pcap", 1)]
    )


def test_meters_all_packets_of_single_large_connection(spark, tmp_path):
    frames = [
        frame(flags=RST * (i in (9_000, 9_001)), payload_len=i % 7)
        for i in range(25_000)
    ]
    rows = make_capture_rows(
        ("huge.pcap", make_pcap(frames)), ("a.pcap", VALID_CAPTURE)
    )
    meter = CaptureMeter(spark, str(tmp_path / "job"), str(tmp_path / "inbox"))
    flows_df = meter.catch_up(
        ParquetFeed(spark, tmp_path / "feed", TABLE_SCHEMAS["captures"]).add(rows)
    )
    expected = [tuple(row.values()) for row in brute_force.compute_capture_flows(rows)]
    assert len(expected) == 4
    assert_same_rows(flows_df.drop("flow_id"), expected)


def test_decoding_stored_captures_matches_reference(spark, data_dir):
    expected = reference_packets(read_stored_rows(data_dir, "captures"))
    assert_same_rows(plans.decode_packets(spark, data_dir), expected)


def test_stored_capture_statuses_match_reference(spark, data_dir):
    expected = []
    for row, status, records in brute_force.classify_captures(
        read_stored_rows(data_dir, "captures")
    ):
        skipped_count = records.count(None)
        counts = (
            (len(records) - skipped_count, skipped_count)
            if status == "processed"
            else (None, None)
        )
        expected.append((row["capture_id"], row["file_path"], status, *counts))
    assert_same_rows(plans.capture_status(spark, data_dir), expected)


def test_meter_output_files_match_reference_flows(spark, data_dir):
    expected = brute_force.compute_capture_flows(read_stored_rows(data_dir, "captures"))
    flows_df = plans.meter_capture_inbox(spark, data_dir)
    assert flows_df.columns == list(expected[0])
    assert_same_rows(flows_df, [tuple(row.values()) for row in expected])
