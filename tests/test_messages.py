"""All payloads in these tests, including malformed ones, are synthetic."""

import json
from math import inf, nan

import pytest

from flowwarden.operators import messages, topic_health
from flowwarden.operators.cleaning import cast_rate_columns
from flowwarden.plans import messages as plans
from flowwarden.plans.flows import read_labelled_flows
from flowwarden.schema import FEATURES, FIVE_TUPLE, MESSAGE_SCHEMA, STATISTICS
from flowwarden.streaming.messages import MessageValidator, MessageDeduplicator
from tests.builders import (
    LABELLED_SCHEMA,
    ParquetFeed,
    at,
    make_flow,
    make_messages_df,
    payload,
    run_with_crash,
    table,
)
from tests.compare import assert_same_rows, collect_dicts, collect_tuples

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"42",
    b"null",
    b"[1, 2]",
    b'[{"Src IP": "a"}]',
    b'{"Src IP": "a", "Dst',
    b'{"Src IP": "a"} trailing',
    b'{"Src IP": "a"}{"Src IP": "b"}',
    b'{"Src IP": "a"},{"source_file": "b"}]',
    b'{"Src IP": "a",}',
    b"{'Src IP': 'a'}",
    b'{"Src IP": "\xff"}',
    b'{"Src IP": "a", "Flow Duration": +INF}',
    b'{"Src IP": "a", "Flow Duration": 01}',
]


def decode_payloads(spark, payloads, *columns) -> list[tuple]:
    flows_df = messages.decode_messages(make_messages_df(spark, payloads))
    return collect_tuples(flows_df.orderBy("msg_offset").select(*columns))


def test_payload_other_than_single_json_object_is_unreadable_with_null_fields(spark):
    assert decode_payloads(spark, MALFORMED_PAYLOADS, "readable", "src_ip") == [
        (False, None)
    ] * len(MALFORMED_PAYLOADS)
    valid_payloads = [b"{}", b' \n{"Src IP": "+INF \\" INFO"}\r\n']
    assert decode_payloads(spark, valid_payloads, "readable", "src_ip") == [
        (True, None),
        (True, '+INF " INFO'),
    ]


def test_quoted_and_unquoted_numbers_parse_identically(spark):
    values = [
        1.5,
        "1.5",
        " 2e3 ",
        inf,
        "-inf",
        -inf,
        nan,
        "NaN",
        2**70,
        "5d",
        "",
        None,
        True,
    ]
    expected = [
        1.5,
        1.5,
        2000.0,
        inf,
        -inf,
        -inf,
        nan,
        nan,
        2.0**70,
        None,
        None,
        None,
        None,
    ]
    payloads = [payload(fwd_bytes=value) for value in values]
    assert_same_rows(
        decode_payloads(spark, payloads, "msg_offset", "fwd_bytes"), enumerate(expected)
    )


def test_ports_parse_as_integers_or_null(spark):
    ports = [443, 443.0, "443.0", 80.5, "http", 2**31]
    actual = decode_payloads(
        spark, [payload(dst_port=port) for port in ports], "dst_port"
    )
    assert actual == [(443,)] * 3 + [(None,)] * 3


def test_keys_match_exactly_and_strings_are_not_trimmed(spark):
    payloads = [b'{"src ip": "a", " Dst IP": "b", "Flow ID": " x "}', b'{"Src IP": ""}']
    actual = decode_payloads(spark, payloads, "src_ip", "dst_ip", "flow_id")
    assert actual == [(None, None, " x "), (None,) * 3]


def test_live_header_takes_precedence_unless_missing_null_or_empty(spark):
    live_fields = [
        {"Total Connection Flow Time": value} for value in (1, "junk", None, "")
    ] + [{}]
    payloads = [
        json.dumps({"Total TCP Flow Time": 2, **fields}).encode()
        for fields in live_fields
    ]
    assert decode_payloads(spark, payloads, "total_tcp_flow_time") == [
        (1,),
        (None,),
        (2,),
        (2,),
        (2,),
    ]


def test_validation_errors_are_listed_in_model_feature_order(spark):
    features = ["urg_flag_count", "total_tcp_flow_time", "protocol", "fwd_bytes"]
    aliased_payload = payload().replace(b"Total Connection", b"Total TCP")
    payloads = [
        payload(protocol=6.5, bwd_bytes="unused"),
        aliased_payload,
        b"ping",
        payload(["fwd_bytes", "total_tcp_flow_time"], protocol=None),
        payload(fwd_bytes=inf, urg_flag_count=""),
    ]
    validated_df = messages.validate_messages(
        make_messages_df(spark, payloads), features
    )
    assert collect_tuples(
        validated_df.orderBy("msg_offset").drop("msg_offset", "sent_at", "payload")
    ) == [
        (None, "", ""),
        (None, "", ""),
        ("unreadable", None, None),
        ("missing_feature", "total_tcp_flow_time,fwd_bytes", "protocol"),
        ("invalid_value", "", "urg_flag_count,fwd_bytes"),
    ]


def test_encoded_flows_include_explicit_nulls_and_omit_label(spark):
    edge_case_flow = make_flow(
        1, flow_iat_mean=nan, fwd_bytes=None, flow_bytes_s="-inf", flow_id='é"\n'
    )
    (row,) = collect_dicts(
        messages.encode_flows(table(spark, [edge_case_flow], LABELLED_SCHEMA))
    )
    message = json.loads(row["message"])
    assert len(message) == 30 and not {"id", "Label", "Total TCP Flow Time"} & set(
        message
    )
    assert message["Flow IAT Mean"] is None and message["Fwd Bytes"] is None
    assert float(message["Flow Bytes/s"]) == -inf and message["Flow ID"] == 'é"\n'
    assert message["Timestamp"] == "2025-03-10 00:00:01.000000"


def test_replayed_messages_decode_to_original_flows(spark, data_dir):
    replayed_df = plans.replay_flows_as_messages(spark, data_dir)
    for row in collect_dicts(replayed_df):
        message = json.loads(row["message"])
        assert row["null_count"] == list(message.values()).count(None)
        assert (
            row["source_file"] == message["source_file"]
            and "/" not in row["source_file"]
        )
    id_columns = ["id", "flow_id", *FIVE_TUPLE, "ts"]
    decoded_df = messages.decode_messages(
        replayed_df.selectExpr("id", "binary(message) AS payload")
    )
    original_df = cast_rate_columns(read_labelled_flows(spark, data_dir)).replace(
        "", None
    )
    numeric_exprs = [f"nullif(double({name}), double('nan'))" for name in STATISTICS]
    expected_df = original_df.selectExpr(*id_columns, *numeric_exprs)
    assert_same_rows(decoded_df.select(*id_columns, *STATISTICS), expected_df)


def test_key_profile_counts_empty_objects_but_not_truncated_ones(spark):
    payloads = [
        b'{"a": 1, "A": null}',
        b'{"a": ""}',
        b"{}",
        b'{"a": 1, "b',
        b'{"a": null}',
    ]
    assert_same_rows(
        topic_health.profile_message_keys(make_messages_df(spark, payloads)),
        [("a", 3, 1, 0.75, at(0), at(4)), ("A", 1, 1, 0.25, at(0), at(0))],
    )


def test_lag_quantiles_are_exact_for_file_spanning_multiple_tasks(spark):
    flow_start = "2025-03-10 00:00:10"
    payloads = [payload(ts=flow_start)] * 3_001 + [
        payload(ts=flow_start, source_file="b.csv"),
        payload(),
    ]
    expected_in_seconds = [
        ("a.csv", 3_001, -10, 1_490, 2_840, 2_990),
        ("b.csv", 1, *[2_991] * 4),
    ]
    expected = [
        (name, count, *(lag * 10**6 for lag in lags))
        for name, count, *lags in expected_in_seconds
    ]
    assert_same_rows(
        topic_health.compute_publish_lag(make_messages_df(spark, payloads)), expected
    )


def test_offset_gaps_are_reported_only_between_messages(spark):
    rows = [(offset, at(-offset % 100), None) for offset in (5, 6, 8, 2**62)]
    assert_same_rows(
        topic_health.find_offset_gaps(table(spark, rows, MESSAGE_SCHEMA)),
        [(7, 7, 1, at(94), at(92)), (9, 2**62 - 1, 2**62 - 9, at(92), at(96))],
    )


def test_validator_accepts_or_quarantines_each_message_exactly_once(spark, tmp_path):
    payloads = [payload(), b"ping", payload(fwd_bytes=nan), payload(), None]
    rows = [(i, at(i), body) for i, body in enumerate(payloads)]

    def make_validator() -> MessageValidator:
        return MessageValidator(spark, str(tmp_path / "job"), FEATURES)

    feed = ParquetFeed(spark, tmp_path / "feed", MESSAGE_SCHEMA)
    quarantine_df = run_with_crash(make_validator, feed, [rows[:2], rows[2:]])
    assert_same_rows(make_validator().passed.read(), [rows[0], rows[3]])
    assert_same_rows(
        quarantine_df.select("msg_offset", "sent_at", "payload"), rows[1:3] + rows[4:]
    )


def test_deduplicates_payloads_regardless_of_redelivery_delay(spark, tmp_path):
    original = payload()
    padded = payload() + b" "
    no_source_file = payload(["source_file"])
    batches = [
        [original, original, b"ping"],
        [padded, no_source_file, original],
        [original, no_source_file, b"ping"],
    ]

    def make_deduplicator() -> MessageDeduplicator:
        return MessageDeduplicator(spark, str(tmp_path / "job"))

    counts_df = run_with_crash(
        make_deduplicator,
        ParquetFeed(spark, tmp_path / "feed", MESSAGE_SCHEMA),
        [[(i, at(i), body) for i, body in enumerate(payloads)] for payloads in batches],
    )
    assert_same_rows(counts_df, [("a.csv", 5, 2, 3), (None, 2, 1, 1)])
    assert_same_rows(
        make_deduplicator().passed.read().select("payload"),
        [(original,), (padded,), (no_source_file,)],
    )


def collect_batch_sizes(stream_df, checkpoint_dir) -> list[int]:
    writer = stream_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(checkpoint_dir))
    query.awaitTermination()
    return [progress.numInputRows for progress in query.recentProgress]


def make_numbered_messages(spark, count: int, num_partitions: int):
    return spark.range(count, numPartitions=num_partitions).selectExpr(
        "to_json(struct(id)) AS message"
    )
