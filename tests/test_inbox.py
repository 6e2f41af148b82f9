"""All flow files and packet captures in these tests, including malformed ones, are synthetic."""

import csv
import io
import json
import os
import random
import time
from math import inf, nan

import pytest

from flowwarden.operators import inbox
from flowwarden.plans import messages as plans
from flowwarden.plans.messages_sql import INBOX_LINES
from flowwarden.sources.drop_folders import read_captures, watch_flow_csv
from flowwarden.sources.tables import TABLE_SCHEMAS
from flowwarden.streaming.intake import CaptureMeter, InboxLoader
from flowwarden.streaming.job import AVAILABLE_NOW, await_all, running
from tests.builders import (
    ParquetFeed,
    at,
    make_pcap,
    frame,
    delete_last_commit,
    run_with_crash,
    table,
)
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_tuples,
)

SCHEMA = TABLE_SCHEMAS["inbox_files"]
SOUND = "Src IP,Dst Port\na,80\n"
OVERLONG = "Src IP\nfine\nnot,fine\n"


def files(spark, *contents: str):
    return table(
        spark, [(i, f"{i}.csv", at(i), text) for i, text in enumerate(contents)], SCHEMA
    )


def test_publishes_only_first_valid_delivery_per_watched_path(spark):
    deliveries = [
        (4, "a.csv", at(0), OVERLONG, "failed", None),
        (2, "a.csv", at(1), "\r\nSrc IP\r\n\r\na\r\na", "published", 2),
        (3, "a.csv", at(1), SOUND, "duplicate", None),
        (1, "a.csv", at(2), OVERLONG, "duplicate", None),
        (5, "A.csv", at(-1e9), "Src IP", "published", 0),
        (6, "b.csv", at(0), "\n\n", "failed", None),
        (7, "c.CSV", at(0), SOUND, "ignored", None),
        (8, "old/d.csv", at(0), "", "ignored", None),
    ]
    inspected_df = inbox.inspect_inbox_files(
        table(spark, [row[:4] for row in deliveries], SCHEMA)
    )
    ledger_df = inbox.build_inbox_ledger(inspected_df).select(
        "delivery_id", "status", "line_count"
    )
    assert_same_rows(ledger_df, [(row[0], *row[4:]) for row in deliveries])


def test_maps_fields_to_columns_by_trimmed_header_name(spark):
    flows_df = inbox.inbox_flows(
        files(
            spark,
            " Flow Bytes/s ,Note, Src IP,source_file\nNaN,x, a ,other.csv\n\n-Infinity\n",
            "Src IP,Total TCP Flow Time,Total Connection Flow Time,src ip\r\nb,1,2,z\r\n,3,\r\n",
        )
    )
    assert_same_rows(
        flows_df.select(
            "source_file", "line_no", "src_ip", "flow_bytes_s", "total_tcp_flow_time"
        ),
        [
            ("0.csv", 1, " a ", nan, None),
            ("0.csv", 2, None, -inf, None),
            ("1.csv", 1, "b", None, 2.0),
            ("1.csv", 2, None, None, 3.0),
        ],
    )


def test_message_includes_all_headers_and_explicit_nulls(spark):
    content = ' A ,source_file,B,"C\\,D,E\n nan ,old.csv,Infinity,é"\t,\n'
    (row,) = collect_dicts(inbox.build_inbox_messages(files(spark, content)))
    assert json.loads(row["message"]) == {
        "A": None,
        "B": "Infinity",
        '"C\\': 'é"\t',
        "D": None,
        "E": None,
        "source_file": "0.csv",
    }


def test_quoted_fields_round_trip(spark):
    rng = random.Random(1)
    headers = ["A", 'B,"b"', "C"]
    rows = [
        ["".join(rng.choices('a,"\né ', k=rng.randrange(5))) for _ in headers]
        for _ in range(3_000)
    ]
    rows.append(['",\n' * 20_000, "", ""])
    contents = []
    for quote_mode in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer := io.StringIO(), quoting=quote_mode).writerows(
            [headers, *rows]
        )
        contents.append(buffer.getvalue())
    inspected_df = inbox.inspect_inbox_files(files(spark, *contents), quoting=True)
    assert_same_rows(
        inspected_df.select("error", "line_count"), [(None, len(rows))] * 2
    )
    published = collect_tuples(
        inbox.build_inbox_messages(files(spark, *contents), quoting=True)
    )
    assert len(published) == 2 * len(rows)
    for file_name, line_no, message in published:
        fields = dict(
            zip(headers, (field or None for field in rows[line_no - 1]), strict=True)
        )
        assert json.loads(message) == fields | {"source_file": file_name}


def test_malformed_quoting_fails_entire_file(spark):
    quote_error = "a quoted cell does not end with a quote"
    expected_errors = {
        'A,B\n1,"2\n3,4\n': quote_error,
        'A,B\n"1"x,2': quote_error,
        'A,B\n"1,2",3,""': "a line has more cells than the header",
        'A,"A"': "a header is repeated",
        "": "no header line",
        'A,B\n\n5" disk,"1,2"': None,
    }
    inspected_df = inbox.inspect_inbox_files(
        files(spark, *expected_errors), quoting=True
    )
    assert_same_rows(
        inspected_df.select("delivery_id", "error"),
        list(enumerate(expected_errors.values())),
    )


def test_schema_inference_widens_column_type_to_fit_all_values(spark):
    contents = [
        "a,b,c,d,e\n+1,1,1,1\n-2147483648,2147483648,inf,1.0x",
        "f, a\n 1,7\n",
        "a,g\n",
    ]
    assert_same_rows(
        inbox.infer_columns(files(spark, *contents, f"h\n{2**63}")),
        [
            ("a", 3, 3, "int"),
            ("b", 1, 2, "bigint"),
            ("c", 1, 2, "double"),
            ("d", 1, 2, "string"),
            ("e", 1, 0, "string"),
            ("f", 1, 1, "double"),
            ("g", 1, 0, "string"),
            ("h", 1, 1, "double"),
        ],
    )


def test_published_messages_match_source_files(spark, data_dir):
    def parse_float(text: str | None) -> float | None:
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    expected_rows, expected_messages = [], {}
    lines = (
        connect_duckdb(data_dir).sql(f"WITH {INBOX_LINES} FROM data_lines").fetchall()
    )
    for path, headers, line_no, fields in lines:
        fields = [
            None if field.strip().lower() == "nan" else field or None
            for field in fields
        ]
        message = dict.fromkeys(headers) | dict(zip(headers, fields, strict=False))
        expected_messages[path, line_no] = message = message | {"source_file": path}
        counts = (len(message), list(message.values()).count(None))
        values = (message.get("Flow ID"), parse_float(message.get("Flow Bytes/s")))
        expected_rows.append((path, line_no, *counts, *values))
    published = collect_tuples(plans.publish_flow_inbox(spark, data_dir))
    assert_same_rows([row[:-1] for row in published], expected_rows)
    assert {row[:2]: json.loads(row[-1]) for row in published} == expected_messages


def test_deduplicates_file_names_across_batches_restarts_and_replays(spark, tmp_path):
    batches = [
        [(1, "a.csv", at(1), SOUND), (2, "b.csv", at(2), OVERLONG)],
        [(3, "a.csv", at(3), "Src IP\nagain"), (4, "b.csv", at(4), "Src IP\nb\nb")],
        [(5, "b.csv", at(5), SOUND)],
    ]

    def make_loader() -> InboxLoader:
        return InboxLoader(spark, str(tmp_path / "job"))

    flows_df = run_with_crash(
        make_loader, ParquetFeed(spark, tmp_path / "feed", SCHEMA), batches
    )
    assert_same_rows(
        flows_df.select("source_file", "line_no", "src_ip"),
        [("a.csv", 1, "a"), ("b.csv", 1, "b"), ("b.csv", 2, "b")],
    )
    assert_same_rows(make_loader().archive().select("delivery_id"), [(1,), (4,)])
    assert_same_rows(
        make_loader().quarantine().select("error", "content"),
        [("a line has more cells than the header", OVERLONG.encode())],
    )


def test_large_file_is_repartitioned_across_all_cores(spark, tmp_path):
    large_csv = "Dst Port\n" + "".join(f"{line_no}\n" for line_no in range(1, 30_001))
    stream_df = ParquetFeed(spark, tmp_path / "feed", SCHEMA).add(
        [(1, "a.csv", at(1), large_csv)]
    )
    flows_df = InboxLoader(spark, str(tmp_path / "job")).catch_up(stream_df)
    assert flows_df.count() == flows_df.filter("dst_port = line_no").count() == 30_000
    assert len(flows_df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_watch_ingests_each_file_once_regardless_of_name_or_age(spark, tmp_path):
    inbox_dir = tmp_path / "in box"
    (inbox_dir / "old").mkdir(parents=True)
    names = ["new 100%.csv", "_a.csv", ".a.csv", "10:00.csv", "[é]*.csv", "ancient.csv"]
    for name in (*names, "new.csv.tmp", "old/nested.csv"):
        (inbox_dir / name).write_text(SOUND)
    (inbox_dir / "empty.csv").touch()
    os.utime(inbox_dir / "ancient.csv", (time.time() - 4_000 * 86_400,) * 2)
    loader = InboxLoader(spark, str(tmp_path / "job"), max_files=4)
    await_all([loader.watch(str(inbox_dir), AVAILABLE_NOW)])
    (inbox_dir / "_a.csv").write_text(SOUND + "b,22\n")
    await_all([loader.watch(str(inbox_dir), AVAILABLE_NOW)])
    assert_same_rows(loader.result().select("source_file"), [(name,) for name in names])
    assert sorted(
        row[1] for row in loader.flows.read().groupBy("lot").count().collect()
    ) == [2, 4]
    assert_same_rows(
        loader.ledger.read()
        .filter("status != 'published'")
        .select("file_path", "status"),
        [("empty.csv", "failed"), ("_a.csv", "duplicate")],
    )


def test_reprocesses_all_corrected_files_without_new_arrivals(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    loader = InboxLoader(spark, str(tmp_path / "job"))
    inbox_dir.mkdir()
    for content, expected_count in ((OVERLONG, 0), (SOUND, 1_001)):
        for i in range(1_001):
            (inbox_dir / f"{i}.csv").write_text(content)
        flows_df = loader.catch_up(watch_flow_csv(spark, str(inbox_dir)))
        assert (
            flows_df.count()
            == flows_df.select("source_file").distinct().count()
            == expected_count
        )


def test_moves_processed_and_failed_files_to_separate_dirs_without_overwriting(
    spark, tmp_path
):
    inbox_dir, processed_dir, failed_dir = (
        tmp_path / name for name in ("inbox", "processed", "failed")
    )
    loader = InboxLoader(spark, str(tmp_path / "job"))
    query = loader.watch(
        str(inbox_dir), "100 milliseconds", str(processed_dir), str(failed_dir)
    )
    with running([query]):
        for content in (OVERLONG, "", SOUND, SOUND * 2):
            (inbox_dir / "unfinished").write_text(content)
            (inbox_dir / "unfinished").rename(inbox_dir / "_10:00.csv")
            query.processAllAvailable()
            query.processAllAvailable()
    actual = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.rglob("*.csv")
    }
    assert actual == {
        "failed/_10:00.csv": OVERLONG,
        "failed/copy-2/_10:00.csv": "",
        "processed/_10:00.csv": SOUND,
        "inbox/_10:00.csv": SOUND * 2,
    }
    assert loader.result().count() == 1
    assert_same_rows(
        loader.whereabouts().select("folder", "file_path"),
        [
            (folder, "_10:00.csv")
            for folder in ("drop", "processed", "failed", "failed")
        ],
    )


def test_capture_meter_writes_to_inbox_without_overwrites_or_duplicates(
    spark, tmp_path
):
    capture_dir = tmp_path / "captures"
    inbox_dir = tmp_path / "inbox"
    capture_dir.mkdir()
    meter = CaptureMeter(spark, str(tmp_path / "meter"), str(inbox_dir))

    (capture_dir / 'a, "b".pcap').write_bytes(make_pcap([frame(), frame()]))
    (capture_dir / "cut.pcap").write_bytes(make_pcap([frame(), frame()])[:-1])
    meter.catch_up(read_captures(spark, str(capture_dir), streaming=True))
    existing_files = {path: path.read_bytes() for path in inbox_dir.glob("*.csv")}
    delete_last_commit(meter)
    (capture_dir / "_10:00.pcap").write_bytes(make_pcap([frame(protocol=17)]))
    metered_df = meter.catch_up(read_captures(spark, str(capture_dir), streaming=True))

    assert existing_files and all(
        path.read_bytes() == content for path, content in existing_files.items()
    )
    expected_packet_counts = [('a, "b".pcap', 2), ("_10:00.pcap", 1)]
    assert_same_rows(
        metered_df.select("source_file", "fwd_packets"), expected_packet_counts
    )
    assert_same_rows(meter.quarantine().select("file_path"), [("cut.pcap",)])
    loader = InboxLoader(spark, str(tmp_path / "loader"))
    loaded_df = loader.catch_up(watch_flow_csv(spark, str(inbox_dir)))
    assert_same_rows(
        loaded_df.select("flow_id", "ts", "flow_bytes_s", "total_tcp_flow_time"),
        [
            ("10.0.0.1-10.0.0.2-40000-80-6", at(0.000123), 20.0, 1e6),
            ("10.0.0.1-10.0.0.2-40000-80-17", at(0.000123), None, 0.0),
        ],
    )
