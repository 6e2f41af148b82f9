"""End-to-end tests for the live detection pipeline."""

import shutil
import threading
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial
from hashlib import md5

import pyarrow.parquet as pq
import pytest

from flowwarden.functions.numbers import all_finite
from flowwarden.jobs.evidence import export_evidence
from flowwarden.models.scoring import score_stream
from flowwarden.operators.messages import decode_messages
from flowwarden.plans import live, live_sql, messages_sql
from flowwarden.plans.flows import read_usable_flows
from flowwarden.plans.messages import broker_delivery
from flowwarden.plans.scoring import read_forest
from flowwarden.schema import FEATURES
from flowwarden.sources.tables import TABLE_SCHEMAS, read_table
from tests import brute_force
from tests.builders import make_arrow_table, read_stored_rows, table
from tests.compare import assert_matches_sql, assert_same_rows

SHORT_INTERVAL = "100 milliseconds"


@pytest.fixture(scope="module")
def forest(spark, small_data_dir):
    return read_forest(spark, small_data_dir)


def test_logs_saved_forest_prediction_for_every_message(spark, data_dir):
    log_df = live.live_detection(spark, data_dir)
    assert log_df.filter("processed_at IS NULL").isEmpty()
    assert_matches_sql(
        log_df.drop("processed_at"), live_sql.PREDICTIONS_WITHOUT_TIME, data_dir
    )


@pytest.mark.parametrize("cap", [0, 64])
def test_batch_cap_limits_batch_size_without_changing_results(
    spark, small_data_dir, configure, cap
):
    configure({"spark.flowwarden.batchCap": cap})
    log_df = live.live_detection(spark, small_data_dir)
    batch_sizes = [row[1] for row in log_df.groupBy("processed_at").count().collect()]
    assert (
        (len(batch_sizes) > 2 and max(batch_sizes) <= cap)
        if cap
        else len(batch_sizes) == 1
    )
    assert_matches_sql(
        log_df.drop("processed_at"), live_sql.PREDICTIONS_WITHOUT_TIME, small_data_dir
    )
    report_df = broker_delivery(spark, small_data_dir)
    assert_matches_sql(report_df, messages_sql.BROKER_DELIVERY, small_data_dir)


def make_reference_forest_predictor(data_dir: str):
    (bundle,) = [
        row
        for row in read_stored_rows(data_dir, "model_bundles")
        if not row["intercepts"]
    ]
    return partial(
        brute_force.forest_class, bundle, read_stored_rows(data_dir, "forest_trees")
    )


def test_traces_captures_with_edge_case_file_names_end_to_end(
    spark, data_dir, tmp_path
):
    file_names = [
        "_a.pcap",
        ".a.pcap",
        "10:00.pcap",
        "10,00.pcap",
        '"é".pcap',
        ".pcap",
        "x" * 250 + ".pcap",
    ]
    captures = read_stored_rows(data_dir, "captures")[:12]
    for row, name in zip(captures, file_names, strict=False):
        row["file_path"] = name
    pq.write_table(
        make_arrow_table(captures, TABLE_SCHEMAS["captures"]),
        tmp_path / "captures.parquet",
    )
    for name in ("model_bundles", "forest_trees"):
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)
    predict = make_reference_forest_predictor(data_dir)
    predictions_by_file = defaultdict(list)
    for flow in brute_force.compute_capture_flows(captures):
        predictions_by_file[flow["source_file"]].append(predict(flow))
    trace_rows = live.trace_alerts_to_captures(spark, str(tmp_path)).collect()
    assert len(
        {row.csv_file for row in trace_rows if row.csv_file.endswith(".csv")}
    ) == len(trace_rows)
    assert_same_rows(
        [(row.capture_file, *row[3:]) for row in trace_rows],
        [
            (name, *[len(preds)] * 3, len(preds) - preds.count("BENIGN"))
            for name, preds in predictions_by_file.items()
        ],
    )


def test_evidence_files_contain_original_attack_packet_records(
    spark, data_dir, tmp_path
):
    captures = read_stored_rows(data_dir, "captures")
    predict = make_reference_forest_predictor(data_dir)
    expected = brute_force.build_evidence_files(captures, predict)
    assert_same_rows(
        live.export_alert_evidence(spark, data_dir),
        [(*row[:-1], len(row[-1]), md5(row[-1]).hexdigest()) for row in expected],
    )
    for row, status, _ in brute_force.classify_captures(captures):
        if status == "processed":
            (tmp_path / row["file_path"]).write_bytes(row["content"])
    report_df = export_evidence(
        spark, str(tmp_path), read_forest(spark, data_dir), f"{tmp_path}/out"
    )
    assert expected and {
        (*row[:2], (tmp_path / "out" / row.evidence_file).read_bytes())
        for row in report_df.collect()
    } == {(*row[:2], row[-1]) for row in expected}


def test_capture_alerts_match_reference(spark, data_dir):
    predict = make_reference_forest_predictor(data_dir)
    flows = brute_force.compute_capture_flows(read_stored_rows(data_dir, "captures"))
    counts = Counter(
        (f["source_file"], f["src_ip"], f["dst_ip"], predict(f)) for f in flows
    )
    expected = [(*key, count) for key, count in counts.items() if key[-1] != "BENIGN"]
    assert_same_rows(live.capture_to_alerts(spark, data_dir), expected)


def test_retrained_forest_mostly_agrees_with_saved_forest(spark, data_dir, forest):
    messages_df = read_table(spark, data_dir, "flow_messages")
    valid_df = (
        decode_messages(messages_df)
        .filter(all_finite(FEATURES))
        .select(*messages_df.columns)
    )
    saved_preds = dict(
        score_stream(valid_df, forest).select("msg_offset", "predicted_class").collect()
    )
    served_preds = (
        live.train_and_serve(spark, data_dir)
        .select("msg_offset", "predicted_class")
        .collect()
    )
    assert len(served_preds) == len(dict(served_preds)) == messages_df.count()
    assert {predicted for _, predicted in served_preds} <= set(forest.labels)
    assert len(saved_preds.items() & set(map(tuple, served_preds))) >= 0.85 * len(
        saved_preds
    )
