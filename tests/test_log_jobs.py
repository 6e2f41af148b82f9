"""Tests for the streaming and batch jobs that consume the prediction log."""

import random
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from flowwarden.jobs.archive import compact_prediction_log
from flowwarden.operators import attack_graph, detections
from flowwarden.operators.components import find_connected_components
from flowwarden.plans import detections as plans
from flowwarden.plans import detections_sql
from flowwarden.schema import PREDICTION_SCHEMA
from flowwarden.sources.storage import stored
from flowwarden.streaming import incidents
from tests.builders import ParquetFeed, make_alert, make_arrow_table, at, table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
)


@pytest.fixture
def feed(spark, tmp_path) -> ParquetFeed:
    return ParquetFeed(spark, tmp_path / "prediction_log.parquet", PREDICTION_SCHEMA)


def test_late_alert_merges_two_incidents_without_affecting_others(
    spark, tmp_path, feed
):
    job = incidents.IncidentTracker(spark, str(tmp_path / "job"))
    initial_alerts = [
        make_alert(0, dst_port=22),
        make_alert(240, dst_port=None),
        make_alert(360.000001),
        make_alert(86_400),
    ]
    assert job.catch_up(feed.add(initial_alerts)).count() == 4
    result_df = job.catch_up(
        feed.add([make_alert(120, confidence=1.0), make_alert(120, dst_port=22)])
    )
    assert_same_rows(
        result_df.drop("src_ip", "dst_ip", "predicted_class"),
        [(at(0), at(240), 4, 2, 1.0)]
        + [(at(t), at(t), 1, 1, 0.9) for t in (360.000001, 86_400)],
    )


def test_late_scan_matches_attacks_within_following_hour(spark, tmp_path, feed):
    job = incidents.ScanFollowUps(spark, str(tmp_path / "job"))
    attacks = [make_alert(seconds) for seconds in (2_999, 3_000, 6_700, 6_700.000001)]
    assert job.catch_up(feed.add(attacks)).isEmpty()
    scans = [make_alert(seconds, kind="PORTSCAN") for seconds in (-700, 3_000, 3_100)]
    result_df = job.catch_up(feed.add(scans)).drop("src_ip", "dst_ip")
    assert collect_tuples(result_df) == [("DDOS", 2, at(3_000), at(6_700), at(3_000))]


def test_fanout_estimates_are_within_tolerance_at_low_and_high_cardinality(spark):
    rows = [
        make_alert(0, f"source-{size}", f"10.1.{i // 3}", dst_port=i % 3)
        for size in (1, 5, 40, 700, 30_000)
        for i in [*range(size), 0]
    ]
    rows += [make_alert(0, "odd", ""), make_alert(0, "odd", None), make_alert(0, None)]
    targets_by_source = defaultdict(list)
    for row in rows[:-2]:
        targets_by_source[row["src_ip"]].append((row["dst_ip"], row["dst_port"]))
    estimates = collect_tuples(
        detections.estimate_source_fanout(table(spark, rows, PREDICTION_SCHEMA))
    )
    assert len(estimates) == len(targets_by_source)
    for source, flow_count, host_count, service_count in estimates:
        assert flow_count == len(targets_by_source[source])
        assert host_count == pytest.approx(
            len({host for host, _ in targets_by_source[source]}), rel=0.05
        )
        assert service_count == pytest.approx(
            len(set(targets_by_source[source])), rel=0.05
        )


def test_fanout_estimates_for_stored_log_approximate_exact_counts(spark, data_dir):
    exact_counts = (
        connect_duckdb(data_dir).sql(detections_sql.EXACT_SOURCE_FANOUT).fetchall()
    )
    estimates = collect_tuples(plans.approx_source_fanout(spark, data_dir))
    for actual, expected in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05
        )


def test_campaign_components_span_long_paths_and_hubs(spark, tmp_path):
    path = random.Random(6).sample([f"p{i}" for i in range(60)], 60)
    rows = [make_alert(0, src, dst) for src, dst in zip(path, path[1:], strict=False)]
    rows += [make_alert(0, f"bot{i % 40}", "hub") for i in range(90)]
    rows += [
        make_alert(0, "é", "z"),
        make_alert(0, "self", "self"),
        make_alert(0, "self", None),
    ]
    rows += [make_alert(0, "hub", "p1", "BENIGN")]
    pq.write_table(
        make_arrow_table(rows, PREDICTION_SCHEMA), tmp_path / "prediction_log.parquet"
    )
    campaigns_df = plans.attack_campaign_components(spark, str(tmp_path))
    assert_matches_sql(
        campaigns_df, detections_sql.ATTACK_CAMPAIGN_COMPONENTS, str(tmp_path)
    )
    assert_same_rows(
        campaigns_df.drop("host").distinct(),
        [("p0", 60, 59), ("bot0", 41, 90), ("z", 2, 1), ("self", 1, 1)],
    )


def test_connected_components_are_correct_when_edges_span_multiple_tasks(spark):
    path = random.Random(7).sample(range(80), 80)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [
        (n, 100) for n in range(101, 130)
    ]
    components_df = find_connected_components(
        table(spark, edges, "high bigint, low bigint"), edges_per_task=20
    )
    assert_same_rows(components_df, [(n, 0) for n in range(1, 80)] + edges[79:])


def test_long_chain_traversal_does_not_rematerialize_visited_hosts(spark, monkeypatch):
    row_counts = []

    def store_and_count(df, purpose):
        stored_df = stored(df, purpose)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(attack_graph, "stored", store_and_count)
    chain = ["outside", *(f"10.chain.{n}" for n in range(1, 21))]
    rows = [make_alert(n, *edge) for n, edge in enumerate(pairwise(chain), start=1)]
    rows += [make_alert(50, "outside", f"10.crowd.{n}") for n in range(2_000)]
    rows += [
        make_alert(30, chain[-1], host) for host in ("10.crowd.0", chain[1], chain[-1])
    ]
    expected = [(host, at(n), n) for n, host in enumerate(chain)][1:]
    expected += [(f"10.crowd.{n}", at(50 if n else 30), 1) for n in range(2_000)]
    assert_same_rows(
        attack_graph.find_reachable_hosts(table(spark, rows, PREDICTION_SCHEMA)),
        expected,
    )
    assert row_counts[:2] == [len(rows), 2_001] and max(row_counts[2:]) < 25


def test_reachability_respects_time_order_and_tracks_min_hops_and_earliest_time_separately(
    spark,
):
    edges = [
        (10, "outside", "10.a"),
        (10, "10.a", "10.b"),
        (20, "10.b", "10.c"),
        (90, "outside", "10.c"),
        (30, "10.c", "10.d"),
        (40, "10.d", "10.a"),
        (5, "10.a", "10.too-early"),
        (50, "10.unreached", "10.e"),
        (50, "10.d", "100.external"),
    ]
    reachable_df = attack_graph.find_reachable_hosts(
        table(spark, [make_alert(*edge) for edge in edges], PREDICTION_SCHEMA)
    )
    expected = [("10.a", 10, 1), ("10.b", 10, 2), ("10.c", 20, 1), ("10.d", 30, 4)]
    assert_same_rows(
        reachable_df, [(host, at(time), hops) for host, time, hops in expected]
    )


def test_rearchiving_one_date_leaves_other_partitions_unchanged(spark, tmp_path):
    rows = [
        make_alert(-0.000001),
        make_alert(0),
        make_alert(0),
        make_alert(86_399, src=None),
    ]
    compact_prediction_log(
        table(spark, rows, PREDICTION_SCHEMA).repartition(4), str(tmp_path)
    )
    (previous_day_file,) = (tmp_path / "log_date=2025-03-09").glob("*.parquet")
    assert len(list((tmp_path / "log_date=2025-03-10").glob("*.parquet"))) == 1

    updated_log_df = table(
        spark, [*rows, make_alert(-5), make_alert(5)], PREDICTION_SCHEMA
    )
    archive_df = compact_prediction_log(
        updated_log_df, str(tmp_path), [date(2025, 3, 10)]
    )
    assert previous_day_file.exists()
    expected_counts = [(date(2025, 3, 9), 1), (date(2025, 3, 10), 4)]
    assert_same_rows(archive_df.groupBy("log_date").count(), expected_counts)
    (backup_file,) = tmp_path.glob("_replaced/*/*.parquet")
    assert pq.read_metadata(backup_file).num_rows == 3
    assert not list(tmp_path.glob("_draft*"))


def test_empty_log_produces_empty_archive(spark, tmp_path):
    empty_df = table(spark, [], PREDICTION_SCHEMA)
    assert compact_prediction_log(empty_df, str(tmp_path / "archive")).isEmpty()
