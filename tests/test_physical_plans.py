"""Check that physical plans scale: minimal shuffles, pruned scans and no repeated parsing."""

import re

import pytest
from pyspark.sql import functions as F

from flowwarden.models.scoring import score_stream
from flowwarden.operators import cleaning, detections, flows
from flowwarden.operators.joins import skew_aware_join
from flowwarden.plans.flows import label_category_counts, read_labelled_flows
from flowwarden.plans.scoring import read_forest
from flowwarden.schema import PACKET_SCHEMA
from flowwarden.sources.batch_tables import KeyedTable
from flowwarden.sources.tables import read_table
from tests.builders import make_packet, make_random_packets, table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_cleaning_runs_in_one_jvm_stage_with_predicate_pushdown(
    spark, small_data_dir, plan_of
):
    plan = plan_of(cleaning.usable_flows(read_labelled_flows(spark, small_data_dir)))
    assert count_plan_operators(plan, "Exchange") == 0 and "Python" not in plan
    assert "EqualTo(attempted_category,-1)" in plan and "In(raw_label" in plan
    assert plan.count("RLIKE") == 2


def test_report_prunes_unused_columns(spark, small_data_dir, plan_of):
    plan = plan_of(label_category_counts(spark, small_data_dir))
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "src_port",
        "dst_port",
        "protocol",
        "raw_label",
        "attempted_category",
    ]


def test_messages_are_parsed_and_scored_once_with_downstream_filter(
    spark, small_data_dir, plan_of
):
    messages_df = read_table(spark, small_data_dir, "flow_messages")
    scored_df = score_stream(
        messages_df, read_forest(spark, small_data_dir), on_invalid="drop"
    )
    plan = plan_of(detections.filter_attacks(scored_df))
    assert (
        plan.count("from_json("),
        count_plan_operators(plan, "ArrowEvalPython"),
    ) == (1, 1)
    assert count_plan_operators(plan, "Exchange") == 0


def test_metering_unskewed_connections_uses_one_shuffle_and_one_sort(spark, plan_of):
    packets = [make_packet(i, i, src_port=i // 5) for i in range(2_000)]
    plan = plan_of(flows.meter_flows(table(spark, packets, PACKET_SCHEMA)))
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Sort"),
    ) == (1, 1)


def test_metering_hot_connection_scans_once_and_reuses_shuffle(spark, tmp_path, capsys):
    table(spark, make_random_packets(6_000, seed=5), PACKET_SCHEMA).write.parquet(
        f"{tmp_path}/packets"
    )
    metered_df = flows.meter_flows(spark.read.parquet(f"{tmp_path}/packets"))
    metered_df.collect()
    metered_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 1)


def test_uses_skew_join_when_aggregate_is_too_large_to_broadcast(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    counts_df = (
        skew_aware_join(skewed_df, min_ids_df, ["key"])
        .filter("id > first")
        .groupBy("key")
        .count()
    )
    assert dict(counts_df.collect()) == {0: 53_333}
    assert "SortMergeJoin(skew=true)" in plan_of(counts_df)


def test_keyed_table_pushes_down_key_filters(spark, tmp_path, plan_of):
    keyed_table = KeyedTable(spark, str(tmp_path), "day int, n int", ["day"])
    keyed_table.merge(0, table(spark, [(1, 1)], "day int, n int"))
    assert "GreaterThan(day,5)" in plan_of(keyed_table.read().filter("day > 5"))
