import hashlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import inf, nan, sqrt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flowwarden.models import features
from flowwarden.operators import cleaning, profiling, splitting
from flowwarden.plans import flows as plans
from flowwarden.schema import FEATURES
from tests.builders import LABELLED_SCHEMA, make_flow, table
from tests.compare import assert_same_rows, collect_dicts, collect_tuples


@pytest.fixture
def dirty(spark):
    rows = [
        make_flow(1),
        make_flow(1),
        make_flow(2, raw_label="DDoS", flow_bytes_s="NaN"),
        make_flow(3, fwd_packets=None, flow_iat_std=-inf),
        make_flow(4, attempted_category=0, src_port=0),
        make_flow(5, attempted_category=None),
        make_flow(6, protocol=0, raw_label="benign"),
        make_flow(7, dst_port=None),
        make_flow(8, raw_label=None, flow_bytes_s="inf"),
        make_flow(9, flow_packets_s="-Infinity", flow_bytes_s=None),
        make_flow(10, flow_bytes_s="overflow"),
    ]
    return table(spark, rows, LABELLED_SCHEMA)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.select("id").collect())


def test_cleaning_keeps_duplicates_nan_rates_and_non_finite_features(dirty):
    assert ids(cleaning.clean_flows(dirty, keep=["id"])) == [1, 1, 2, 3]
    assert cleaning.clean_flows(dirty).columns == [*FEATURES, "attack_category"]
    assert ids(cleaning.usable_flows(dirty)) == [1, 1]


def test_exclusion_reason_is_first_failed_rule(dirty):
    assert collect_tuples(cleaning.cleaning_funnel(dirty)) == [
        (1, "attempted", 11, 2, 9),
        (2, "zero_endpoints", 9, 2, 7),
        (3, "other_category", 7, 1, 6),
        (4, "infinite_rates", 6, 2, 4),
    ]
    reasons = dict(cleaning.find_excluded_flows(dirty).select("id", "reason").collect())
    assert reasons == {
        **dict.fromkeys([2, 3], "non_finite_feature"),
        **dict.fromkeys([4, 5], "attempted"),
        **dict.fromkeys([6, 7], "zero_endpoints"),
        8: "other_category",
        **dict.fromkeys([9, 10], "infinite_rates"),
    }


def test_detects_infinite_rate_even_if_other_rate_is_null(dirty):
    assert ids(cleaning.find_infinite_rates(dirty)) == [8, 9]
    assert ids(cleaning.find_infinite_rates(dirty, ["flow_bytes_s"])) == [8]


def test_label_category_counts_accepts_custom_taxonomy(dirty):
    counts_df = profiling.label_category_counts(dirty, {"DDoS": "FLOOD"})
    assert collect_tuples(counts_df) == [("DDoS", "FLOOD", 1)]


def test_extra_feature_column_is_appended_to_vector(dirty):
    extended_df = dirty.withColumn("Fwd Seg.Size/s", F.lit(7))
    vectors_df = features.assemble_features(
        cleaning.clean_flows(extended_df, keep=["id"])
    )
    (vector,) = [row.features for row in vectors_df.filter("id = 3").collect()]
    expected = make_flow(3, fwd_packets=nan, flow_iat_std=-inf)
    assert_same_rows([vector], [[float(expected[name]) for name in FEATURES] + [7.0]])


def test_profile_counts_raw_nulls_and_computes_range_over_finite_values(dirty):
    profile = {
        row[0]: row[1:] for row in collect_tuples(profiling.profile_table(dirty))
    }
    assert profile["flow_bytes_s"] == (18, "string", 11, 1, 7, 1.5, 1.5)
    assert profile["raw_label"] == (31, "string", 11, 1, None, None, None)


def test_reports_are_sorted(spark, small_data_dir):
    sort_keys = {
        plans.protocol_counts: lambda row: (row[0] is not None, row[0]),
        plans.protocol_label_counts: lambda row: (row[1], -row[3]),
        plans.day_counts: lambda row: row[0],
        plans.label_category_counts: lambda row: (row[1], row[0]),
        plans.flow_identity_preview: lambda row: row[0],
    }
    for plan, sort_key in sort_keys.items():
        rows = plan(spark, small_data_dir).collect()
        assert len(rows) > 1 and rows == sorted(rows, key=sort_key)


def test_query_flows_binds_parameters_and_does_not_leak_temp_views(spark, dirty):
    tables_before = spark.catalog.listTables()
    sql = "SELECT id FROM {flows} WHERE flow_packets_s < :limit"
    assert ids(profiling.query_flows(dirty, sql, limit=0)) == [9]
    sql_with_braces = "SELECT id FROM {flows} WHERE id = 9 AND src_ip RLIKE '^[0-9]{1,3}[.]' AND '{' < '}}'"
    assert ids(profiling.query_flows(dirty, sql_with_braces)) == [9]
    with pytest.raises(AnalysisException):
        profiling.query_flows(dirty, "SELECT nothing FROM {flows}")
    assert spark.catalog.listTables() == tables_before


def test_split_depends_only_on_id_hash(spark):
    def hash_bucket(id: int) -> int:
        return int(hashlib.md5(f"42:{id}".encode()).hexdigest()[:8], 16) % 100

    for num_partitions in (1, 5):
        train_df, test_df = splitting.train_test_split(
            spark.range(-50, 250, numPartitions=num_partitions)
        )
        assert ids(train_df) == [id for id in range(-50, 250) if hash_bucket(id) < 70]
        assert ids(test_df) == [id for id in range(-50, 250) if hash_bucket(id) >= 70]


def test_split_without_key_is_disjoint_and_complete(spark):
    train_df, test_df = splitting.train_test_split(spark.range(1000), key=None)
    assert sorted(ids(train_df) + ids(test_df)) == list(range(1000))
    assert 600 < train_df.count() < 800


def test_label_index_breaks_frequency_ties_alphabetically(spark):
    train_df = table(
        spark, [(name,) for name in [*"cabdd", None]], "attack_category string"
    )
    expected = [("d", 0, 2), ("a", 1, 1), ("b", 2, 1), ("c", 3, 1)]
    assert_same_rows(features.build_label_table(train_df), expected)


def test_indexed_labels_decode_to_class_names(spark):
    categories_df = table(spark, [("b",), ("a",), ("new",)], "attack_category string")
    indexed_df = features.index_labels(categories_df, ["a", "b"]).withColumnRenamed(
        "label", "prediction"
    )
    decoded_df = features.decode_predictions(indexed_df, ["a", "b"], strict=False)
    assert_same_rows(
        decoded_df, [("a", 0.0, "a"), ("b", 1.0, "b"), ("new", 2.0, "UNKNOWN")]
    )


@pytest.mark.parametrize(("train_rows", "scale"), [(2, 1 / sqrt(8)), (1, 0), (0, 0)])
def test_scaler_is_fitted_on_training_rows_only(spark, train_rows, scale):
    rows = [(0, 0.0, 5), (1, 4.0, 5), (2, -100.0, 9)]
    flows_df = table(spark, rows, "id bigint, varying double, constant int")
    scaled_df = features.scale_features(
        flows_df, flows_df.filter(F.col("id") < train_rows)
    )
    expected = [(id, [varying * scale, 0.0]) for id, varying, _ in rows]
    assert_same_rows(scaled_df.select("id", "scaled_features"), expected)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for row in collect_dicts(plans.read_usable_flows(spark, data_dir)):
        for name in FEATURES:
            values[row["attack_category"], name].append(row[name])
    quantiles = collect_tuples(plans.approx_feature_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(values)
    for category, feature, pct, count, estimate in quantiles:
        sorted_values = sorted(values[category, feature])
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert count == len(sorted_values) and lower_rank < upper_rank
        assert lower_rank <= (pct / 100 + 0.001) * count + 1
        assert upper_rank >= (pct / 100 - 0.001) * count - 1
