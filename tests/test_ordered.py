import random

import pytest
from pyspark.sql import functions as F

from flowwarden.operators import ordered
from flowwarden.operators.ordered import (
    OrderedGroups,
    last_before,
    max_preceding,
    sum_preceding,
)
from tests.builders import at, table
from tests.compare import assert_same_rows

SCHEMA = "key string, time timestamp, no bigint, value bigint"


def make_skewed_rows(count: int = 9_000) -> list[tuple]:
    """Generate rows where a third share a hot key and timestamp and a third have a null key."""
    rng = random.Random(1)
    rows = []
    for i in range(count):
        key, time = [
            ("hot", 0.000005),
            (None, rng.randrange(50)),
            (f"k{i % 40}", i % 7),
        ][i % 3]
        rows.append(
            (key, at(time), i, rng.randrange(-99, 99) if rng.random() < 0.02 else None)
        )
    rng.shuffle(rows)
    return rows


def reference_ordered_rows(rows: list[tuple], keyed: bool) -> list[tuple]:
    values_by_key, expected = {}, []
    for row in sorted(rows, key=lambda row: row[1:3]):
        preceding = values_by_key.setdefault(row[0] if keyed else "all", [])
        expected.append(
            (
                *row,
                sum(preceding),
                max(preceding, default=None),
                (preceding or [None])[-1],
            )
        )
        preceding += [] if row[3] is None else [row[3]]
    return expected


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("split_hot", [True, False])
def test_results_match_with_and_without_hot_key_splitting(spark, keys, split_hot):
    rows = make_skewed_rows()
    value_col = F.col("value")
    repartitioned_df = table(spark, rows, SCHEMA).repartition(3)
    groups = OrderedGroups.of(repartitioned_df, keys, ["time", "no"], split_hot)
    result = groups.look_back(
        total=sum_preceding(value_col), top=max_preceding(value_col)
    ).look_back(last=last_before(value_col))
    assert_same_rows(result.rows, reference_ordered_rows(rows, keyed=bool(keys)))


def test_hot_key_is_split_across_partitions(spark, configure):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 999)) AS key",
        "timestamp_micros(5) AS time",
        "id AS no",
    )
    groups = OrderedGroups.of(skewed_df, ["key"], ["time", "no"]).look_back(
        n=sum_preceding(F.lit(1))
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = groups.rows.select(
        "key", "n", F.spark_partition_id().alias("task")
    ).collect()
    hot_partition_ids = [row.task for row in rows if row.key == "hot"]
    assert (
        max(map(hot_partition_ids.count, set(hot_partition_ids)))
        < len(hot_partition_ids) / 2
    )


def test_slices_respect_row_limit_regardless_of_parallelism(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 4)
    groups = OrderedGroups.of(spark.range(20_000), [], ["id"])
    assert groups._cut_count == 5_000
    runs_df = groups.runs(F.struct("id"), lambda _, current: current["id"] % 10 > 0)
    assert (
        runs_df.filter("position = id % 10 + 1 AND first.id = id - id % 10").count()
        == 20_000
    )


def test_empty_input_produces_empty_output(spark):
    groups = OrderedGroups.of(table(spark, [], SCHEMA), ["key"], ["no"])
    assert groups.look_back(n=sum_preceding(F.lit(1))).rows.isEmpty()
