from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowwarden.session import preferring
from flowwarden.sources.batch_tables import (
    BatchTable,
    CompactedTable,
    KeyedTable,
    SnapshotTable,
)
from flowwarden.sources.storage import StoragePath, make_unique_path, get_shared_folder
from flowwarden.sources.tables import (
    collect_at_most,
    read_flows_parquet,
    write_flows_parquet,
)
from tests.builders import table
from tests.compare import assert_same_rows

SCHEMA = "key string, value int"


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert make_unique_path(cluster_session, "job").startswith(
        "hdfs:///shared/flowwarden/job-"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master, {}))
    local_session = make_stub_session("local[2]", {})
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_preferred_settings_are_temporary_and_do_not_override_session_conf(
    spark, configure
):
    set_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    configure({set_key: "5"})
    with preferring(spark, {set_key: "7", unset_key: "7"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("5", "7")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("5", None)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    for name in "ab":
        (folder / name).write_text(f"é {name}")
    with pytest.raises(FileExistsError):
        (folder / "a").rename(folder / "b")
    assert [(folder / name).read_text() for name in folder.names()] == ["é a", "é b"]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    store = BatchTable(spark, str(tmp_path / "t"), SCHEMA)
    df = table(spark, [("a", 1)], SCHEMA)
    assert store.read().isEmpty()
    bad_df = spark.range(8).select(
        F.lit("x").alias("key"), F.expr("int(7 / (7 - id)) AS value")
    )
    with pytest.raises(PySparkException):
        store.append(0, bad_df)
    assert store.read().isEmpty()
    assert store.append(0, df) and not store.append(0, bad_df) and store.append(1, df)
    assert (store.read().count(), store.read(before=1).count()) == (2, 1)


def test_compaction_preserves_rows_and_ignores_draft_left_by_crash(spark, tmp_path):
    store = CompactedTable(
        spark, str(tmp_path), SCHEMA, cluster_by="value", compact_every=2
    )
    for batch_id in range(4):
        store.append(batch_id, table(spark, [("a", batch_id)] * 2, SCHEMA))
    (tmp_path / "_draft-crashed").mkdir()
    assert_same_rows(store.read(), [("a", value) for value in range(4)] * 2)
    store.append(4, table(spark, [("b", 4)], SCHEMA))
    assert (store.read().count(), store.read(before=3).count()) == (9, 6)
    assert_same_rows(store.batch(3), [("a", 3)] * 2)


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path):
    store = CompactedTable(
        spark, str(tmp_path), SCHEMA, "key", F.col("value"), compact_every=2
    )
    batches = [[0, 1], [2], [3], [1], [], [], [4]]
    for batch_id, batch in enumerate(batches):
        store.append(batch_id, table(spark, [("a", value) for value in batch], SCHEMA))
    merged = sorted(
        f"{path.parent.name[-1]}:{path.name[-1]}" for path in tmp_path.glob("*/part=*")
    )
    assert merged == ["0:0", "0:1", "0:2", "1:1", "1:3"]
    assert_same_rows(
        store.read(), [("a", value) for batch in batches for value in batch]
    )
    assert_same_rows(
        store.read(partitions=lambda part: part == 1), [("a", 1), ("a", 1), ("a", 4)]
    )


@pytest.mark.parametrize("partition", [None, "ascii(key)"])
def test_keyed_table_keeps_latest_versions_across_compactions(
    spark, tmp_path, partition
):
    options = {"partition": partition and F.expr(partition), "compact_every": 2}
    store = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], **options)
    batches = [
        ({"a": 0, "b": 0, None: 0}, []),
        ({"a": 1}, ["a", "b"]),
        ({None: 2}, []),
        ({}, ["a"]),
        ({"b": 4}, []),
    ]
    expected = {}
    for batch_id, (upserts, deletes) in enumerate(batches):
        deletes_df = table(spark, [(key,) for key in deletes], "key string")
        assert store.merge(batch_id, table(spark, upserts.items(), SCHEMA), deletes_df)
        assert not store.merge(batch_id, table(spark, [("replayed", 9)], SCHEMA))
        assert_same_rows(store.read(before=batch_id), expected.items())
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert_same_rows(store.read(), expected.items())
    assert all(
        "generation-2" in path or "merged-" in path
        for path in store.read().inputFiles()
    )


def test_snapshot_table_expires_only_its_own_old_snapshots(spark, tmp_path):
    previous_store, store = (
        SnapshotTable(spark, str(tmp_path), SCHEMA, keep=2) for _ in range(2)
    )
    assert store.read().isEmpty()
    for batch_id, writer in enumerate([previous_store, store, store, store]):
        assert writer.replace(batch_id, table(spark, [("a", batch_id)], SCHEMA))
    assert not store.replace(3, table(spark, [], SCHEMA))
    assert store.snapshots.batch_ids() == [0, 2, 3]
    assert_same_rows(store.read(), [("a", 3)])
    assert_same_rows(store.read(before=3), [("a", 2)])


def test_overwrite_preserves_table_on_failure_and_keeps_backup_on_success(
    spark, tmp_path
):
    path = str(tmp_path / "flows")
    write_flows_parquet(table(spark, [("a", 1)], SCHEMA), path)
    original_df = read_flows_parquet(spark, path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_flows_parquet(
            original_df.selectExpr("key", "1 div (value - 1) AS value"), path
        )
    write_flows_parquet(original_df.selectExpr("key", "value + 1 AS value"), f"{path}/")
    assert_same_rows(read_flows_parquet(spark, path), [("a", 2)])
    (backup_path,) = tmp_path.glob("_replaced/flows-*")
    assert_same_rows(read_flows_parquet(spark, str(backup_path)), [("a", 1)])
