"""Batch and streaming access to Parquet tables, plus helpers for small model metadata tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.schema import MESSAGE_SCHEMA, PACKET_SCHEMA, PREDICTION_SCHEMA, Taxonomy
from flowwarden.sources.storage import StoragePath, stored

# Tables with a fixed schema. The flow table is excluded because it may have extra statistics.
TABLE_SCHEMAS = {
    "label_families": "raw_label string, attack_category string",
    "captures": "capture_id bigint, file_path string, arrived_at timestamp, content binary",
    "packets": PACKET_SCHEMA,
    "inbox_files": "delivery_id bigint, file_path string, arrived_at timestamp, content string",
    "flow_messages": MESSAGE_SCHEMA,
    "prediction_log": PREDICTION_SCHEMA,
    "model_bundles": (
        "model_name string, feature_names array<string>, label_names array<string>, "
        "feature_stds array<double>, coefficients array<array<double>>, intercepts array<double>"
    ),
    "forest_trees": (
        "tree_id bigint, nodes array<struct<feature_index: int, threshold: double, "
        "left_child: int, right_child: int, class_shares: array<double>>>"
    ),
    "api_requests": (
        "request_id bigint, received_at timestamp, counter_name string, "
        "posted struct<event_type: string, event_source: string, message: string>"
    ),
    "api_counters": "counter_name string, counter_value bigint, updated_at timestamp",
}

# By default, file streams skip files that are more than a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"
MAX_LABELS = 10_000
_SPLIT_BYTES = 128 << 20
_SPLITS_PER_CORE_AND_BATCH = 2
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table. Set ``spread`` to repartition a small one before expensive per-row work."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    df = reader.parquet(table_path(data_dir, name))
    return _repartition_if_small(df, table_path(data_dir, name)) if spread else df


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch input size in bytes that keeps every core of the cluster busy."""
    return (
        spark.sparkContext.defaultParallelism
        * _SPLITS_PER_CORE_AND_BATCH
        * _SPLIT_BYTES
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Stream a table from ``data_dir`` in micro-batches sized to the cluster."""
    return _read_stream(
        spark, data_dir, name, spread, maxBytesPerTrigger=get_max_batch_bytes(spark)
    )


def stream_deliveries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table of delivered files with no limit on micro-batch size.

    Arrival order decides which delivery of a path is used, and a table's files are unordered, so
    ingestion must see the entire backlog before splitting it into chunks.
    """
    return _read_stream(spark, data_dir, name, spread=True)


def _read_stream(
    spark: SparkSession, data_dir: str, name: str, spread: bool, **options
) -> DataFrame:
    # File streams require a folder or a glob; the braces turn a single file path into a glob.
    pattern = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    df = stream_parquet(spark, pattern, TABLE_SCHEMAS[name], **options)
    return _repartition_if_small(df, table_path(data_dir, name)) if spread else df


def stream_parquet(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Stream a Parquet table from the beginning, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    return reader.options(**options).parquet(path)


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table with fewer input splits than cores. Larger tables are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, total_bytes = StoragePath(df.sparkSession, path).size()
    return (
        df.repartition(cores)
        if num_files < cores and total_bytes < cores * _SPLIT_BYTES
        else df
    )


def write_flows_parquet(flows_df: DataFrame, path: str) -> None:
    """Write a flow table. Dictionary encoding is disabled because statistics rarely repeat.

    An existing table stays in place until the new one is complete, and is then archived.
    """
    target_path = StoragePath(flows_df.sparkSession, path)
    writer = flows_df.write.option("parquet.enable.dictionary", False).option(
        "compression", "snappy"
    )
    if target_path.exists():
        staging_path = target_path.parent.draft()
        writer.parquet(str(staging_path))
        staging_path.supersede(target_path)
    else:
        writer.parquet(path)


def materialize_flows(flows_df: DataFrame, prefix: str) -> DataFrame:
    """Materialize flows with `stored`, using light compression as they are read only a few times."""
    return stored(flows_df, prefix, **_FAST_PARQUET_OPTIONS)


def read_flows_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a flow table, inferring the schema to include any extra statistics columns."""
    return spark.read.parquet(path)


def read_taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    """Read the mapping from raw training labels to attack families."""
    families_df = read_table(spark, data_dir, "label_families")
    return dict(sorted(collect_at_most(families_df, MAX_LABELS, "labels")))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows. Raise ValueError instead of truncating if there are more."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients, via Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
