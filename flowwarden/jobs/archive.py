"""Compact the prediction log's small files into a date-partitioned archive."""

import logging
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.times import utc_date
from flowwarden.sources.storage import StoragePath

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 20_000_000


def compact_prediction_log(
    predictions: DataFrame, path: str, dates: Iterable[date] | None = None
) -> DataFrame:
    """Archive the prediction log, optionally only the given ``dates``, and return the full archive.

    Only the partitions being written are replaced, so the job can be rerun for any date. Old
    partitions are moved aside only after the staged row counts have been validated against the log.
    Rebalancing coalesces a small partition into one file and splits a large one into many.
    """
    log_df = predictions.withColumn("log_date", utc_date(F.col("processed_at")))
    if dates is not None:
        log_df = _filter_by_dates(log_df, sorted(dates))
    expected_counts = _count_rows_by_date(log_df)
    spark = predictions.sparkSession
    archive_dir = StoragePath(spark, path)
    staging_dir = archive_dir.draft() / "dates"
    writer = log_df.hint("rebalance", "log_date").write.partitionBy("log_date")
    writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(str(staging_dir))
    staged_counts = _count_rows_by_date(
        spark.read.schema(log_df.schema).parquet(str(staging_dir))
    )
    if staged_counts != expected_counts:
        raise RuntimeError(
            f"{staging_dir} holds {staged_counts} rows per date, but the log has {expected_counts}"
        )
    for name in staging_dir.names():
        if name.startswith("log_date="):
            (staging_dir / name).supersede(archive_dir / name)
    staging_dir.parent.delete()
    log.info(
        "Archived %d rows of %d dates in %s",
        sum(staged_counts.values()),
        len(staged_counts),
        path,
    )
    return spark.read.schema(log_df.schema).parquet(path)


def _filter_by_dates(df: DataFrame, dates: list[date]) -> DataFrame:
    if not dates:
        return df.limit(0)
    # The range predicate on processed_at can be pushed down, so the scan skips other days' files.
    start, end = (datetime.combine(day, time(), UTC) for day in (dates[0], dates[-1]))
    in_range = (F.col("processed_at") >= start) & (
        F.col("processed_at") < end + timedelta(days=1)
    )
    return df.filter(in_range & F.col("log_date").isin(dates))


def _count_rows_by_date(df: DataFrame) -> dict[date, int]:
    return dict(df.groupBy("log_date").count().collect())
