"""Deduplicate file deliveries and assign their status. Shared by captures and flow files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.joins import skew_aware_join

IGNORED = "ignored"
DUPLICATE = "duplicate"
FAILED = "failed"


def is_watched(suffix: str) -> Column:
    """Check that ``file_path`` is a top-level file ending in ``suffix`` (case-sensitive)."""
    path = F.col("file_path")
    return path.endswith(suffix) & ~path.contains("/")


def assign_delivery_status(
    inspected: DataFrame, accepted_status: str, accepted_paths: DataFrame | None = None
) -> DataFrame:
    """Add a ``status`` column. The first valid delivery of each path gets ``accepted_status``.

    ``inspected`` has one row per delivery with ``delivery_id``, ``file_path``, ``arrived_at``,
    ``watched`` and an ``error`` that is null for a valid file. It is shuffled, so it should not
    include the file content. ``accepted_paths`` lists previously accepted paths.

    Any delivery after a path's accepted one is a duplicate, regardless of content. A failed
    delivery does not block later ones, so a corrected file can be resent.
    """
    arrival_order = F.struct("arrived_at", "delivery_id")
    first_valid = (
        inspected.filter(F.col("watched") & F.col("error").isNull())
        .groupBy("file_path")
        .agg(F.min(arrival_order).alias("_winner"))
    )
    joined = skew_aware_join(inspected, first_valid, ["file_path"], "left")
    is_duplicate = arrival_order > F.col("_winner")
    if accepted_paths is not None:
        previously_accepted = accepted_paths.select(
            "file_path", F.lit(True).alias("_taken")
        )
        joined = joined.join(previously_accepted, "file_path", "left")
        is_duplicate = is_duplicate | F.col("_taken")
    status = (
        F.when(~F.col("watched"), IGNORED)
        .when(is_duplicate, DUPLICATE)
        .when(F.col("error").isNotNull(), FAILED)
        .otherwise(accepted_status)
    )
    return (
        joined.select(*inspected.columns, status.alias("status"))
        .withColumn("error", F.when(F.col("status") == FAILED, F.col("error")))
        .drop("watched")
    )


def when_status(status: str, column: str) -> Column:
    """Return ``column`` for deliveries with the given status, and null otherwise."""
    return F.when(F.col("status") == status, F.col(column))
