"""Join helpers for large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `MAX_BROADCAST_ROWS` rows.

    Spark would also switch to a broadcast join, but only after shuffling the join's other side.
    """
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, allowing hot keys to be split.

    Adaptive query execution broadcasts ``lookup`` if it turns out small. Otherwise it splits skewed
    partitions, but only if both sides come directly from a shuffle and nothing downstream relies
    on their partitioning; an aggregation on the same keys, before or after, prevents that.
    Adding a hash of the keys to the join keys forces a dedicated shuffle for the join.
    """
    left, right = (side.withColumn("_hash", F.xxhash64(*keys)) for side in (df, lookup))
    return left.join(right, ["_hash", *keys], how).drop("_hash")
