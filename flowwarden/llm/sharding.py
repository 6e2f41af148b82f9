"""Split documents into size-balanced shards using histogram sort (Kale and Krishnan, 1993).

Each pass computes exact byte and row counts below a set of split points across all partitions.
The next pass adds split points wherever a shard boundary is still too far from its target. These
passes read only keys and sizes. Full rows are shuffled once, after the boundaries have converged.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from flowwarden.functions.arrays import constant_array, count_at_most
from flowwarden.llm.corpus import isolate_columns, text_or_empty
from flowwarden.operators.once import with_columns_once
from flowwarden.session import get_shuffle_partitions
from flowwarden.sources.storage import stored

TOLERANCE = 0.001
_SPLIT_POINTS_PER_BIN = 32
_BINS_PER_TASK = 8
_SMALL_BIN_ROWS = 100
_KEY_DIGITS = 16


def shard_documents(
    docs: DataFrame,
    shards: int,
    order: Sequence[Column] | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (gapless index within the shard).

    Shards are contiguous ranges of ``order``, a sequence of integer expressions over ``doc_id``
    and ``text`` sorted with nulls last. The default order is the text hash followed by the id.
    This randomizes the corpus while keeping identical texts adjacent, and in the same shard unless
    balancing requires a split.

    Each boundary deviates from its target by at most ``tolerance`` times the shard size in bytes,
    or half the largest document, whichever is greater. Shards may therefore be empty when there
    are few or very long documents. Null text has size 1. Duplicate rows and rows with a null id
    each get their own slot. Other columns are preserved unless their name conflicts with an added
    column. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    working_df, restore_columns = isolate_columns(docs, "doc_id", "text")
    key_parts = order or (F.xxhash64(text_or_empty()), F.col("doc_id"))
    size = F.octet_length(text_or_empty()).cast("long") + 1
    keyed_df = with_columns_once(
        working_df, {"key": F.concat(*map(_to_sortable_hex, key_parts)), "size": size}
    )
    histogram = _refine_histogram(
        stored(keyed_df.select("key", "size"), "shard-keys"), shards, tolerance
    )
    if histogram.unsettled():
        # Each bin that still needs splitting has a single key, so append a unique tiebreaker.
        tiebreaker = _to_sortable_hex(F.monotonically_increasing_id())
        keyed_df = stored(
            keyed_df.withColumn("key", F.concat("key", tiebreaker)), "numbered-rows"
        )
        histogram = _refine_histogram(keyed_df, shards, tolerance)

    shard_by_bin, first_slot_by_bin = histogram.layout()
    binned_df = keyed_df.withColumn(
        "bin", _bin_index([row.least for row in histogram.bins[1:]])
    )
    rank = F.row_number().over(Window.partitionBy("bin").orderBy("key")) - 1
    shard_columns = {
        "shard": constant_array(shard_by_bin, "int")[F.col("bin")],
        "slot": constant_array(first_slot_by_bin, "bigint")[F.col("bin")] + rank,
    }
    return restore_columns(
        binned_df.withColumns(shard_columns), "size", "shard", "slot"
    )


@dataclass
class _Histogram:
    """Non-empty bins between split points, in key order. Bin count does not scale with data size."""

    bins: list[Row]
    shards: int
    tolerance: float
    tasks: int

    def __post_init__(self):
        self.bytes_below = [0, *accumulate(row.bytes for row in self.bins)]
        self.rows_below = [0, *accumulate(row.rows for row in self.bins)]

    def unsettled(self) -> list[Row]:
        """Return bins that contain an out-of-tolerance boundary or are too large for one task."""
        total_bytes = self.bytes_below[-1]
        total_rows = self.rows_below[-1]
        max_doc_size = max((row.largest for row in self.bins), default=0)
        max_error = max(self.tolerance * total_bytes / self.shards, max_doc_size / 2)
        coarse_bins = {
            bin_index for bin_index, _, error in self._splitters() if error > max_error
        }

        def is_oversized(row: Row) -> bool:
            fraction = max(row.bytes / total_bytes, row.rows / total_rows)
            return row.rows > _SMALL_BIN_ROWS and fraction * self.tasks > 1

        return [
            row
            for index, row in enumerate(self.bins)
            if index in coarse_bins or is_oversized(row)
        ]

    def layout(self) -> tuple[list[int], list[int]]:
        """Return each bin's shard id and the slot of its first row."""
        first_bins = [0, *(edge for _, edge, _ in self._splitters())]
        shard_ids = [
            bisect_right(first_bins, index) - 1 for index in range(len(self.bins))
        ]
        row_offsets = self.rows_below
        return shard_ids, [
            row_offsets[i] - row_offsets[first_bins[shard]]
            for i, shard in enumerate(shard_ids)
        ]

    def _splitters(self) -> list[tuple[int, int, float]]:
        """Return (containing bin, nearest bin edge, error in bytes) for each target boundary."""
        splitters = []
        for shard in range(1, self.shards if self.bins else 0):
            target = self.bytes_below[-1] * shard / self.shards
            bin_index = bisect_right(self.bytes_below, target) - 1
            error, edge = min(
                (abs(self.bytes_below[e] - target), e)
                for e in (bin_index, bin_index + 1)
            )
            splitters.append((bin_index, edge, error))
        return splitters


def _refine_histogram(keyed_df: DataFrame, shards: int, tolerance: float) -> _Histogram:
    """Refine the histogram until every bin either needs no further split or has a single key."""
    num_tasks = get_shuffle_partitions(keyed_df.sparkSession)
    split_points: list[str] = []
    while True:
        bin_stats_df = keyed_df.groupBy(_bin_index(split_points).alias("bin")).agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.max("size").alias("largest"),
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
        )
        histogram = _Histogram(
            sorted(bin_stats_df.collect()), shards, tolerance, num_tasks
        )
        new_split_points = set()
        for row in histogram.unsettled():
            proportional_bins = (
                _BINS_PER_TASK
                * max(num_tasks, shards)
                * row.bytes
                // histogram.bytes_below[-1]
            )
            new_split_points |= _interpolate_split_points(
                row.least, row.greatest, max(_SPLIT_POINTS_PER_BIN, proportional_bins)
            )
        if not new_split_points:
            return histogram
        split_points = sorted(
            new_split_points.union(row.least for row in histogram.bins)
        )


def _interpolate_split_points(min_key: str, max_key: str, num_steps: int) -> set[str]:
    """Return evenly spaced keys above ``min_key``, interpolating the first key part that differs.

    Rows that share a leading key part are therefore split only when they make up an entire bin
    that needs refinement.
    """
    for prefix_len in range(_KEY_DIGITS, len(min_key) + 1, _KEY_DIGITS):
        low, high = int(min_key[:prefix_len], 16), int(max_key[:prefix_len], 16)
        if low < high:
            return {
                f"{high - (high - low) * step // num_steps:0{prefix_len}X}"
                for step in range(num_steps)
            }
    return set()


def _bin_index(split_points: Sequence[str]) -> Column:
    return count_at_most(
        constant_array(split_points, "string"), len(split_points), F.col("key")
    )


def _to_sortable_hex(part: Column) -> Column:
    """Encode an integer as an order-preserving hex string, mapping null to the maximum value."""
    unsigned = F.coalesce(part.cast("long").bitwiseXOR(F.lit(-(1 << 63))), F.lit(-1))
    return F.lpad(F.hex(unsigned), _KEY_DIGITS, "0")
