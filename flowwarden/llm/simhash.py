"""Near-duplicate detection using SimHash (Charikar, 2002) and a join on segment popcounts.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping one bit changes
one count by one, so the Manhattan distance between two embeddings is a lower bound on the Hamming
distance between their fingerprints. A grid-based range join finds candidate pairs within the
radius, and only those are verified by exact Hamming distance.

A single grid over all axes would have tens of thousands of neighbours per cell, so the axes are
partitioned across ``radius // 2 + 1`` grids of unit cells. Two points within the radius are at
most one step apart in at least one grid, so each point only needs to probe the next lower cell
along each axis. With billions of points these cells grow too large, and more grids with more axes
are used instead.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.batches import expand_counts, lengths_to_offsets, split_batches
from flowwarden.llm.cells import (
    TILE_ROWS,
    find_components_in_cells,
    join_component_roots,
)
from flowwarden.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    select_key_and_text,
    isolate_columns,
    join_document_metadata,
)
from flowwarden.operators.joins import skew_aware_join
from flowwarden.sources.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_SEGMENT_BITS = 2
_SEGMENT_MASK = (1 << _SEGMENT_BITS) - 1
_SEGMENT_SHIFTS = range(0, 64, _SEGMENT_BITS)
_EVEN_BITS_MASK = np.uint64(0x5555555555555555)
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
# Probabilities that two random segments have equal popcounts, and that a popcount is nonzero.
_SAME_COUNT, _POSITIVE_COUNT = 3 / 8, 3 / 4
_COMPARISONS_PER_SHUFFLED_ROW = 50
_MAX_EXTRA_BLOCKS = 3

# The axes of a grid, each identified by the bit offset of its segment.
Grid = Sequence[int]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Words are lowercased (ASCII only), and a fingerprint bit is set if it is set in more than half
    of the XXH64 shingle hashes. Text shorter than ``shingle_words`` forms a single shingle; text
    that is null or has no words gets fingerprint 0. Fingerprints are connected if their Hamming
    distance is at most ``max_distance``, and ``component_id`` is the minimum id in the connected
    component.

    All rows are returned, including duplicates. Rows with a null id are clustered normally, and a
    component containing only such rows has a null id. Other columns are ignored. Empty input
    produces empty output. Fingerprints are deduplicated before the join, so exact duplicates do
    not add to its cost.
    """
    fingerprints_df, distinct_df, representatives_df = _group(
        docs, shingle_words, max_distance, tile_rows
    )
    component_ids_df = representatives_df.select(
        "root", F.col("document.doc_id").alias("component_id")
    )
    labeled_df = skew_aware_join(
        distinct_df.select("fingerprint", "root"), component_ids_df, ["root"]
    )
    return skew_aware_join(fingerprints_df, labeled_df, ["fingerprint"]).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last and ties are broken by text hash. If
    several rows have the same id and text, an arbitrary one is kept.
    """
    working_df, restore_columns = isolate_columns(docs, "doc_id", "text")
    fingerprints_df, _, representatives_df = _group(
        working_df, shingle_words, max_distance, TILE_ROWS
    )
    keyed_df = working_df.withColumn("document", document_key())
    retained_df = join_document_metadata(
        keyed_df, representatives_df.select("document"), "left_semi"
    )
    has_duplicate_keys = fingerprints_df.agg(
        F.count("*") != F.count_distinct("document")
    ).first()[0]
    return restore_columns(
        retained_df.dropDuplicates(["document"]) if has_duplicate_keys else retained_df
    )


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each consecutive group of ``counts[i]`` hashes."""
    # Count eight bit positions at once, one per byte lane of a uint64. Chunks are capped at 255
    # hashes so the lanes cannot overflow.
    chunk_counts = -(-counts // 255)
    group_index, chunk_index = expand_counts(chunk_counts)
    chunk_starts = lengths_to_offsets(counts)[group_index] + 255 * chunk_index
    non_empty = counts > 0
    majority = np.zeros(len(counts), np.uint64)
    for shift in range(8 if len(hashes) else 0):
        lanes = np.add.reduceat((hashes >> shift) & _BYTE_LSB_MASK, chunk_starts)
        lanes = lanes.view(np.uint8).reshape(-1, 8)
        bit_counts = np.add.reduceat(
            lanes, np.flatnonzero(chunk_index == 0), dtype=np.int64
        )
        majority[non_empty] |= (2 * bit_counts > counts[non_empty, None]).view(
            np.uint64
        ).ravel() << shift
    return majority.view(np.int64)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Manhattan distance between the fingerprints' segment popcounts.

    Counts are unary-encoded as 00, 01 or 11, so the Hamming distance between two encodings equals
    the absolute difference between the counts.
    """

    def to_unary_counts(fingerprints: np.ndarray) -> np.ndarray:
        low, high = (
            (fingerprints.view(np.uint64) >> bit) & _EVEN_BITS_MASK for bit in (0, 1)
        )
        return (low | high) | (low & high) << 1

    return np.bitwise_count(to_unary_counts(left) ^ to_unary_counts(right))


def build_covering_grids(radius: int, extra_blocks: int = 0) -> list[Grid]:
    """Build grids such that any two points within ``radius`` are at most one step apart in one.

    By the pigeonhole principle, the points differ by at most one step in some group of axes. If
    the remaining axes are split into blocks, excluding the right ``radius - 1`` blocks still
    leaves at most one step in total. A group can therefore be extended by ``extra_blocks`` blocks,
    provided that a grid is built for every combination of them.
    """
    num_groups, grids = radius // 2 + 1, []
    num_blocks = max(radius - 1, 0) + extra_blocks
    for group in range(num_groups):
        group_axes = _SEGMENT_SHIFTS[group::num_groups]
        other_axes = [axis for axis in _SEGMENT_SHIFTS if axis not in group_axes]
        blocks = [other_axes[block::num_blocks] for block in range(num_blocks)]
        grids += [
            tuple(chain(group_axes, *selected))
            for selected in combinations(blocks, extra_blocks)
        ]
    return list(dict.fromkeys(grids))


def select_cheapest_grids(radius: int, num_points: int) -> list[Grid]:
    """Return the `build_covering_grids` result with the lowest shuffle and comparison cost.

    The estimate assumes ``num_points`` uniformly random fingerprints.
    """

    def estimate_cost(grid: Grid) -> float:
        cells_per_point = 1 + _POSITIVE_COUNT * len(grid)
        points_per_cell = num_points * _SAME_COUNT ** len(grid)
        return cells_per_point * (_COMPARISONS_PER_SHUFFLED_ROW + points_per_cell)

    candidates = (
        build_covering_grids(radius, extra_blocks)
        for extra_blocks in range(_MAX_EXTRA_BLOCKS + 1)
    )
    return min(candidates, key=lambda grids: sum(map(estimate_cost, grids)))


def cluster_fingerprints(
    distinct_df: DataFrame,
    radius: int,
    tile_rows: int = TILE_ROWS,
    grids: Sequence[Grid] | None = None,
) -> DataFrame:
    """Add each row's connected component ``root``. The ``fingerprint`` values must be distinct.

    Any ``grids`` from `build_covering_grids` give the same result. The default is the cheapest
    option for the row count.
    """
    if not 0 <= radius < 64:
        raise ValueError("The distance must be between 0 and 63 bits")

    def verify_pairs(
        batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        left_nodes, right_nodes = (
            batch["node"].to_numpy()[indices] for indices in (left, right)
        )
        is_match = manhattan_distance(left_nodes, right_nodes) <= radius
        is_match[is_match] = (
            hamming_distance(left_nodes[is_match], right_nodes[is_match]) <= radius
        )
        return is_match

    nodes_df = distinct_df.withColumn("node", F.col("fingerprint"))
    cells_df = _assign_grid_cells(
        nodes_df, grids or select_cheapest_grids(radius, distinct_df.count())
    )
    roots_df = find_components_in_cells(cells_df, verify_pairs, tile_rows)
    return join_component_roots(nodes_df, roots_df).drop("node")


def _group(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's root and each root's minimum document key."""
    fingerprints_df = stored(_compute_fingerprints(docs, shingle_words), "fingerprints")
    min_document = F.min("document").alias("document")
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(min_document),
        "distinct-fingerprints",
    )
    distinct_df = stored(
        cluster_fingerprints(distinct_df, radius, tile_rows), "linked-fingerprints"
    )
    return fingerprints_df, distinct_df, distinct_df.groupBy("root").agg(min_document)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def build_shingles(text: bytes) -> list[bytes]:
        words = text.lower().split()
        shifted = (words[i:] for i in range(min(shingle_words, len(words))))
        return list(map(b" ".join, zip(*shifted, strict=False)))

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles_per_doc = list(
                map(build_shingles, batch["text"].cast(pa.binary()).to_pylist())
            )
            hashes = map(
                xxhash.xxh64_intdigest,
                chain.from_iterable(shingles_per_doc),
                repeat(SEED),
            )
            counts = np.fromiter(map(len, shingles_per_doc), np.int64)
            fingerprints = majority_bits(
                np.fromiter(hashes, np.uint64, counts.sum()), counts
            )
            yield pa.record_batch(
                {"document": batch["document"], "fingerprint": fingerprints}
            )

    return select_key_and_text(docs).mapInArrow(
        fingerprint_batches, f"document {DOCUMENT_KEY_TYPE}, fingerprint bigint"
    )


def _assign_grid_cells(nodes_df: DataFrame, grids: Sequence[Grid]) -> DataFrame:
    """Assign each point, per grid, to its own cell (``resident``) and the adjacent lower cells."""
    popcounts = {
        f"axis_{shift}": F.bit_count(
            F.shiftrightunsigned("node", shift).bitwiseAND(_SEGMENT_MASK)
        )
        for shift in _SEGMENT_SHIFTS
    }
    home_cells, neighbour_cells = {}, []
    for grid_index, grid in enumerate(grids):
        axes = (F.col(f"axis_{shift}") for shift in grid)
        strides = [
            (axis, len(grids) * (_SEGMENT_BITS + 1) ** i) for i, axis in enumerate(axes)
        ]
        home_col = f"home_{grid_index}"
        home_cells[home_col] = sum(
            (axis.cast("long") * stride for axis, stride in strides), F.lit(grid_index)
        )
        neighbour_cells += [
            F.when(axis > 0, F.col(home_col) - stride) for axis, stride in strides
        ]
    assigned_df = nodes_df.withColumns(popcounts).withColumns(home_cells)
    return (
        assigned_df.select(
            "node",
            F.posexplode(F.array(*home_cells, *neighbour_cells)).alias("place", "cell"),
        )
        .filter("cell IS NOT NULL")
        .select("cell", "node", (F.col("place") < len(grids)).alias("resident"))
    )
