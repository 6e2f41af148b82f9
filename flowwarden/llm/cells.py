"""Similarity joins that produce connected components without materializing all pairs.

The caller assigns each node to *cells* (blocking keys) so that any two similar nodes share one.
Tasks compare the members of a cell and emit only enough edges to keep its components connected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.batches import mark_run_starts
from flowwarden.operators.components import find_connected_components, union_components
from flowwarden.operators.joins import broadcast_if_small, skew_aware_join
from flowwarden.sources.storage import stored

TILE_ROWS = 4_096
_MAX_COMPARISON_BYTES = 8 << 20

# Takes a batch and two arrays of row indices, and returns a mask of the pairs that match.
PairVerifier = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def find_components_in_cells(
    members: DataFrame,
    verify: PairVerifier,
    tile_rows: int = TILE_ROWS,
    weight: Column | None = None,
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``members`` has the long columns ``cell`` and ``node``, a boolean ``resident``, and any columns
    that ``verify`` reads. Two members of a cell are compared if at least one is a resident.

    A cell with more than ``tile_rows`` rows, weighted by ``weight``, is split into tiles. The first
    pass compares rows within each tile, which connects most of a large cluster of near-duplicates.
    Any edge still missing has an endpoint outside the cell's largest component, and an endpoint
    that is a resident. The second pass therefore compares the smaller of these two sets with every
    tile, so no edge is missed.
    """
    weight = F.lit(1) if weight is None else weight
    tile_counts = members.groupBy("cell").agg(
        F.ceil(F.sum(weight) / tile_rows).alias("tiles")
    )
    oversized_cells = stored(tile_counts.filter("tiles > 1"), "crowded-cells")
    if oversized_count := oversized_cells.count():
        tiled = skew_aware_join(
            members,
            broadcast_if_small(oversized_cells, oversized_count),
            ["cell"],
            "left",
        )
        tiled = tiled.withColumn("tile", _hash_bucket(F.coalesce("tiles", F.lit(1))))
        components = find_connected_components(
            _find_tile_edges(tiled, members.columns, verify)
        )
        cross_tiles = _build_cross_tiles(
            tiled.filter("tiles > 1"), components, weight, tile_rows
        )
        components = find_connected_components(
            components.union(_find_tile_edges(cross_tiles, members.columns, verify))
        )
    else:
        single_tile_cells = members.withColumn("tile", F.lit(0))
        components = find_connected_components(
            _find_tile_edges(single_tile_cells, members.columns, verify)
        )
    return components.toDF("node", "root")


def join_component_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``root`` column. Nodes omitted by `find_components_in_cells` are their own root."""
    joined = skew_aware_join(nodes, roots, ["node"], "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("cell", "node"), num_buckets)


def _build_cross_tiles(
    members: DataFrame, components: DataFrame, weight: Column, tile_rows: int
) -> DataFrame:
    """Split each cell's probe rows into strips and build a new tile for every (strip, tile) pair."""
    members = stored(
        join_component_roots(members, components.toDF("node", "root")), "crowds"
    )
    weight_outside_largest = F.sum("load") - F.max("load")
    resident_weight = F.sum("residents")
    cell_stats = (
        members.groupBy("cell", "root")
        .agg(
            F.sum(weight).alias("load"),
            F.sum(weight * F.col("resident").cast("int")).alias("residents"),
        )
        .groupBy("cell")
        .agg(
            F.when(
                weight_outside_largest < resident_weight,
                F.max(F.struct("load", "root"))["root"],
            ).alias("largest"),
            F.ceil(F.least(weight_outside_largest, resident_weight) / tile_rows).alias(
                "strips"
            ),
        )
    )
    num_tiles = F.col("tiles")
    num_strips = F.col("strips")

    def assign_tiles(
        count: Column, get_tile_id: Callable[[Column], Column], resident: bool
    ) -> Column:
        return F.transform(
            F.sequence(F.lit(0), count - 1),
            lambda i: F.struct(
                get_tile_id(i).alias("tile"), F.lit(resident).alias("resident")
            ),
        )

    candidate_tiles = assign_tiles(
        num_strips, lambda strip: strip * num_tiles + F.col("tile"), False
    )
    probe_tiles = assign_tiles(
        num_tiles, lambda tile: _hash_bucket(num_strips) * num_tiles + tile, True
    )
    is_probe = F.coalesce(F.col("root") != F.col("largest"), F.col("resident"))
    assignments = F.when(is_probe, F.concat(candidate_tiles, probe_tiles)).otherwise(
        candidate_tiles
    )
    return (
        skew_aware_join(members, cell_stats.filter("strips > 0"), ["cell"])
        .withColumn("visit", F.explode(assignments))
        .withColumns({"tile": F.col("visit.tile"), "resident": F.col("visit.resident")})
    )


def _find_tile_edges(
    tiled: DataFrame, columns: list[str], verify: PairVerifier
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield _find_spanning_edges(batch, verify)

    return (
        tiled.select(*columns, "tile")
        .repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile", F.desc("resident"))
        .mapInArrow(find_edges, "high bigint, low bigint")
    )


def _mark_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return mark_run_starts(batch["cell"].to_numpy(), batch["tile"].to_numpy())


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no tile is split across two batches."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(chunk.nbytes for chunk in buffered) >= _MAX_COMPARISON_BYTES:
            combined = pa.concat_batches(buffered)
            last_tile_start = np.flatnonzero(_mark_tile_starts(combined))[-1]
            buffered = [combined.slice(last_tile_start)]
            yield combined.slice(0, last_tile_start)
    if buffered:
        yield pa.concat_batches(buffered)


def _find_spanning_edges(batch: pa.RecordBatch, verify: PairVerifier) -> pa.RecordBatch:
    """Return spanning edges by comparing each resident with the later rows in its tile.

    Comparisons are vectorized across all tiles. Pairs already in the same component are skipped.
    """
    tile_ids = np.append(np.cumsum(_mark_tile_starts(batch)), 0)
    nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    left = right = np.flatnonzero(batch["resident"].to_numpy(zero_copy_only=False))
    while len(left):
        in_same_tile = tile_ids[right + 1] == tile_ids[left]
        left = left[in_same_tile]
        right = right[in_same_tile] + 1
        unconnected = np.flatnonzero(
            roots[node_indices[left]] != roots[node_indices[right]]
        )
        matched = (
            unconnected[verify(batch, left[unconnected], right[unconnected])]
            if len(unconnected)
            else unconnected
        )
        roots = union_components(
            roots, node_indices[left[matched]], node_indices[right[matched]]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
    )
