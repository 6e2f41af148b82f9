"""Connected components of a graph represented as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.joins import skew_aware_join
from flowwarden.sources.storage import stored

EDGES_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int | None = EDGES_PER_TASK
) -> DataFrame:
    """Rewrite edges ``high > low`` until every node points to the minimum node of its component.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converges in few iterations even for long paths. Before each iteration,
    edges are evenly repartitioned, up to about ``edges_per_task`` each, and contracted locally.
    Passing None skips this, so no Python runs on executors. Minima are pre-aggregated, so even a
    node with a third of all edges never has them shuffled to a single task. Each iteration is
    checkpointed, which limits recomputation after executor loss to one iteration.
    """
    while True:
        edges = stored(edges.select("high", "low"), "edges")
        if edges_per_task:
            num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
            edges = stored(
                edges.repartition(num_partitions).mapInArrow(
                    _contract_edges, edges.schema
                ),
                "stars",
            )
            if num_partitions == 1:
                return edges
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` with ``right`` and return the new roots (each component's minimum index)."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine a partition's edges into star graphs with the same connectivity."""
    if partition_batches := list(batches):
        endpoints = pa.concat_batches(partition_batches).columns
        nodes = pc.unique(pa.concat_arrays(endpoints)).sort()
        high, low = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)
        roots = union_components(np.arange(len(nodes)), high, low)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(roots[non_roots])}
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = skew_aware_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = skew_aware_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
