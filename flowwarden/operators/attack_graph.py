"""Graph algorithms over detected attacks, with hosts as nodes and attacks as edges.

Both algorithms iterate until convergence. Each iteration is checkpointed to shared storage, which
keeps the query plan short and limits recomputation after executor loss to one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.components import find_connected_components
from flowwarden.operators.detections import filter_attacks_with_known_hosts
from flowwarden.operators.joins import broadcast_if_small, skew_aware_join
from flowwarden.operators.profiling import count_flows
from flowwarden.sources.storage import materialize, stored

INTERNAL_PREFIX = "10."
# Edges are pruned once comparing against recent arrivals costs about as much as pruning.
_MAX_RECENT_ITERATIONS = 16
_EDGES_PER_RECENT_ARRIVAL = 4
_SMALL_ARRIVAL_COUNT = 1_000


def find_attack_campaigns(predictions: DataFrame) -> DataFrame:
    """Assign each host involved in an attack to a campaign: its connected component.

    A campaign is identified by its smallest IP address.
    """
    ends = (
        F.greatest("src_ip", "dst_ip").alias("high"),
        F.least("src_ip", "dst_ip").alias("low"),
    )
    edges = materialize(
        count_flows(filter_attacks_with_known_hosts(predictions), *ends)
    )
    components = find_connected_components(
        edges.filter("high != low").select("high", "low")
    )
    # Attribute each edge's attacks to one endpoint to avoid double counting within a campaign.
    hosts = (
        edges.selectExpr("stack(2, high, flow_count, low, 0L) AS (host, attacks)")
        .groupBy("host")
        .agg(F.sum("attacks").alias("attacks"))
    )
    members = hosts.join(components, F.col("host") == F.col("high"), "left").select(
        "host", F.coalesce("low", "host").alias("campaign"), "attacks"
    )
    campaign_sizes = members.groupBy("campaign").agg(
        F.count("*").alias("host_count"), F.sum("attacks").alias("attack_count")
    )
    joined = skew_aware_join(members, campaign_sizes, ["campaign"])
    return joined.select("host", "campaign", "host_count", "attack_count")


def find_reachable_hosts(
    predictions: DataFrame, internal_prefix: str = INTERNAL_PREFIX
) -> DataFrame:
    """Find the internal hosts reachable from outside through a time-ordered path of attacks.

    ``reached_at`` is the earliest arrival over all such paths and ``hops`` is the length of the
    shortest, which may be a different path. Iteration n expands only the hosts whose arrival time
    improved in iteration n - 1, since only an earlier arrival makes new edges traversable.

    Each iteration stores only its improvements. Edges that cannot improve on a known arrival are
    pruned periodically, after which those arrivals no longer need to be compared against.
    """
    # A path that leaves the network could start there instead, so only edges to internal hosts matter.
    edges = stored(
        filter_attacks_with_known_hosts(predictions)
        .filter(F.col("dst_ip").startswith(internal_prefix))
        .selectExpr("src_ip", "dst_ip AS host", "processed_at AS reached_at")
        .distinct()
        .sortWithinPartitions("src_ip"),
        "attack-links",
    )
    is_internal_source = F.col("src_ip").startswith(internal_prefix)
    next_edges = edges.filter(~is_internal_source)
    edges = edges.filter(is_internal_source)
    edge_count = edges.count()
    frontiers = []
    recent_frontiers = []
    recent_count = 0
    while True:
        frontier = _find_earlier_arrivals(
            next_edges, len(frontiers) + 1, recent_frontiers
        )
        frontiers.append(frontier)
        if not (frontier_size := frontier.count()):
            min_aggs = (F.min(name).alias(name) for name in ("reached_at", "hops"))
            return _union_all(frontiers).groupBy("host").agg(*min_aggs)
        recent_frontiers = [*recent_frontiers, frontier]
        recent_count = recent_count + frontier_size
        prune_threshold = max(
            _SMALL_ARRIVAL_COUNT, edge_count / _EDGES_PER_RECENT_ARRIVAL
        )
        if (
            recent_count >= prune_threshold
            or len(recent_frontiers) > _MAX_RECENT_ITERATIONS
        ):
            edges = _prune_edges(edges, recent_frontiers, recent_count)
            edge_count = edges.count()
            recent_frontiers = []
            recent_count = 0
        sources = frontier.selectExpr("host AS src_ip", "reached_at AS since")
        next_edges = skew_aware_join(
            edges, broadcast_if_small(sources, frontier_size), ["src_ip"]
        )
        next_edges = next_edges.filter("reached_at >= since")


def _find_earlier_arrivals(
    edges: DataFrame, hops: int, frontiers: list[DataFrame]
) -> DataFrame:
    """Return the hosts that paths of ``hops`` edges reach earlier than any previous path."""
    arrivals = edges.select("host", "reached_at", F.lit(hops).alias("hops"))
    best = F.min(F.struct("reached_at", "hops")).alias("best")
    earliest = (
        _union_all([*frontiers, arrivals])
        .groupBy("host")
        .agg(best)
        .select("host", "best.*")
    )
    return stored(earliest.filter(F.col("hops") == hops), "attack-frontier")


def _prune_edges(
    edges: DataFrame, frontiers: list[DataFrame], row_count: int
) -> DataFrame:
    earliest = (
        _union_all(frontiers).groupBy("host").agg(F.min("reached_at").alias("known"))
    )
    joined = skew_aware_join(
        edges, broadcast_if_small(earliest, row_count), ["host"], "left"
    )
    remaining_edges = joined.filter("known IS NULL OR reached_at < known")
    return stored(remaining_edges.drop("known"), "attack-links")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)
