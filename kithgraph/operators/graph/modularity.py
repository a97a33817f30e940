"""Modularity-based community detection over a whole graph, using the Louvain method with synchronous moves."""

import logging

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.operators.graph.components import find_connected_components
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.buckets import Bucketed
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.skew import HotKeys, estimate_partitions
from kithgraph.settings import require_number

logger = logging.getLogger(__name__)

# Percentage of vertices sampled to move in each sweep. If all moved at once, neighbours would keep swapping communities.
_MOVING_PERCENT = 75


def find_modularity_communities(
    graph: Graph, resolution: float = 1.0, tolerance: float = 0.005
) -> DataFrame:
    """Return ``(id, community_id, community_size)`` for every vertex; ``community_id`` is the smallest member id.

    Vertices move to the neighbouring community with the highest modularity gain. Each community is then collapsed into
    one vertex and the process repeats until a level gains less than ``tolerance``. Finally, disconnected communities
    are split into their connected components, which can only raise modularity. Edges are weighted by their row count,
    and a ``resolution`` above 1 gives smaller communities. The result is deterministic.
    """
    require_number("resolution", resolution, above=0)
    require_number("tolerance", tolerance, above=0)
    membership = graph.vertices.selectExpr("id", "id AS community")
    level_graph = graph
    while level_graph.pair_count:
        assignments, gain = _move_vertices(
            level_graph, 2 * graph.edge_count, resolution, tolerance
        )
        hot_communities = HotKeys.counted(membership, ["community"], graph.vertex_count)
        remapped = hot_communities.join(
            membership, assignments.toDF("community", "merged"), ["community"], "id"
        )
        membership = materialize(remapped.selectExpr("id", "merged AS community"))
        if gain < tolerance:
            break
        level_graph = _coarsen_graph(level_graph, assignments)
    internal_edges = graph.with_ends(graph.pairs, membership).filter(
        "src <> dst AND src_community = dst_community"
    )
    self_loops = graph.vertices.selectExpr("id", "id")
    components = find_connected_components(
        Graph.from_links(internal_edges.select(*PAIR_COLUMNS).union(self_loops))
    )
    return components.toDF("id", "community_id", "community_size")


def _coarsen_graph(graph: Graph, assignments: DataFrame) -> Graph:
    """Collapse each community into one vertex; its internal weight becomes a self-loop."""
    community_edges = graph.with_ends(graph.pairs, assignments).select(
        "src_community", "dst_community", "weight"
    )
    pairs = community_edges.toDF(*PAIR_COLUMNS, "weight").selectExpr(
        *ORDERED_PAIR, "weight"
    )
    return Graph.from_links(aggregate(pairs, PAIR_COLUMNS, weight="sum(weight)"))


def _move_vertices(
    graph: Graph, total_volume: int, resolution: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Sweep until modularity converges; return the best ``(id, community)`` and its gain over singleton communities."""
    strengths = materialize(aggregate(graph.arcs, ["id"], strength="sum(weight)"))
    weighted_arcs = graph.at_vertices(strengths, graph.adjacency.arcs).select(
        "id", "nbr", "weight", "strength"
    )
    arcs = Bucketed.of(
        weighted_arcs, ["nbr"], graph.adjacency.sizes.totals["arcs"], graph.hubs, "id"
    )
    assignments = strengths.selectExpr("id", "id AS community", "strength")
    history = []
    while True:
        proposals = _sweep(
            graph, arcs, assignments, resolution / total_volume, len(history)
        )
        history.append(
            (round(proposals.totals["worth"] / total_volume, 9), assignments)
        )
        converged = len(history) > 1 and history[-1][0] - history[-2][0] < tolerance
        if converged or not proposals.totals["willing"]:
            break
        move_condition = "drawn" if proposals.totals["moving"] else "true"
        assignments = proposals.frame.selectExpr(
            "id", f"if({move_condition}, wish, home) AS community", "strength"
        )
    best_score, best_assignments = max(history, key=lambda entry: entry[0])
    logger.info(
        "%d sweeps over %d vertices gained %.4f modularity",
        len(history),
        graph.vertex_count,
        best_score - history[0][0],
    )
    return best_assignments.select("id", "community"), best_score - history[0][0]


def _sweep(
    graph: Graph, arcs: Bucketed, assignments: DataFrame, penalty: float, salt: int
) -> StoredTable:
    """Find each vertex's best community. The ``worth`` total is the modularity of ``assignments``, up to constants.

    A singleton joins another singleton in only one direction, chosen by hash, so the two cannot swap. The bucketed arcs
    are not shuffled. A vertex's incoming messages are shuffled once, to a single task, or to one per shard for a hub.
    """
    volumes = aggregate(
        assignments, ["community"], volume="sum(strength)", lone="count(1) = 1"
    )
    with_volumes = HotKeys.counted(assignments, ["community"], graph.vertex_count).join(
        assignments, volumes, ["community"], "id"
    )
    keys = ["id", "strength", "community", "volume", "lone"]
    neighbor_communities = arcs.at(
        with_volumes.drop("strength").withColumnRenamed("id", "nbr"), few=False
    )
    messages = neighbor_communities.selectExpr(*keys, "weight", "false AS own").union(
        with_volumes.selectExpr(*keys, "0L", "true")
    )
    shard_columns = [] if graph.hubs.shards is None else ["shard"]
    salted = (
        graph.hubs.scatter(messages, ["id"], "community", *shard_columns)
        if shard_columns
        else messages
    )
    repartitioned = salted.repartition(
        estimate_partitions(graph.spark, 2 * graph.pair_count + graph.vertex_count),
        "id",
        *shard_columns,
    )
    community_weights = aggregate(
        repartitioned, [*keys, *shard_columns], tie="sum(weight)", own="bool_or(own)"
    )
    candidates = community_weights.selectExpr(
        "*",
        f"tie - {double_literal(penalty)} * strength * (volume - if(own, strength, 0)) AS worth",
    )
    best_candidates = aggregate(
        candidates,
        ["id", "strength"],
        home="max(if(own, community, NULL))",
        alone="bool_or(own AND lone)",
        worth="max(if(own, worth, NULL))",
        best="max(struct(worth, own, xxhash64(community), community, lone))",
    )
    swap_guard_sql = "alone AND best.lone AND xxhash64(best.community) < xxhash64(home)"
    proposals = best_candidates.selectExpr(
        "id",
        "strength",
        "home",
        "worth",
        f"if({swap_guard_sql}, home, best.community) AS wish",
        f"alone OR pmod(xxhash64(id, {salt}), 100) < {_MOVING_PERCENT} AS drawn",
    )
    return store(
        proposals,
        worth="sum(worth)",
        willing="count_if(wish <> home)",
        moving="count_if(wish <> home AND drawn)",
    )
