"""Reports on the final communities, computed on the original graph.

``assignments`` is a stored table ``(id, community_id)`` with at most one row per vertex.
"""

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS, vertex_score_key_sql
from kithgraph.operators.graph.edges import normalize_pairs
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.ranking import top_n_per_group
from kithgraph.settings import require_count


def compute_community_quality(
    graph: Graph, assignments: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return ``(community_id, size, inside_edges, cut_edges, conductance, leader_id)``.

    ``conductance`` is the cut size divided by the smaller of the community's volume and its complement's, or null if
    that is 0. The leader is the highest-scoring vertex, with ties broken by smallest id.
    """
    leader_sort_key = f"struct(-{vertex_score_key_sql()}, id) AS claim"
    vertices = (
        assignments.join(graph.vertices, "id")
        .join(scores, "id")
        .selectExpr("community_id", "degree", leader_sort_key)
    )
    internal_edges = (
        _join_endpoint_communities(graph, assignments)
        .filter("src = dst")
        .selectExpr("src AS community_id", "weight")
    )
    totals = aggregate(
        union_by_name(vertices, internal_edges),
        ["community_id"],
        size="count(degree)",
        inside_edges="coalesce(sum(weight), 0)",
        volume="sum(degree)",
        leader_id="min(claim).id",
    )
    return totals.selectExpr(
        "community_id",
        "size",
        "inside_edges",
        "volume - 2 * inside_edges AS cut_edges",
        f"try_divide(volume - 2 * inside_edges, least(volume, {2 * graph.edge_count} - volume)) AS conductance",
        "leader_id",
    )


def compute_community_links(graph: Graph, assignments: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` per pair of distinct communities, weighted by the number of edge rows between them."""
    return aggregate(
        normalize_pairs(_join_endpoint_communities(graph, assignments), "weight"),
        PAIR_COLUMNS,
        weight="sum(weight)",
    )


def find_community_fringe(
    graph: Graph, assignments: DataFrame, limit: int = 5
) -> DataFrame:
    """Return ``(community_id, rank, id, ties, share)`` for each community's top ``limit`` unassigned neighbours.

    ``ties`` counts the vertex's edges into the community. Vertices are ranked by ``share``, which is ``ties / degree``.
    """
    require_count("limit", limit)
    unassigned_vertices = graph.vertices.select("id", "degree").join(
        assignments, "id", "left_anti"
    )
    arcs = graph.at_vertices(unassigned_vertices, graph.from_neighbors(assignments))
    edge_counts = aggregate(
        arcs, ["community_id", "id", "degree"], ties="sum(forward + backward)"
    )
    shares = edge_counts.selectExpr(
        "community_id", "id", "ties", "ties / degree AS share"
    )
    top_candidates = top_n_per_group(
        shares, ["community_id"], ["-share", "-ties", "id"], limit
    )
    return top_candidates.select("community_id", "rank", "id", "ties", "share")


def compute_membership_changes(members: DataFrame) -> DataFrame:
    """Compare the members ``(snapshot, id)`` of each snapshot with those of the next older one.

    Returns ``(snapshot, id, status)`` with the status ``joined``, ``left`` or ``stayed``.
    """
    aligned_members = members.selectExpr(
        "id", "posexplode(array(snapshot, snapshot - 1)) AS (older, snapshot)"
    ).filter("snapshot >= 0")
    status = "CASE WHEN count(1) = 2 THEN 'stayed' WHEN max(older) = 0 THEN 'joined' ELSE 'left' END"
    return aggregate(aligned_members, ["snapshot", "id"], status=status)


def _join_endpoint_communities(graph: Graph, assignments: DataFrame) -> DataFrame:
    """Map both endpoints of each pair to their communities. On a bucketed graph, only members' pairs are shuffled."""
    member_arcs = graph.at_vertices(
        assignments.withColumnRenamed("community_id", "home")
    )
    unique_pairs = member_arcs.filter("id < nbr OR (id = nbr AND incoming > 0)")
    labeled_pairs = graph.from_neighbors(assignments, unique_pairs)
    return labeled_pairs.selectExpr(
        "home AS src", "community_id AS dst", "forward + backward AS weight"
    )
