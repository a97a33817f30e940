"""Triangle listing and counting. Edge direction, duplicates and self-loops do not affect which triangles exist."""

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import ORDERED_PAIR, PAIR_COLUMNS
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.graph.edges import vertices
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import aggregate, explode_structs_sql, union_by_name
from kithgraph.runtime.scratch import materialize, store
from kithgraph.runtime.skew import look_up

CORNERS = ("id_a", "id_b", "id_c")
SORTED_CORNERS = (
    "least(src, via) AS id_a",
    "greatest(src, least(dst, via)) AS id_b",
    "greatest(dst, via) AS id_c",
)
SIDES = explode_structs_sql(
    [
        {"src": "id_a", "dst": "id_b", "via": "id_c"},
        {"src": "id_a", "dst": "id_c", "via": "id_b"},
        {"src": "id_b", "dst": "id_c", "via": "id_a"},
    ]
)


def find_triangle_fans(graph: Graph, edge_filter: str = "true") -> DataFrame:
    """Find each triangle once, on the edge between its two lowest-degree vertices: ``(*by, id, nbr, own, tips)``.

    ``tips`` lists the third vertices and is a subset of ``own``, the higher-ranked neighbours of ``id``.
    ``edge_filter`` is a SQL predicate on the other columns that selects the edges to check.
    """
    neighbor_lists = graph.upward_lists
    base_edges = neighbor_lists.filter("size(above) > 1").selectExpr(
        *graph.by, "id", "explode(above) AS nbr", "above AS own"
    )
    joined = graph.from_neighbors(neighbor_lists, base_edges.filter(edge_filter))
    return joined.selectExpr(
        *graph.by, "id", "nbr", "own", "array_intersect(own, above) AS tips"
    )


def list_triangles(graph: Graph) -> DataFrame:
    """Return ``(*by, id_a, id_b, id_c)`` for every triangle, with ascending ids."""
    triangles = find_triangle_fans(graph).selectExpr(
        *graph.by, "id AS src", "nbr AS dst", "explode(tips) AS via"
    )
    return triangles.selectExpr(*graph.by, *ORDERED_PAIR, "via").selectExpr(
        *graph.by, *SORTED_CORNERS
    )


def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``(*by, id, degree, triangles, clustering)`` for every vertex.

    ``clustering`` is the local clustering coefficient, or 0 if the vertex has fewer than two neighbours.
    """
    explode_corners_sql = "posexplode(if(size(tips) > 0, concat(array(id, nbr), tips), NULL)) AS (place, corner)"
    corners = find_triangle_fans(graph).selectExpr(
        *graph.by, "id AS sender", "size(tips) AS fan", explode_corners_sql
    )
    messages = corners.selectExpr(
        *graph.by, "corner AS id", "sender", "if(place < 2, fan, 1) AS triangles"
    )
    max_messages = graph.most_triangles + 2 * graph.pair_count
    counts = aggregate(
        union_by_name(graph.delivered(messages, max_messages), graph.vertices),
        [*graph.by, "id"],
        degree="max(degree)",
        triangles="coalesce(sum(triangles), 0)",
        neighbors="max(neighbors)",
    )
    clustering_sql = "if(neighbors < 2, 0D, 2 * triangles / (double(neighbors) * (neighbors - 1))) AS clustering"
    return counts.selectExpr(*graph.by, "id", "degree", "triangles", clustering_sql)


def count_edge_common_neighbors(graph: Graph) -> DataFrame:
    """Return ``(*by, src, dst, common, shares_neighbor)`` for every pair.

    A self-loop makes a vertex its own neighbour, and so a common neighbour of each of its edges.
    """
    keys = [*graph.by, *PAIR_COLUMNS]
    pairs_with_stats = graph.with_ends(graph.pairs, graph.vertices)
    loop_count_sql = "if(src = dst, src_neighbors + 1, int(src_has_loop) + int(dst_has_loop)) AS common"
    triangle_edges = list_triangles(graph).selectExpr(*graph.by, SIDES, "1L AS common")
    counts = aggregate(
        union_by_name(
            pairs_with_stats.selectExpr(*keys, loop_count_sql), triangle_edges
        ),
        keys,
        common="sum(common)",
    )
    return counts.selectExpr("*", "common > 0 AS shares_neighbor")


def list_triangles_with_edges(
    arcs: DataFrame, target_edges: DataFrame, value_column: str
) -> DataFrame:
    """List the distinct triangles containing any of the distinct ``(src, dst, value_column)`` pairs in ``target_edges``.

    ``arcs`` must hold ``(id, nbr, value_column)`` for at least all edges incident to those pairs' endpoints. Returns
    ``(id_a, id_b, id_c, sides)``, where ``sides`` is the sorted array of the three edges' values. The cost scales with
    the size of the change rather than the size of the graph.
    """
    target_edges = target_edges.filter("src <> dst").select(*PAIR_COLUMNS, value_column)
    incident_arcs = look_up(
        arcs.filter("id <> nbr"),
        store(vertices(target_edges)),
        ["id"],
        "nbr",
        "left_semi",
    )
    local_adjacency = Adjacency.from_arcs(materialize(incident_arcs))
    sides_sql = f"sort_array(array({value_column}, src_{value_column}, dst_{value_column})) AS sides"
    return (
        local_adjacency.common_neighbors(target_edges, value_column)
        .selectExpr(*SORTED_CORNERS, sides_sql)
        .distinct()
    )
