"""Cheap approximations of graph metrics that would take far more than a few edge scans to compute exactly."""

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.graph.triangles import find_triangle_fans
from kithgraph.runtime.frames import aggregate
from kithgraph.settings import require_number

_HASH_RANGE = 2**48
_SAMPLE_GROWTH = 4

# Every candidate pair has a neighbor list of size two or more, so all pairs are sampled at this rate or above.
_FULL_SCAN_THRESHOLD = 0.5


def approx_triangle_total(graph: Graph, standard_error: float = 0.01) -> DataFrame:
    """Return one row ``(wedges, triangles, transitivity)``; ``wedges`` is exact and the others are estimates.

    Triangles are counted on a hash-based sample of the pairs. A pair's sampling probability is ``rate`` times the
    number of triangles it could have, so no sampled pair represents more than ``1 / rate`` triangles and even a small
    dense clique cannot be missed. For t triangles, this bounds the relative standard error by ``1 / sqrt(rate * t)``.
    The rate is increased until the bound is at most ``standard_error``, so a graph with few triangles is counted exactly.
    """
    require_number("standard_error", standard_error, above=0)
    min_samples = 1 / standard_error**2
    rate = min_samples / max(graph.pair_count, 1)
    while (
        triangles := _estimate_triangles_from_sample(graph, rate)
    ) * rate < min_samples and rate < _FULL_SCAN_THRESHOLD:
        rate *= _SAMPLE_GROWTH
    wedges = aggregate(
        graph.vertices, [], wedges="coalesce(sum(neighbors * (neighbors - 1) div 2), 0)"
    )
    estimates = wedges.selectExpr("wedges", f"{double_literal(triangles)} AS triangles")
    return estimates.selectExpr(
        "*", "try_divide(3 * triangles, wedges) AS transitivity"
    )


def _estimate_triangles_from_sample(graph: Graph, rate: float) -> int:
    probability_sql = f"least({double_literal(rate)} * size(own), 1)"
    sampled_fans = find_triangle_fans(
        graph,
        f"pmod(xxhash64(id, nbr), {_HASH_RANGE}) < {probability_sql} * {_HASH_RANGE}",
    )
    return round(
        sampled_fans.selectExpr(
            f"coalesce(sum(size(tips) / {probability_sql}), 0)"
        ).first()[0]
    )


def approx_two_hop_reach(graph: Graph, precision: int = 11) -> DataFrame:
    """Return ``(id, neighbors, reach)``, where ``reach`` is the estimated vertex count within two hops, including ``id``.

    Each vertex adds itself and its neighbors to a HyperLogLog sketch of ``2 ** precision`` registers, then merges its
    neighbors' sketches. A hub sends about a kilobyte along each edge instead of its neighbor list. The default precision
    has a relative standard error of 2.3%, and small counts are nearly exact.
    """
    arcs = graph.adjacency.arcs.select("id", "nbr").union(
        graph.vertices.selectExpr("id", "id")
    )
    sketches = aggregate(arcs, ["id"], sketch=f"hll_sketch_agg(nbr, {precision})")
    return aggregate(
        graph.from_neighbors(sketches, arcs),
        ["id"],
        neighbors="count(1) - 1",
        reach="greatest(hll_sketch_estimate(hll_union_agg(sketch)), count(1))",
    )
