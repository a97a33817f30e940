"""Vertex scores based on triangle centrality, which are highest at the centre of triangle-dense clusters."""

from pyspark.sql import DataFrame

from kithgraph.functions.literals import double_literal
from kithgraph.operators.graph.model import Graph
from kithgraph.operators.graph.triangles import triangle_counts
from kithgraph.runtime.frames import aggregate, union_by_name
from kithgraph.runtime.scratch import materialize
from kithgraph.settings import require_number

# The probability mass of a normal distribution within one standard deviation, used as a vertex's self-weight at sigma 1.
ONE_SIGMA_MASS = 0.6826


def compute_triangle_centrality(graph: Graph) -> DataFrame:
    """Return ``(*by, id, degree, triangles, centrality)``, with ``centrality = triangles / degree * ln(degree)``."""
    centrality_expr = "triangles / degree * ln(degree) AS centrality"
    return triangle_counts(graph).selectExpr(
        *graph.by, "id", "degree", "triangles", centrality_expr
    )


def smooth_scores(graph: Graph, centrality: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return ``(*by, id, score)``: a weighted average of each vertex's ``centrality`` and its neighbours' mean.

    Each neighbour counts once per edge. ``centrality`` must have a row for every vertex. Zeros contribute nothing to
    the sum, so they are filtered out before message passing.
    """
    require_number("sigma", sigma, above=0)
    self_weight = ONE_SIGMA_MASS / sigma
    keys = [*graph.by, "id"]
    neighbor_centrality = graph.from_neighbors(
        centrality.filter("centrality <> 0").select(*keys, "centrality")
    )
    messages = neighbor_centrality.selectExpr(
        *keys, "nbr AS sender", "(forward + backward) * centrality AS heard"
    )
    received_messages = graph.delivered(messages, 2 * graph.pair_count)
    with_degree = (
        centrality
        if "degree" in centrality.columns
        else centrality.join(graph.vertices, keys)
    )
    score_expr = f"{double_literal(self_weight)} * max(own) + {double_literal(1 - self_weight)} * coalesce(sum(heard), 0) / max(degree)"
    return aggregate(
        union_by_name(
            received_messages,
            with_degree.selectExpr(*keys, "centrality AS own", "degree"),
        ),
        keys,
        score=score_expr,
    )


def compute_vertex_scores(graph: Graph, sigma: float = 1.0) -> DataFrame:
    """Return ``(*by, id, score)``: smoothed triangle centrality."""
    centrality = materialize(
        compute_triangle_centrality(graph).select(
            *graph.by, "id", "degree", "centrality"
        )
    )
    return smooth_scores(graph, centrality, sigma)
