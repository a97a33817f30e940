"""A single growth step, in which communities attract free (unassigned) vertices and merge with each other.

Each edge row is evaluated independently; parallel edges are never summed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from kithgraph.functions.literals import double_literal
from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.community.contraction import ContractedGraph, explode_edge_rows
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.sieves import Sieve
from kithgraph.runtime.skew import (
    HotKeys,
    fits_broadcast,
    repeat_rows,
    coalesce_if_small,
)

# The rank of every merge offer. Only communities receive merge offers, so they all tie and the smallest id is chosen.
MERGE_RANK = 0.5

# SQL aggregates over the output of ``expand_once`` that measure the fitness of its input graph.
INSIDE_WEIGHT = "coalesce(sum(inside_edges), 0)"
BOUNDARY_WEIGHT = "coalesce(sum(boundary), 0)"
FITNESS = f"try_divide({INSIDE_WEIGHT}, {INSIDE_WEIGHT} + {BOUNDARY_WEIGHT})"

_IS_INTER_COMMUNITY = "(src_in_community AND dst_in_community)"
_MAX_EDGE_WEIGHT = "greatest(bundle, least(forward + backward, 1L))"
# A link's highest offer rank comes from either its maximum-weight row from ``src`` or a backward row.
_FORWARD_WEIGHT = "nullif(greatest(bundle, least(forward, 1)), 0)"
_LINK_RANK = f"""if({_IS_INTER_COMMUNITY}, {double_literal(MERGE_RANK)}, greatest(
    if({_FORWARD_WEIGHT} / if(src_in_community, dst_degree, src_degree) > needed, {_FORWARD_WEIGHT} / src_degree, NULL),
    if(backward > 0 AND 1 / if(src_in_community, dst_degree, src_degree) > needed, 1 / dst_degree, NULL)))"""


def compute_attraction_offers(
    graph: ContractedGraph, threshold: float | Column = 0.8
) -> DataFrame:
    """Return ``(*keys, id, community_id, share, offer_rank)`` for each edge row type that attracts its free endpoint.

    ``share`` is the row's weight divided by the free endpoint's degree and must exceed ``threshold``. ``offer_rank`` is
    the weight divided by the degree of the row's ``src``, regardless of which endpoint is free.
    """
    attracting_edges = _score_edge_rows(graph, threshold, 1.0).filter(
        "NOT between_communities AND offered_id IS NOT NULL"
    )
    free_endpoint = "if(src_in_community, dst, src) AS id"
    return attracting_edges.selectExpr(
        *graph.keys,
        free_endpoint,
        "offered_id AS community_id",
        "ratio AS share",
        "offer_rank",
    )


def compute_merge_offers(
    graph: ContractedGraph, merge_threshold: float = 0.5
) -> DataFrame:
    """Return ``(*keys, src, dst, weight, ratio, merges, offered_id)`` for each edge row between two communities.

    ``ratio`` is the row's share of the total edge weight incident to either endpoint. If it exceeds
    ``merge_threshold``, both endpoints are offered the smaller id.
    """
    inter_community_edges = repeat_rows(
        _score_edge_rows(graph, 1.0, merge_threshold).filter("between_communities"),
        "copies",
    )
    return inter_community_edges.selectExpr(
        *graph.keys,
        *PAIR_COLUMNS,
        "weight",
        "ratio",
        "offered_id IS NOT NULL AS merges",
        "offered_id",
    )


def expand_once(
    graph: ContractedGraph,
    threshold: float | Column = 0.8,
    merge_threshold: float = 0.5,
) -> DataFrame:
    """Apply each vertex's highest-ranked offer, breaking ties by smallest id, and return the new states.

    Updates are synchronous, so a vertex that joins B keeps B's id even if B merges into A in the same step. The states
    have four additional columns: ``offered``; ``entering``, set for an outer vertex that has just received its first
    offer; that vertex's ``outer_degree``; and ``boundary``, which sums to the edge weight between communities and free
    vertices before the update. ``threshold`` may be an expression over the keys, to set it per search.

    A link makes an offer if its maximum-weight row does, and only to the endpoint that can be reassigned: the free one,
    or the one with the larger id.
    """
    links = _with_endpoint_attributes(
        graph, _prefilter_links(graph, threshold), threshold
    )
    link_offers = links.selectExpr(
        "*",
        "if(src_in_community, dst, src) AS id",
        f"if({_MAX_EDGE_WEIGHT} > 0L, {_offered_id_sql(_MAX_EDGE_WEIGHT, merge_threshold)}, NULL) AS offer",
    )
    # With a threshold of at least 0.5, no vertex can receive competing attraction offers, so ranking can be skipped.
    skip_ranking = not isinstance(threshold, Column) and threshold >= 0.5
    best_offers = aggregate(
        link_offers.filter(f"src = dst OR {_IS_INTER_COMMUNITY} OR offer IS NOT NULL"),
        [*graph.keys, "id"],
        offer=(
            "min(offer)"
            if skip_ranking
            else f"min(if(offer IS NULL, NULL, struct(-{_LINK_RANK}, offer))).offer"
        ),
        outer_degree="max(outer_degree)",
        shared=f"sum(if({_IS_INTER_COMMUNITY}, 2L * (forward + backward + bundle), 0L))",
        **{name: f"sum({name})" for name in ("collapsed", "inside_edges", "degree")},
    )
    is_entering = "offer IS NOT NULL AND collapsed = 0L"
    return best_offers.selectExpr(
        *graph.keys,
        "id",
        "coalesce(offer, id) AS community_id",
        "inside_edges > 0L OR offer IS NOT NULL AS in_community",
        "offer IS NOT NULL AS offered",
        f"{is_entering} AS entering",
        f"if({is_entering}, 1L, collapsed) AS collapsed",
        "inside_edges",
        f"if({is_entering}, outer_degree + degree, degree) AS degree",
        f"if({is_entering}, outer_degree, NULL) AS outer_degree",
        "if(inside_edges > 0L, degree - shared, 0L) AS boundary",
    )


def compute_community_fitness(states: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, inside_weight, boundary_weight, fitness)`` for the input graph of :func:`expand_once`.

    The boundary consists of the edges with exactly one endpoint in a community. ``fitness`` is the inside weight
    divided by the sum of both weights, or null if both are 0.
    """
    return aggregate(
        states,
        keys,
        inside_weight=INSIDE_WEIGHT,
        boundary_weight=BOUNDARY_WEIGHT,
        fitness=FITNESS,
    )


def _can_broadcast_vertices(graph: ContractedGraph) -> bool:
    return fits_broadcast(graph.table.sparkSession, graph.stored.totals["vertices"])


def _prefilter_links(graph: ContractedGraph, threshold: float | Column) -> DataFrame:
    """Return the graph's rows. If a shuffle is needed, drop most links too weak to attract an outer endpoint."""
    links = coalesce_if_small(graph.stored)
    keys = graph.keys
    if _can_broadcast_vertices(graph):
        return links
    vertex_filter = Sieve.of(
        graph.vertices.select(*keys, "id"), graph.stored.totals["vertices"]
    )
    flagged_links = vertex_filter.mark(
        links, **{f"{endpoint}_in_view": [*keys, endpoint] for endpoint in PAIR_COLUMNS}
    )
    exceeds_threshold = (
        expr(f"try_divide({_MAX_EDGE_WEIGHT}, outer_degree)") > threshold
    )
    return flagged_links.filter(
        exceeds_threshold | expr("src_in_view AND dst_in_view")
    ).select(*links.columns)


def _score_edge_rows(
    graph: ContractedGraph, threshold: float | Column, merge_threshold: float
) -> DataFrame:
    """Return the edge rows incident to a community with ``ratio``, ``offer_rank`` and a nullable ``offered_id``."""
    edges = _with_endpoint_attributes(
        graph, explode_edge_rows(graph.links, [*graph.keys, "outer_degree"]), threshold
    )
    return edges.filter("src_in_community OR dst_in_community").selectExpr(
        "*",
        f"{_IS_INTER_COMMUNITY} AS between_communities",
        f"{_weight_ratio_sql('weight')} AS ratio",
        f"if({_IS_INTER_COMMUNITY}, {double_literal(MERGE_RANK)}, weight / src_degree) AS offer_rank",
        f"{_offered_id_sql('weight', merge_threshold)} AS offered_id",
    )


def _with_endpoint_attributes(
    graph: ContractedGraph, edges: DataFrame, threshold: float | Column
) -> DataFrame:
    """Add ``in_community`` and ``degree`` for both endpoints, and the threshold as ``needed``."""
    can_broadcast = _can_broadcast_vertices(graph)
    hubs, vertices = (
        (HotKeys(), broadcast(graph.vertices))
        if can_broadcast
        else (graph.hubs, graph.vertices)
    )
    enriched_edges = hubs.join_ends(edges, vertices, graph.keys, "left").selectExpr(
        *edges.columns,
        *(
            f"coalesce({endpoint}_in_community, false) AS {endpoint}_in_community"
            for endpoint in PAIR_COLUMNS
        ),
        *(
            f"coalesce({endpoint}_degree, 0L) + if({endpoint}_collapsed > 0L, 0L, outer_degree) AS {endpoint}_degree"
            for endpoint in PAIR_COLUMNS
        ),
    )
    return enriched_edges.withColumn("needed", lit(threshold))


def _weight_ratio_sql(weight: str) -> str:
    """Return SQL for a row's share of the edge weight at its free endpoint, or at both communities if neither is free."""
    return f"""{weight} / CASE WHEN NOT src_in_community THEN src_degree
                               WHEN NOT dst_in_community THEN dst_degree
                               ELSE src_degree + dst_degree - {weight} END"""


def _offered_id_sql(weight: str, merge_threshold: float) -> str:
    """Return SQL for the community id offered by a row with the given ``weight``, or null if it makes no offer."""
    return f"""CASE WHEN {_weight_ratio_sql(weight)} > if({_IS_INTER_COMMUNITY}, {double_literal(merge_threshold)}, needed)
                    THEN least(if(src_in_community, src, NULL), if(dst_in_community, dst, NULL)) END"""
