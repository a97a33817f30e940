"""Aggregate link scores by community without enumerating all neighbour pairs of a hub.

A vertex is *bound* to its highest-degree hub. Pairs at a hub with at least one bound endpoint are aggregated in bulk,
from the count, sum and sum of squares of the weights in each community. No pair is aggregated at two hubs, because
neither endpoint would be bound at the smaller one. All other paths are enumerated. Enumerated and known pairs are then
subtracted from the bulk totals individually.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.graph.model import Graph
from kithgraph.runtime.frames import (
    aggregate,
    explode_structs_sql,
    prefix_columns,
    union_by_name,
)
from kithgraph.runtime.ranking import SortedRows
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.sieves import Sieve
from kithgraph.runtime.skew import look_up, tile_side
from kithgraph.runtime.tuning import prefer_hash_joins

_COMMUNITY_PAIR = ("community_a", "community_b")
_ORDERED_COMMUNITY_PAIR = (
    "least(src_community_id, dst_community_id) AS community_a",
    "greatest(src_community_id, dst_community_id) AS community_b",
)
# A cell identifies a pair at a hub by each endpoint's group and its position in that group, by descending weight.
_POSITION_COLUMNS = ("community_id", "bound", "place")
_CELL_KEYS = [
    "via",
    *(f"{end}_{name}" for end in PAIR_COLUMNS for name in _POSITION_COLUMNS),
]
_NEXT_CELLS = explode_structs_sql(
    [
        {"src_place": "src_place + 1", "dst_place": "dst_place"},
        {"src_place": "src_place", "dst_place": "dst_place + 1"},
    ]
)


def forecast_community_links(
    graph: Graph, known_pairs: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Aggregate the scores of pairs not in ``known_pairs`` by their endpoints' ``assignments`` ``(id, community_id)``.

    Returns ``(community_a, community_b, pairs, total_score, best_score)`` with ``community_a <= community_b``. Arcs
    to unassigned vertices are dropped before any path is generated. Nearly all of those arcs, and of the known pairs
    with an unassigned endpoint, are filtered out before the first shuffle.
    """
    member_filter = Sieve.of(
        assignments.selectExpr("bigint(id) AS id"), assignments.count()
    )
    member_arcs = member_filter.mark(graph.adjacency.arcs, member=["nbr"]).filter(
        "member"
    )
    known_member_pairs = member_filter.mark(
        known_pairs, src_member=["src"], dst_member=["dst"]
    ).filter("src_member AND dst_member")
    with prefer_hash_joins(graph.spark):
        return _compute_forecast(graph, member_arcs, known_member_pairs, assignments)


def _compute_forecast(
    graph: Graph, member_arcs: DataFrame, known_pairs: DataFrame, assignments: DataFrame
) -> DataFrame:
    arcs = graph.from_neighbors(assignments, member_arcs).select(
        "id", "nbr", "weight", "community_id"
    )
    adjacency = Adjacency.from_arcs(materialize(arcs))
    hub_size = tile_side(graph.spark)
    if adjacency.largest <= hub_size:
        return _aggregate_totals(
            _select_new_pairs(_enumerate_pairs(adjacency, known_pairs))
        )

    hubs = adjacency.sizes.frame.filter(f"neighbors > {hub_size}")
    flagged_arcs = adjacency.hubs.join(adjacency.arcs, hubs, ["id"], "nbr", "left")
    hub_arcs = _rank_hub_arcs(graph, flagged_arcs.filter("neighbors IS NOT NULL"))
    unbound_arcs = union_by_name(
        flagged_arcs.filter("neighbors IS NULL"), hub_arcs.frame.filter("NOT bound")
    ).select(*arcs.columns)
    enumerated_pairs = materialize(
        _enumerate_pairs(Adjacency.from_arcs(materialize(unbound_arcs)), known_pairs)
    )

    to_hubs = Adjacency.from_arcs(
        hub_arcs.frame.selectExpr("nbr AS id", "id AS nbr", "* EXCEPT (id, nbr)")
    )
    hub_paths = to_hubs.common_neighbors(
        enumerated_pairs.drop(*_COMMUNITY_PAIR), "weight", *_POSITION_COLUMNS
    )
    bulk_overlap = materialize(hub_paths.filter("src_bound OR dst_bound"))
    corrections = bulk_overlap.selectExpr(
        *_ORDERED_COMMUNITY_PAIR,
        "-1L AS pairs",
        "if(known, -src_weight * dst_weight, 0) AS total",
        "if(known, NULL, score + src_weight * dst_weight) AS best",
    )
    bulk_totals = materialize(_bulk(hub_arcs.frame))
    top_scores = _find_top_unlinked_scores(
        bulk_totals, bulk_overlap.filter("known"), hub_arcs
    )
    return _aggregate_totals(
        union_by_name(
            _select_new_pairs(enumerated_pairs),
            bulk_totals.selectExpr(*_ORDERED_COMMUNITY_PAIR, "pairs", "total"),
            corrections,
            top_scores,
        )
    )


def _enumerate_pairs(adjacency: Adjacency, known_pairs: DataFrame) -> DataFrame:
    """Return the pairs that have a two-hop path in ``adjacency`` or appear in ``known_pairs``."""
    wedges = adjacency.wedges("weight", "community_id")
    paths = wedges.selectExpr(
        *PAIR_COLUMNS, *_ORDERED_COMMUNITY_PAIR, "src_weight * dst_weight AS score"
    )
    community_aggs = {name: f"min({name})" for name in _COMMUNITY_PAIR}
    combined = union_by_name(
        paths, known_pairs.selectExpr(*PAIR_COLUMNS, "true AS met")
    )
    return aggregate(
        combined,
        PAIR_COLUMNS,
        score="sum(score)",
        known="count(met) > 0",
        **community_aggs,
    )


def _select_new_pairs(enumerated_pairs: DataFrame) -> DataFrame:
    return enumerated_pairs.filter("NOT known").selectExpr(
        *_COMMUNITY_PAIR, "1L AS pairs", "score AS total", "score AS best"
    )


def _aggregate_totals(partial_totals: DataFrame) -> DataFrame:
    totals = aggregate(
        partial_totals,
        _COMMUNITY_PAIR,
        pairs="sum(pairs)",
        total_score="sum(total)",
        best_score="max(best)",
    )
    return totals.filter("pairs > 0")


def _rank_hub_arcs(graph: Graph, hub_arcs: DataFrame) -> StoredTable:
    """Rank each hub's arcs by descending weight, grouped by community and by whether the neighbour is ``bound``."""
    largest_hubs = aggregate(
        hub_arcs, ["nbr"], home="max(struct(neighbors, id)).id"
    ).withColumnRenamed("nbr", "id")
    flagged_arcs = graph.from_neighbors(largest_hubs, hub_arcs).selectExpr(
        "* EXCEPT (neighbors, home)", "id = home AS bound"
    )
    return store(
        SortedRows(
            flagged_arcs, ["id", "community_id", "bound"], ["-weight", "nbr"]
        ).with_totals_before(place="1")
    )


def _bulk(hub_arcs: DataFrame) -> DataFrame:
    """Return the first cell, the number of ``pairs`` and their ``total`` score for each bulk-aggregated group pair."""
    moments = {
        "size": "count(1)",
        "sum": "sum(weight)",
        "squares": "sum(weight * weight)",
    }
    group_stats = aggregate(hub_arcs, ["id", "community_id", "bound"], **moments)
    groups = materialize(
        group_stats.selectExpr("*", "struct(community_id, bound) AS nbr", "0L AS place")
    )
    wedges = Adjacency.from_arcs(groups).wedges(*_POSITION_COLUMNS, *moments)
    inter_group = wedges.selectExpr(
        *_CELL_KEYS, "src_size * dst_size AS pairs", "src_sum * dst_sum AS total"
    )
    first_cell_exprs = ("id", *_POSITION_COLUMNS, "community_id", "bound", "1L")
    intra_group = groups.selectExpr(
        *first_cell_exprs, "size * (size - 1) div 2", "(sum * sum - squares) / 2"
    )
    return inter_group.union(intra_group).filter(
        "(src_bound OR dst_bound) AND pairs > 0"
    )


def _find_top_unlinked_scores(
    bulk_totals: DataFrame, known_pairs: DataFrame, hub_arcs: StoredTable
) -> DataFrame:
    """Return candidate ``best`` scores of unlinked bulk-aggregated pairs, including the maximum for each group pair.

    Scores never increase with either endpoint's position, so the best cell that is not a known pair is either the
    first cell or the successor of a known one.
    """
    position_structs = ", ".join(
        f"struct({', '.join(f'{end}_{name} AS {name}' for name in _POSITION_COLUMNS)})"
        for end in PAIR_COLUMNS
    )
    ordered = known_pairs.selectExpr(
        "via",
        f"least({position_structs}) AS low",
        f"greatest({position_structs}) AS high",
    )
    known_cells = ordered.select("via", "low.*", "high.*").toDF(*_CELL_KEYS)
    next_cells = known_cells.selectExpr("* EXCEPT (src_place, dst_place)", _NEXT_CELLS)
    cells = (
        bulk_totals.select(*_CELL_KEYS)
        .unionByName(next_cells)
        .join(known_cells, _CELL_KEYS, "left_anti")
    )
    ranked_neighbors = hub_arcs.frame.selectExpr(
        "id AS via", "nbr AS id", "weight", *_POSITION_COLUMNS
    )
    for end, other_end in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
        join_keys = ["via", *(f"{end}_{name}" for name in _POSITION_COLUMNS)]
        lookup_table = replace(
            hub_arcs, frame=prefix_columns(ranked_neighbors, end, ["via"])
        )
        cells = look_up(
            cells,
            lookup_table,
            join_keys,
            f"{other_end}_community_id, {other_end}_place",
        )
    return cells.filter("src <> dst").selectExpr(
        *_ORDERED_COMMUNITY_PAIR, "src_weight * dst_weight AS best"
    )
