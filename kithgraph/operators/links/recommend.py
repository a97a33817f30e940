"""Recommend the top-scoring new links for each vertex without enumerating all neighbour pairs of a hub.

Paths via non-hub vertices are enumerated in full. A hub contributes only its highest-weight neighbours as candidates,
and every candidate is scored exactly. The hubs' next-highest weights give an upper bound on the score of any other
pair. A vertex whose recommendations beat that bound is resolved; for the rest the search is repeated at a greater
depth, eventually covering the full neighbour lists. This is Fagin's threshold algorithm, run for all vertices at once.
"""

import logging
import math

from pyspark.sql import DataFrame

from kithgraph.functions.pairs import PAIR_COLUMNS, link_score_key_sql
from kithgraph.operators.graph.adjacency import SIZE_TOTALS, Adjacency
from kithgraph.operators.graph.edges import BOTH_DIRECTIONS, normalize_pairs
from kithgraph.operators.links.history import ContactHistory
from kithgraph.operators.links.two_hop import split_arcs_by_hubs
from kithgraph.runtime.frames import aggregate, explode_structs_sql, union_by_name
from kithgraph.runtime.ranking import top_n_per_group
from kithgraph.runtime.scratch import StoredTable, materialize, store
from kithgraph.runtime.skew import HotKeys, estimate_partitions, tile_side, tiled_join
from kithgraph.settings import require_count, require_number

logger = logging.getLogger(__name__)

_PAIR_DIRECTIONS = explode_structs_sql(
    [{"id": "src", "other_id": "dst"}, {"id": "dst", "other_id": "src"}]
)
_INITIAL_DEPTH_PER_RANK = 3
_HUB_SIZE_PER_RANK = 10
_DEPTH_GROWTH = 8


def top_new_links(
    history: ContactHistory,
    limit: int = 10,
    recall: float = 1.0,
    hub_size: int | None = None,
) -> DataFrame:
    """Return ``(id, rank, other_id, score)``: each vertex's ``limit`` top-scoring pairs with no previous contact.

    Pairs are ordered by rounded score and then by the other id. With ``recall`` 1 the results are exact. With a lower
    value, the search stops once that fraction of all result slots is proven to score as well as in the exact results.
    Vertices with more than ``hub_size`` neighbours are hubs; for approximate results the default is ``10 * limit``, so
    which rows may be missed depends on neither the graph size nor the session configuration. For exact results
    ``hub_size`` affects only the cost, and by default hubs are the vertices whose pairs exceed one task. The hub search
    scans all other paths several times, so by default it is skipped unless the hubs have more paths than the rest.
    """
    require_count("limit", limit)
    require_number("recall", recall, above=0)
    graph = history.graph
    hub_size = hub_size or (
        _HUB_SIZE_PER_RANK * limit
        if recall < 1
        else _choose_hub_threshold(graph.adjacency)
    )
    if recall >= 1 and graph.adjacency.largest <= hub_size:
        return _rank_candidates(
            _score_unlinked_pairs_by_vertex(graph.adjacency, history.known), limit
        )

    at_hubs, at_non_hubs = split_arcs_by_hubs(
        graph, graph.vertices.filter(f"neighbors > {hub_size}")
    )
    search = _HubSearch(
        history,
        at_hubs,
        materialize(_score_unlinked_pairs(at_non_hubs, history.known)),
        limit,
    )
    pending = None
    depth = _INITIAL_DEPTH_PER_RANK * limit
    resolved_dfs, resolved_rows = [], 0
    while True:
        recommendations, unresolved = search.run(pending, depth)
        resolved_rows += recommendations.rows - unresolved.totals["listed"]
        proven_recall = (resolved_rows + unresolved.totals["good"]) / max(
            resolved_rows + limit * unresolved.rows, 1
        )
        logger.info(
            "depth %d: %d vertices unsettled, %.1f%% of the places proved",
            depth,
            unresolved.rows,
            100 * proven_recall,
        )
        if not unresolved.rows or (recall < 1 and proven_recall >= recall):
            return union_by_name(*resolved_dfs, recommendations.frame)
        pending = unresolved.frame.select("id")
        depth = depth * _DEPTH_GROWTH
        resolved_dfs.append(recommendations.frame.join(pending, "id", "left_anti"))


def _choose_hub_threshold(adjacency: Adjacency) -> int:
    """Return the maximum degree at which a vertex's paths are enumerated.

    Hubs are enumerated too if that at most doubles the number of paths.
    """
    tile_size = tile_side(adjacency.arcs.sparkSession)
    if adjacency.largest <= tile_size:
        return tile_size
    hubs = adjacency.sizes.frame.filter(f"neighbors > {tile_size}")
    (hub_path_count,) = hubs.selectExpr(SIZE_TOTALS["squares"]).first()
    return (
        adjacency.largest
        if 2 * hub_path_count <= adjacency.sizes.totals["squares"]
        else tile_size
    )


class _HubSearch:
    """Runs one iteration of the threshold algorithm at a given depth of the hubs' sorted neighbour lists."""

    def __init__(
        self,
        history: ContactHistory,
        at_hubs: Adjacency,
        non_hub_scores: DataFrame,
        limit: int,
    ):
        self._history = history
        self._at_hubs = at_hubs
        self._to_hubs = Adjacency.from_arcs(
            at_hubs.arcs.selectExpr("nbr AS id", "id AS nbr", "weight")
        )
        self._ordinary_scores = materialize(self._with_paths_over_hubs(non_hub_scores))
        self._limit = limit

    def run(
        self, pending: DataFrame | None, depth: int
    ) -> tuple[StoredTable, StoredTable]:
        """Return recommendations for the ``pending`` vertices (all if ``None``) and the vertices still unresolved."""
        top_arcs = materialize(
            top_n_per_group(self._at_hubs.arcs, ["id"], ["-weight", "nbr"], depth + 1)
        )
        arcs_to_hubs = self._only(self._to_hubs.arcs, pending, "nbr")
        candidates = self._candidates(
            arcs_to_hubs, top_arcs.filter(f"rank <= {depth}"), pending, depth
        )
        recommendations = store(_rank_candidates(candidates, self._limit))
        unresolved = self._doubts(
            recommendations.frame, arcs_to_hubs, top_arcs.filter(f"rank > {depth}")
        )
        return recommendations, store(
            unresolved, listed="coalesce(sum(listed), 0)", good="coalesce(sum(good), 0)"
        )

    def _candidates(
        self,
        arcs_to_hubs: DataFrame,
        top_arcs: DataFrame,
        pending: DataFrame | None,
        depth: int,
    ) -> DataFrame:
        """Return ``(id, other_id, score)``. A hub candidate that also has a non-hub path keeps its full, larger score."""
        tile_size = tile_side(top_arcs.sparkSession)
        top_arc_counts = self._at_hubs.sizes.frame.selectExpr(
            "id", f"least(neighbors, {depth}) AS size"
        )
        hub_paths = tiled_join(
            arcs_to_hubs.selectExpr("nbr AS via", "id AS src"),
            top_arcs.selectExpr("id AS via", "nbr AS dst"),
            ["via"],
            self._at_hubs.larger_than(tile_size * tile_size // min(depth, tile_size)),
            HotKeys.from_sizes(top_arc_counts, "size", tile_size, largest=depth),
            self._to_hubs.sizes.rows * depth,
        )
        candidate_pairs = normalize_pairs(hub_paths, "0D AS score").distinct()
        unlinked_pairs = materialize(
            candidate_pairs.join(self._history.known, list(PAIR_COLUMNS), "left_anti")
        )
        directed_scores = self._ordinary_scores.union(
            self._with_paths_over_hubs(unlinked_pairs)
        ).selectExpr(_PAIR_DIRECTIONS, "score")
        return aggregate(
            self._only(directed_scores, pending, "other_id"),
            ["id", "other_id"],
            score="max(score)",
        )

    def _with_paths_over_hubs(self, scores: DataFrame) -> DataFrame:
        paths = self._to_hubs.common_neighbors(scores, "weight").selectExpr(
            *PAIR_COLUMNS, "src_weight * dst_weight"
        )
        return aggregate(scores.union(paths), PAIR_COLUMNS, score="sum(score)")

    def _doubts(
        self, recommendations: DataFrame, arcs_to_hubs: DataFrame, next_arcs: DataFrame
    ) -> DataFrame:
        """Return ``(id, listed, good)`` for the vertices whose recommendations an unseen pair could still enter.

        Such a pair reaches ``bound`` only if it has exactly the next weight at every hub, in which case its id is at
        least ``first_id``. Otherwise it has a lower weight at some hub and scores at most ``second``. Recommendations
        that only tie with the bound can therefore be resolved too, which matters when many hub links have equal weight.
        """
        at_hubs = self._at_hubs
        next_weights = next_arcs.selectExpr(
            "id", "nbr AS first_id", "weight AS next_weight"
        )
        weaker_weight_sql = "max(if(weight < next_weight, weight, 0))"
        cutoffs = aggregate(
            at_hubs.hubs.join(at_hubs.arcs, next_weights, ["id"], "nbr"),
            next_weights.columns,
            weaker_weight=weaker_weight_sql,
        )
        bounds = aggregate(
            at_hubs.hubs.join(
                arcs_to_hubs, cutoffs.withColumnRenamed("id", "nbr"), ["nbr"], "id"
            ),
            ["id"],
            bound=link_score_key_sql("sum(weight * next_weight)"),
            second=link_score_key_sql(
                "sum(weight * next_weight) - min(weight * (next_weight - weaker_weight))"
            ),
            first_id="max(first_id)",
        )
        levels_with_bounds = bounds.join(
            recommendations.selectExpr(
                "id", "other_id", f"{link_score_key_sql()} AS level"
            ),
            "id",
            "left",
        )
        counts = aggregate(
            levels_with_bounds,
            ["id"],
            listed="count(level)",
            good="count_if(level >= bound)",
            safe="count_if(level > bound OR (level = bound AND level > second AND other_id < first_id))",
        )
        return counts.filter(f"safe < {self._limit}")

    def _only(
        self, df: DataFrame, pending: DataFrame | None, salt_column: str
    ) -> DataFrame:
        return (
            df
            if pending is None
            else self._history.graph.hubs.join(
                df, pending, ["id"], salt_column, "left_semi"
            )
        )


def _score_unlinked_pairs(adjacency: Adjacency, known_pairs: DataFrame) -> DataFrame:
    """Score the pairs not in ``known_pairs``. They have no direct link, so only two-hop paths contribute."""
    scores = aggregate(
        adjacency.wedges("weight"), PAIR_COLUMNS, score="sum(src_weight * dst_weight)"
    )
    return scores.join(known_pairs, list(PAIR_COLUMNS), "left_anti")


def _score_unlinked_pairs_by_vertex(
    adjacency: Adjacency, known_pairs: DataFrame
) -> DataFrame:
    """Return ``(id, other_id, score)`` for all unlinked pairs, co-located by vertex for per-partition top-N pruning.

    Each vertex's adjacency list is shuffled to its neighbours, and paths are exploded only in the tasks that aggregate
    them, with the partition count based on the number of paths. If any list is too long for that, all lists are split
    into the same pages by a hash of the neighbour id.
    """
    spark = known_pairs.sparkSession
    num_partitions = estimate_partitions(spark, adjacency.sizes.totals["squares"])
    page_sql = f"pmod(hash(bigint(nbr)), {math.ceil(max(adjacency.largest, 1) / tile_side(spark))}) AS page"
    arcs = adjacency.arcs.select("id", "nbr", "weight").repartition(
        num_partitions, "id"
    )
    adjacency_lists = aggregate(
        arcs.selectExpr("*", page_sql),
        ["id", "page"],
        ends="collect_list(struct(nbr, weight))",
    )
    two_hop_lists = adjacency.tiles.join(
        arcs, adjacency_lists.hint("merge"), ["id"], "nbr"
    ).selectExpr(
        "nbr AS id", "page", "weight", "ends.nbr AS others", "ends.weight AS onward"
    )
    known_arcs = known_pairs.selectExpr(BOTH_DIRECTIONS).selectExpr(
        "id", page_sql, "array(nbr) AS others"
    )
    combined = union_by_name(two_hop_lists, known_arcs).repartition(
        num_partitions, "id", "page"
    )
    paths = combined.selectExpr(
        "id", "page", "weight", "onward", "posexplode(others) AS (place, other_id)"
    )
    scores = aggregate(
        paths,
        ["id", "page", "other_id"],
        score="sum(weight * onward[place])",
        met="max(weight IS NULL)",
    )
    return scores.filter("NOT met AND id <> other_id").select("id", "other_id", "score")


def _rank_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    with_levels = candidates.selectExpr("*", f"{link_score_key_sql()} AS level")
    return top_n_per_group(with_levels, ["id"], ["-level", "other_id"], limit).select(
        "id", "rank", "other_id", "score"
    )
