"""End-to-end seeded community search, for a single request or a batch of requests."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from kithgraph.operators.community.ascent import build_ascent_pointers, find_walk_ends
from kithgraph.operators.community.growth import (
    CommunityGrower,
    GrowthResult,
    grow_communities,
)
from kithgraph.operators.community.scoring import compute_vertex_scores
from kithgraph.operators.graph.model import Graph, filter_seed_vertices
from kithgraph.runtime.frames import aggregate
from kithgraph.runtime.scratch import StoredTable, materialize, shuffles_released, store
from kithgraph.runtime.skew import HotKeys, tile_side, tiled_join
from kithgraph.runtime.threads import run_concurrently
from kithgraph.runtime.tuning import prefer_hash_joins
from kithgraph.settings import SearchSettings

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchResult:
    """The result of a search: vertex scores ``(*by, id, score)``, the maximum score, and the community growth result."""

    scores: DataFrame
    top_score: float
    growth: GrowthResult

    @property
    def graph(self) -> Graph:
        """The graph that was searched."""
        return self.growth.graph


def search_communities(
    graph: Graph, seeds: DataFrame, settings: SearchSettings = SearchSettings()
) -> SearchResult:
    """Find the communities of ``seeds``, a DataFrame with an ``id`` column, in each of the graphs in ``graph``."""
    graph.lay_out()
    scores, centers = compute_scores_and_centers(graph, seeds, settings)
    return SearchResult(
        scores.frame,
        scores.totals["top"],
        grow_communities(CommunityGrower(graph, settings), centers),
    )


def find_communities_per_request(
    graph: Graph, requests: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``(request_id, id, is_center)``: the community members of each request, as if it were searched alone.

    ``requests`` has the columns ``(request_id, id)``. Scores and pointers are computed once, and requests whose seeds
    lead to the same centers share one search. Center sets are compared by size and a 128-bit digest. Twins
    (structurally equivalent vertices, such as a hub's leaves) are collapsed during growth and expanded in the result.
    """
    with shuffles_released(graph.spark):
        _precompute_hubs(graph)
        _, centers = compute_scores_and_centers(
            graph, requests, settings, ["request_id"]
        )
        grower = CommunityGrower(
            graph, settings, runs=("search_id",), many_runs=True, all_centers=centers
        )
        return grower.regions.twins.unfold(
            _compute_members_per_request(grower, centers), "request_id"
        )


def _compute_members_per_request(
    grower: CommunityGrower, centers: DataFrame
) -> DataFrame:
    """Grow communities once per distinct set of ``centers``, then join the members back to the matching requests."""
    digest_sql = "struct(count(1), bit_xor(xxhash64(1, id)), bit_xor(xxhash64(2, id)))"
    digests = store(aggregate(centers, ["request_id"], digest=digest_sql))
    search_ids = aggregate(digests.frame, ["digest"], search_id="min(request_id)")
    hot_digests = HotKeys.counted(digests.frame, ["digest"], digests.rows)
    searches = materialize(
        hot_digests.join(digests.frame, search_ids, ["digest"], "request_id").drop(
            "digest"
        )
    )

    search_centers = centers.join(
        searches.filter("request_id = search_id"), "request_id"
    ).select("search_id", "id")
    members = store(grow_communities(grower, materialize(search_centers)).members())
    tile_size = tile_side(centers.sparkSession)
    request_members = tiled_join(
        searches.withColumnRenamed("request_id", "src"),
        members.frame.withColumnRenamed("id", "dst"),
        ["search_id"],
        HotKeys.counted(searches, ["search_id"], digests.rows, tile_size),
        HotKeys.counted(members.frame, ["search_id"], members.rows, tile_size),
        members.rows,
    )
    return request_members.selectExpr("src AS request_id", "dst AS id", "is_center")


def compute_scores_and_centers(
    graph: Graph,
    seeds: DataFrame,
    settings: SearchSettings = SearchSettings(),
    run_keys: Sequence[str] = (),
) -> tuple[StoredTable, DataFrame]:
    """Materialize the vertex scores, with their maximum in ``totals["top"]``, and the centers ``(*by, *run_keys, id)``.

    ``run_keys`` lists extra columns of ``seeds`` that identify independent runs. A one-step walk only needs pointers
    for the seeds.
    """
    with prefer_hash_joins(graph.spark):
        return _compute_scores_and_centers(graph, seeds, settings, run_keys)


def _compute_scores_and_centers(
    graph: Graph, seeds: DataFrame, settings: SearchSettings, run_keys: Sequence[str]
) -> tuple[StoredTable, DataFrame]:
    store_scores = partial(_store_scores, graph, settings.sigma)
    if settings.max_steps == 1 and not run_keys:
        scores = store_scores()
        pointers = build_ascent_pointers(
            graph, scores.frame, among=seeds.select("id").distinct()
        )
        return scores, materialize(
            pointers.selectExpr(*graph.by, "next_id AS id").distinct()
        )
    scores, seed_vertices = run_concurrently(
        graph.spark,
        store_scores,
        lambda: materialize(filter_seed_vertices(graph, seeds, run_keys)),
    )
    if settings.max_steps == 1:
        pointers = build_ascent_pointers(
            graph, scores.frame, among=seed_vertices.select(*graph.by, "id")
        )
    else:
        pointers = materialize(build_ascent_pointers(graph, scores.frame))
    return scores, materialize(
        find_walk_ends(pointers, seed_vertices, settings.max_steps, graph.by).drop(
            "walkers"
        )
    )


def _store_scores(graph: Graph, sigma: float) -> StoredTable:
    return store(compute_vertex_scores(graph, sigma), top="coalesce(max(score), 0)")


def _precompute_hubs(graph: Graph) -> None:
    """Materialize the graph's lazily computed vertices and hubs before multiple threads access them concurrently."""
    logger.info(
        "searching %d vertices%s",
        graph.vertex_count,
        "" if graph.hubs.shards is None else " with split hubs",
    )
