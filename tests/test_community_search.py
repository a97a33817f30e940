"""Tests for seeded community search against hand-computed results and, on random graphs, brute force."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit

from kithgraph.operators.community.ascent import (
    find_ascent_basins,
    build_ascent_pointers,
    find_centers,
    walk_seeds,
)
from kithgraph.operators.community.contraction import (
    contract_graph,
    initialize_communities,
    get_original_links,
)
from kithgraph.operators.community.growth import CommunityGrower, grow_communities
from kithgraph.operators.community.offers import (
    compute_attraction_offers,
    expand_once,
    compute_merge_offers,
)
from kithgraph.operators.community.scoring import compute_vertex_scores
from kithgraph.operators.community.search import search_communities
from kithgraph.operators.result_tables import build_community_node_table
from kithgraph.runtime.scratch import materialize
from kithgraph.settings import SearchSettings
from tests import brute_force
from tests.building import (
    CLIQUE_AND_TRIANGLE,
    frame,
    make_graph,
    make_ids_df,
    make_keyed_graphs,
    random_edges,
)
from tests.comparing import assert_rows
from tests.watching import before_every_write, get_shuffle_row_counts

TWO_TRIANGLES = [(1, 2), (1, 3), (2, 3), (4, 5), (4, 6), (5, 6)]

# Each case holds: edges, centers, threshold, expected (vertices, inside, boundary) per step, expected members.
WORKED_CASES = {
    "free centre loses its own edges": (
        CLIQUE_AND_TRIANGLE,
        [1],
        0.8,
        [(7, 3, 3), (5, 5, 1), (5, 5, 1)],
        {1, 2, 3, 4, 5, 10},
    ),
    "low threshold crosses the bridge": (
        CLIQUE_AND_TRIANGLE,
        [2],
        0.4,
        [(7, 3, 3), (4, 6, 1), (4, 6, 1)],
        {1, 2, 3, 4, 5, 6, 10},
    ),
    "joining a community while it merges away": (
        [*TWO_TRIANGLES, (2, 5), (3, 6), (5, 7)],
        [1, 4],
        0.8,
        [(3, 2, 1), (2, 4, 1), (1, 5, 0), (1, 5, 0)],
        set(range(1, 8)),
    ),
    "no triangle, no growth": ([(1, 2), (2, 3)], [2], 0.8, [(3, 0, 0)], {2}),
    "offers between centres are not passed on": (
        [(1, 2), (2, 3), (1, 4), (2, 4), (2, 5), (3, 5)],
        [1, 2, 3],
        0.8,
        [(2, 4, 0), (1, 6, 0)],
        {1, 2, 3, 4, 5},
    ),
    "parallel rows block a merge": (
        [*TWO_TRIANGLES, (1, 4), (2, 5)],
        [1, 4],
        0.8,
        [(2, 2, 0), (2, 2, 0)],
        set(range(1, 7)),
    ),
    "competing offers": (
        [*TWO_TRIANGLES, (2, 9), (3, 9), (5, 9), (2, 7)],
        [1, 4],
        0.3,
        [(4, 2, 4), (2, 4, 0), (1, 6, 0)],
        {*range(1, 8), 9},
    ),
}


@pytest.fixture(scope="module")
def worked(spark):
    """Grow communities for all hand-computed cases in one run and return the trace and member rows."""
    cases = list(WORKED_CASES.values())
    graph = make_keyed_graphs(spark, {g: case[0] for g, case in enumerate(cases)})
    centers_df = frame(
        spark,
        "g int, id bigint",
        [(g, center) for g, case in enumerate(cases) for center in case[1]],
    )
    thresholds = lit([case[2] for case in cases])[col("g")]
    growth = grow_communities(
        CommunityGrower(graph, SearchSettings(threshold=0.3), run_threshold=thresholds),
        centers_df,
    )
    return sorted(growth.trace().collect()), growth.members().collect()


@pytest.mark.parametrize(("g", "name"), list(enumerate(WORKED_CASES)))
def test_growth_matches_hand_computed_results(worked, g, name):
    trace, members = worked
    *_, expected_trace, expected_members = WORKED_CASES[name]
    assert [
        (row.vertices, row.inside_weight, row.boundary_weight)
        for row in trace
        if row.g == g
    ] == expected_trace
    assert {row.id for row in members if row.g == g} == expected_members


@pytest.mark.parametrize(
    "runs", [(), ("run",)], ids=["one search per graph", "searches sharing a graph"]
)
def test_growth_matches_brute_force_on_random_graphs(spark, runs):
    rng = random.Random(len(runs))
    graphs = {
        g: random_edges(rng, size := rng.randint(8, 40), rng.randint(size, 3 * size))
        for g in range(400)
    }
    centers_by_key = {
        (g, *[run] * len(runs)): set(
            rng.choices(sorted(brute_force.neighbor_sets(edges)), k=rng.randint(1, 7))
        )
        for g, edges in graphs.items()
        for run in range(4)
    }
    key_schema = ", ".join(f"{key} int" for key in ("g", *runs))
    centers_df = frame(
        spark,
        f"{key_schema}, id bigint",
        [(*key, v) for key, centers in centers_by_key.items() for v in centers],
    )
    grower = CommunityGrower(
        make_keyed_graphs(spark, graphs),
        SearchSettings(threshold=0.4),
        runs,
        expr("(4 + g % 5) / 10"),
        many_runs=bool(runs),
    )
    growth = grow_communities(grower, materialize(centers_df))

    expected = {
        key: brute_force.grow(graphs[key[0]], centers, (4 + key[0] % 5) / 10)
        for key, centers in centers_by_key.items()
    }
    assert_rows(
        growth.trace(),
        [(*key, *step) for key, result in expected.items() for step in result.trace],
    )
    assert_rows(
        growth.members(),
        [
            (*key, v, v in centers_by_key[key])
            for key, result in expected.items()
            for v in result.members
        ],
    )
    assert_rows(
        growth.assignments(),
        [
            (*key, *pair)
            for key, result in expected.items()
            for pair in result.assignments.items()
        ],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_link_offer_matches_best_offer_of_its_edge_rows(spark, threshold):
    rng = random.Random(6)
    edges = [
        (200 * subgraph + a, 200 * subgraph + b)
        for subgraph in range(300)
        for a, b in random_edges(rng, 20, 45)
    ]
    graph = make_graph(spark, edges)
    centers = {a for a, _ in rng.sample(edges, 1200)}
    states_df = materialize(initialize_communities(graph, make_ids_df(spark, centers)))
    contracted = contract_graph(get_original_links(graph), states_df, graph.hubs)
    offers = [
        (row.id, -row.offer_rank, row.community_id)
        for row in compute_attraction_offers(contracted, threshold).collect()
    ]
    offers += [
        (v, 0, row.offered_id)
        for row in compute_merge_offers(contracted).filter("merges").collect()
        for v in row[:2]
    ]
    best_offers = {
        v: community_id for v, _, community_id in sorted(offers, reverse=True)
    }
    moves_df = (
        expand_once(contracted, threshold)
        .filter("id <> community_id")
        .select("id", "community_id")
    )
    assert len(best_offers) > 100
    assert_rows(
        moves_df,
        [
            (v, community_id)
            for v, community_id in best_offers.items()
            if v != community_id
        ],
    )


def test_scores_and_pointers_match_brute_force_on_random_graphs(spark):
    rng = random.Random(5)
    graphs = {g: random_edges(rng, 12, rng.randint(3, 40)) for g in range(100)}
    graph = make_keyed_graphs(spark, graphs)
    scores_df = materialize(compute_vertex_scores(graph))
    assert_rows(
        scores_df,
        [
            (g, *item)
            for g, edges in graphs.items()
            for item in brute_force.scores(edges).items()
        ],
    )
    expected_pointers = [
        (g, *item)
        for g, edges in graphs.items()
        for item in brute_force.compute_pointers(edges).items()
    ]
    assert_rows(build_ascent_pointers(graph, scores_df), expected_pointers)


def test_reversed_edges_and_self_loops_increase_degree_but_not_triangle_count(spark):
    graph = make_graph(spark, [(1, 2), (2, 1), (2, 3), (1, 3), (3, 3)])
    assert_rows(
        compute_vertex_scores(graph),
        [(1, 0.364127), (2, 0.364127), (3, 0.349689)],
        tolerance=1e-6,
    )


def test_walk_stops_at_max_steps_even_before_local_maximum(spark):
    graph = make_graph(spark, CLIQUE_AND_TRIANGLE)
    pointers_df = materialize(
        build_ascent_pointers(graph, materialize(compute_vertex_scores(graph)))
    )
    seeds_df = make_ids_df(spark, [5, 10])
    assert_rows(find_centers(pointers_df, seeds_df, 1), [(1, 1, False), (3, 1, False)])
    assert_rows(find_centers(pointers_df, seeds_df, 2), [(2, 2, True)])
    with pytest.raises(ValueError, match="max_steps"):
        find_centers(pointers_df, seeds_df, 0)


def test_walk_follows_cycle_until_max_steps(spark):
    pointers_df = frame(spark, "id bigint, next_id bigint", [(0, 1), (1, 2), (2, 0)])
    assert_rows(
        walk_seeds(pointers_df, make_ids_df(spark, [0]), 8),
        [(step, step % 3, 1) for step in range(9)],
    )


def test_ascent_basins_handle_long_tails_and_long_cycles(spark):
    rng = random.Random(2)
    ids = rng.sample(range(-2000, 2000), 1200)
    successors = {ids[i]: ids[i + 1] for i in range(299)} | {ids[299]: ids[230]}
    successors |= (
        {v: rng.choice(ids[300:]) for v in ids[300:]}
        | {v: v - 1 for v in range(3001, 3200)}
        | {3000: 3000}
    )

    def find_cycle(v):
        seen = []
        while v not in seen:
            seen.append(v)
            v = successors[v]
        return min(seen[seen.index(v) :]), seen.index(v), len(seen) - seen.index(v)

    pointers_df = materialize(
        frame(spark, "id bigint, next_id bigint", successors.items())
    )
    assert_rows(
        find_ascent_basins(pointers_df), [(v, *find_cycle(v)) for v in successors]
    )


def test_triangle_free_graph_has_center_as_only_member_and_zero_node_sizes(spark):
    search = search_communities(
        make_graph(spark, [(1, 2), (2, 3)]), make_ids_df(spark, [3, 3, None, 99])
    )
    nodes_df = build_community_node_table(
        search.scores, search.top_score, search.growth.members()
    )
    assert_rows(
        nodes_df, [(v, f"node{v}", v, int(v == 2), 0.0, int(v == 2)) for v in (1, 2, 3)]
    )


def test_offers_are_evaluated_per_edge_row(spark):
    graph = make_graph(
        spark, [*TWO_TRIANGLES, (4, 1), (4, 1), (2, 5), (9, 1), (2, 8), (3, 8)]
    )
    states_df = materialize(initialize_communities(graph, make_ids_df(spark, [1, 4])))
    contracted = contract_graph(get_original_links(graph), states_df, graph.hubs)
    unmerged = (1, 1 / 8, False, None)
    assert_rows(
        compute_merge_offers(contracted),
        [(4, 1, *unmerged), (4, 1, *unmerged), (1, 4, *unmerged)],
    )
    assert_rows(
        compute_attraction_offers(contracted), [(9, 1, 1.0, 1.0), (8, 1, 1.0, 2 / 6)]
    )


def test_hub_edges_are_not_replicated_for_requests_that_include_the_hub(spark):
    hub, num_requests = 0, 60
    cliques = [[10 * r + i for i in range(1, 5)] for r in range(num_requests)]
    edges = [
        (a, b) for clique in cliques for a in clique for b in (hub, *clique) if b < a
    ]
    centers_df = frame(
        spark,
        "request_id bigint, id bigint",
        [(r, clique[0]) for r, clique in enumerate(cliques)],
    )
    growth = grow_communities(
        CommunityGrower(make_graph(spark, edges), runs=("request_id",), many_runs=True),
        centers_df,
    )
    assert growth.members().filter(f"id = {hub}").count() == num_requests
    assert growth.steps[0].placement.count() == 5 * num_requests
    assert growth.steps[0].links.isEmpty()
    assert {row.boundary_weight for row in growth.trace().collect()} == {
        4 * (num_requests - 1)
    }


def test_search_shuffles_all_edges_only_for_partitioning_and_triangle_detection(
    shuffling,
):
    graph = make_graph(
        shuffling, [*CLIQUE_AND_TRIANGLE, *combinations(range(100, 140), 2)]
    )
    shuffle_sizes = []
    with before_every_write(
        lambda df: shuffle_sizes.extend(get_shuffle_row_counts(df))
    ):
        search = search_communities(graph, make_ids_df(shuffling, [5]))
    assert {row.id for row in search.growth.members().collect()} == {1, 2, 3, 4, 5, 10}
    assert len([size for size in shuffle_sizes if size > graph.pair_count / 2]) == 3
