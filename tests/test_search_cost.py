"""Test that community search hash-joins small tables, avoids sorting the stored arcs and matches brute force."""

import random
from itertools import product

from kithgraph.operators.community.growth import CommunityGrower, grow_communities
from kithgraph.operators.community.scoring import compute_vertex_scores
from kithgraph.operators.community.search import search_communities
from kithgraph.runtime.skew import ROWS_PER_TASK_SETTING, is_small
from kithgraph.settings import SearchSettings
from tests import brute_force
from tests.building import CLIQUE_AND_TRIANGLE, make_graph, make_ids_df, random_edges
from tests.comparing import assert_rows
from tests.watching import (
    before_every_write,
    get_bucketed_join_types,
    get_executed_plan,
    get_shuffle_row_counts,
)


def test_stored_arcs_use_shuffled_hash_join_even_with_salted_hub(shuffling):
    shuffling.conf.set(ROWS_PER_TASK_SETTING, "25")
    graph = make_graph(
        shuffling, [*CLIQUE_AND_TRIANGLE, *((100, leaf) for leaf in range(101, 131))]
    )
    plans = []
    with before_every_write(lambda df: plans.append(get_executed_plan(df))):
        search = search_communities(graph, make_ids_df(shuffling, [5]))
    assert graph.hubs.shards is not None
    assert get_bucketed_join_types(plans) == {"ShuffledHashJoin"}
    assert_rows(
        search.growth.assignments(),
        list(brute_force.grow(CLIQUE_AND_TRIANGLE, {1}, 0.8).assignments.items()),
    )


def test_small_state_table_is_broadcast_to_links_and_assigned_vertices(shuffling):
    shuffling.conf.set(ROWS_PER_TASK_SETTING, "400")
    rng = random.Random(4)
    edges = random_edges(rng, 300, 700)
    centers = {a for a, _ in rng.sample(edges, 60)}
    for i, center in enumerate(sorted(centers)):
        path_midpoints = range(1000 + 30 * i, 1030 + 30 * i, 2)
        edges += [edge for v in path_midpoints for edge in ((center, v), (v, v + 1))]
    grower = CommunityGrower(
        make_graph(shuffling, edges), SearchSettings(threshold=0.5)
    )
    growth = grow_communities(grower, make_ids_df(shuffling, centers))
    expected = brute_force.grow(edges, centers, 0.5)
    assert len(growth.steps) > 2 and not any(
        is_small(step.scratch) for step in growth.steps[:2]
    )
    assert_rows(growth.trace(), expected.trace)
    assert_rows(growth.assignments(), list(expected.assignments.items()))
    assert get_shuffle_row_counts(growth.steps[2].trail.placement()) == []


def test_zero_centrality_is_not_propagated_to_neighbours(shuffling):
    graph = make_graph(shuffling, product(range(20), range(20, 40)))
    graph.lay_out()
    scores_df = compute_vertex_scores(graph)
    assert sum(get_shuffle_row_counts(scores_df)) == 40
    assert_rows(scores_df, [(v, 0.0) for v in range(40)])
