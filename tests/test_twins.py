"""Tests that collapsing twin vertices into one representative does not change community search results."""

import random
from itertools import combinations

import pytest

from kithgraph.operators.community.growth import CommunityGrower, grow_communities
from kithgraph.operators.community.search import find_communities_per_request
from kithgraph.operators.graph import adjacency
from kithgraph.runtime.scratch import materialize
from kithgraph.settings import SearchSettings
from tests import brute_force
from tests.building import frame, make_graph, make_keyed_graphs, random_edges
from tests.comparing import assert_rows
from tests.watching import before_every_write


def test_hub_leaves_are_expanded_per_request_only_in_final_result(spark):
    hub = 0
    leaves = range(1000, 1600)
    cliques = [range(10 * r + 1, 10 * r + 6) for r in range(30)]
    edges = [pair for clique in cliques for pair in combinations((hub, *clique), 2)] + [
        (hub, v) for v in leaves
    ]
    requests_df = frame(
        spark,
        "request_id bigint, id bigint",
        [(r, c[0]) for r, c in enumerate(cliques)],
    )
    written_row_counts = []
    with before_every_write(lambda df: written_row_counts.append(df.count())):
        communities_df = find_communities_per_request(
            make_graph(spark, edges), requests_df
        )
    pointers = brute_force.compute_pointers(edges)
    expected = [
        (r, v, v == pointers[c[0]])
        for r, c in enumerate(cliques)
        for v in (hub, *c, *leaves)
    ]
    assert_rows(communities_df, expected)
    assert max(written_row_counts) < len(expected) / 4


def test_hub_that_becomes_unassigned_again_does_not_expand_to_all_neighbors(cramped):
    hub, ring = 0, range(100, 160)
    edges = [(2, 3), (2, 4), (3, 4), (4, 6), (3, hub), (3, 5), (5, hub)]
    edges += [(v, hub) for v in ring] * 2 + [
        (v, ring[i - 1]) for i, v in enumerate(ring)
    ]
    centers_df = frame(cramped, "run int, id bigint", [(0, 2), (0, 5)])
    growth = grow_communities(
        CommunityGrower(make_graph(cramped, edges), runs=("run",), many_runs=True),
        centers_df,
    )
    assert_rows(
        growth.trace(),
        [(0, *step) for step in brute_force.grow(edges, {2, 5}, 0.8).trace],
    )
    assert {row.id for row in growth.steps[-1].placement.collect()} == {
        hub,
        2,
        3,
        4,
        5,
        6,
    }
    assert growth.steps[-1].states.filter("id = 5").first().degree == len(ring) + 2


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_growth_with_collapsed_twins_matches_brute_force_on_random_graphs(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(adjacency, "tile_side", lambda _: 3)
    rng = random.Random(2)
    graphs = {}
    centers_by_run = {}
    for graph_id in range(150):
        edges = graphs[graph_id] = random_edges(
            rng,
            num_vertices := rng.randint(6, 14),
            rng.randint(num_vertices, 3 * num_vertices),
        )
        for first_twin_id in range(100, 140, 10):
            shared_neighbors = rng.choices(
                [*rng.choice(edges), *rng.choice(edges)], k=rng.randint(1, 3)
            )
            edges += [
                (v, u)[:: rng.choice((1, -1))]
                for v in range(first_twin_id, first_twin_id + rng.randint(4, 6))
                for u in shared_neighbors
            ]
        for run in range(3):
            centers_by_run[graph_id, run] = set(
                rng.choices(
                    sorted(brute_force.neighbor_sets(edges)), k=rng.randint(1, 5)
                )
            )
    rows = [(*key, v) for key, center_ids in centers_by_run.items() for v in center_ids]
    centers_df = materialize(frame(spark, "g int, run int, id bigint", rows))
    settings = SearchSettings(threshold=threshold)
    grower = CommunityGrower(
        make_keyed_graphs(spark, graphs),
        settings,
        ("run",),
        many_runs=True,
        all_centers=centers_df,
    )
    growth = grow_communities(grower, centers_df)
    twins = grower.regions.twins

    expected = {
        key: brute_force.grow(graphs[key[0]], center_ids, threshold)
        for key, center_ids in centers_by_run.items()
    }
    assert twins.followers.rows > 100
    assert_rows(
        growth.trace(),
        [(*key, *step) for key, outcome in expected.items() for step in outcome.trace],
    )
    assert_rows(
        twins.unfold(growth.members(), "run"),
        [
            (*key, v, v in centers_by_run[key])
            for key, outcome in expected.items()
            for v in outcome.members
        ],
    )
