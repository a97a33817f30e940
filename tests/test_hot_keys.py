"""Check that skewed joins salt hot vertex or pair keys across several tasks."""

import pytest

from kithgraph.operators.community.ascent import find_walk_ends
from kithgraph.operators.community.growth import CommunityGrower
from kithgraph.operators.graph.adjacency import Adjacency
from kithgraph.operators.graph.model import filter_seed_vertices
from kithgraph.operators.graph.triangles import list_triangles_with_edges
from kithgraph.operators.links.two_hop import compute_three_hop_scores
from kithgraph.runtime.skew import HotKeys
from tests.building import make_edges_df, frame, make_graph, make_weighted_graph
from tests.comparing import assert_rows

HOT_KEY_NEIGHBORS = range(10, 110)


@pytest.fixture
def shards_of(monkeypatch):
    """Return a function that counts a key's shards in each salted join so far whose input has the given column."""
    scatter_calls = []
    original_scatter = HotKeys.scatter

    def scatter_spy(self, rows, on, spread_by, name):
        scatter_calls.append(
            (
                result := original_scatter(self, rows, on, spread_by, name),
                list(on),
                name,
            )
        )
        return result

    def count_shards(key, column):
        condition = " AND ".join(f"{name} = {value}" for name, value in key.items())
        matching_calls = (
            call
            for call in scatter_calls
            if call[1] == list(key) and column in call[0].columns
        )
        return [
            df.filter(condition).select(shard_col).distinct().count()
            for df, _, shard_col in matching_calls
        ]

    monkeypatch.setattr(HotKeys, "scatter", scatter_spy)
    return count_shards


def test_seed_shared_by_many_requests_is_salted(cramped, shards_of):
    requests_df = frame(
        cramped,
        "request_id bigint, id bigint",
        [(request_id, 1) for request_id in HOT_KEY_NEIGHBORS],
    )
    seeds_df = filter_seed_vertices(
        make_graph(cramped, [(1, 2)]), requests_df, ["request_id"]
    )
    pointers_df = frame(cramped, "id bigint, next_id bigint", [(1, 2), (2, 2)])
    assert_rows(
        find_walk_ends(pointers_df, seeds_df, 1),
        [(request_id, 2, 1) for request_id in HOT_KEY_NEIGHBORS],
    )
    assert shards_of({"id": 1}, "request_id") == [4, 4]


def test_vertex_reached_by_many_searches_is_salted(cramped, shards_of):
    centers_df = frame(
        cramped,
        "request_id bigint, id bigint",
        [(request_id, 1) for request_id in HOT_KEY_NEIGHBORS],
    )
    graph = make_graph(cramped, [(1, 2), (1, 3), (2, 3), (3, 4)])
    CommunityGrower(graph, runs=("request_id",), many_runs=True).first_step(centers_df)
    assert shards_of({"id": 2}, "offer") == [4] and shards_of(
        {"id": 4}, "newcomer"
    ) == [4]


def test_hub_with_many_changed_edges_is_salted(cramped, shards_of):
    hub_edges = [(0, v, 1) for v in HOT_KEY_NEIGHBORS]
    pairs = [*hub_edges, (10, 11, 2)]
    arcs_df = frame(
        cramped,
        "id bigint, nbr bigint, age int",
        pairs + [(b, a, age) for a, b, age in pairs],
    )
    triangles_df = list_triangles_with_edges(
        arcs_df, frame(cramped, "src bigint, dst bigint, age int", hub_edges), "age"
    )
    assert_rows(triangles_df, [(0, 10, 11, [1, 1, 2])])
    assert shards_of({"id": 0}, "age") == [4]


def test_lookup_key_shared_by_many_pairs_is_salted(cramped, shards_of):
    edge_weights = {(1, v): 1 for v in HOT_KEY_NEIGHBORS} | {
        (1, 3): 2,
        (2, 3): 3,
        (2, 4): 1,
    }
    expected = [
        row
        for v in HOT_KEY_NEIGHBORS
        for row in ((2, v, 0, 0.0, 1, 6.0), (3, v, 1, 2.0, 0, 0.0))
    ]
    query_pairs_df = make_edges_df(cramped, [row[:2] for row in expected])
    assert_rows(
        compute_three_hop_scores(
            make_weighted_graph(cramped, edge_weights), query_pairs_df
        ),
        expected,
    )
    assert shards_of({"src": 1, "dst": 2}, "pair") == [4]


def test_neighbor_set_scanned_by_many_pairs_is_salted_below_hub_threshold(
    cramped, shards_of
):
    adjacency = Adjacency.from_arcs(
        frame(
            cramped,
            "id bigint, nbr bigint",
            [(v, u) for v in (0, *HOT_KEY_NEIGHBORS) for u in range(20)],
        )
    )
    assert adjacency.common_neighbors(
        make_edges_df(cramped, [(0, v) for v in HOT_KEY_NEIGHBORS])
    ).count() == 20 * len(HOT_KEY_NEIGHBORS)
    assert adjacency.hubs.shards is None and shards_of({"near": 0}, "via") == [4]
