"""Test that no adjacency lists are stored for leaf vertices, which dominate short periods of a contact log."""

from kithgraph.operators.community.search import search_communities
from tests import brute_force
from tests.building import CLIQUE_AND_TRIANGLE, make_ids_df, make_keyed_graphs
from tests.comparing import assert_rows


def test_leaves_are_excluded_from_triangle_search(spark):
    edges_with_leaves = [*CLIQUE_AND_TRIANGLE, *((1, leaf) for leaf in range(100, 130))]
    graphs = {0: edges_with_leaves, 1: [*edges_with_leaves, (1, 1), (100, 100)]}
    graph = make_keyed_graphs(spark, graphs)
    search = search_communities(graph, make_ids_df(spark, [5]))
    assert graph.upward_lists.filter("id >= 100").isEmpty()
    assert_rows(
        search.scores,
        [(g, *item) for g in graphs for item in brute_force.scores(graphs[g]).items()],
    )
    expected = [
        (g, *pair)
        for g in graphs
        for pair in brute_force.grow(graphs[g], {1}, 0.8).assignments.items()
    ]
    assert_rows(search.growth.assignments(), expected)
