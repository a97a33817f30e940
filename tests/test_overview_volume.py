"""Test that inter-community links are computed from the arcs already materialized by the community search."""

from itertools import combinations

from kithgraph.operators.community.reports import compute_community_links
from tests.building import frame, make_graph
from tests.comparing import assert_rows
from tests.watching import get_shuffle_row_counts


def test_edges_outside_communities_are_not_shuffled(shuffling):
    graph = make_graph(
        shuffling,
        [
            (1, 2),
            (2, 3),
            (3, 2),
            (1, 3),
            (3, 3),
            (3, 100),
            *combinations(range(100, 140), 2),
        ],
    )
    graph.lay_out()
    links_df = compute_community_links(
        graph,
        frame(shuffling, "id bigint, community_id bigint", [(1, 7), (2, 7), (3, 3)]),
    )
    assert max(get_shuffle_row_counts(links_df)) <= 5
    assert_rows(links_df, [(3, 7, 3)])
