"""Check that the forecast shuffles only contacts that involve a community."""

from itertools import combinations

from kithgraph.operators.links.forecast import forecast_community_links
from tests.building import frame, make_weighted_graph
from tests.comparing import assert_rows
from tests.watching import before_every_write, get_shuffle_row_counts


def test_contacts_outside_communities_are_not_shuffled(shuffling):
    unrelated_edges = dict.fromkeys(combinations(range(100, 160), 2), 1)
    graph = make_weighted_graph(
        shuffling, unrelated_edges | {(1, 9): 2, (2, 9): 3, (3, 9): 5, (1, 2): 1}
    )
    shuffle_counts = []
    assignments_df = frame(
        shuffling, "id bigint, community_id bigint", [(1, 1), (2, 1), (3, 3)]
    )
    with before_every_write(
        lambda df: shuffle_counts.extend(get_shuffle_row_counts(df))
    ):
        forecast_df = forecast_community_links(
            graph, graph.pairs.select("src", "dst"), assignments_df
        )
    assert (
        max(shuffle_counts + get_shuffle_row_counts(forecast_df))
        < len(unrelated_edges) / 4
    )
    assert_rows(forecast_df, [(1, 3, 2, 25.0, 15.0)])
