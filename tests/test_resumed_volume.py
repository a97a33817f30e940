"""Test that checkpointing the steps of a search adds no extra shuffles of the edges."""

from itertools import combinations

from kithgraph.plans.resumable_search import resume_community_detection
from tests.building import CLIQUE_AND_TRIANGLE, make_edges_df, make_ids_df
from tests.watching import before_every_write, get_shuffle_row_counts


def test_all_edges_are_shuffled_only_for_deduplication_bucketing_and_triangle_search(
    shuffling, tmp_path
):
    edges = [*CLIQUE_AND_TRIANGLE, *combinations(range(100, 140), 2)]
    shuffle_counts = []
    with before_every_write(
        lambda df: shuffle_counts.extend(get_shuffle_row_counts(df))
    ):
        resume_community_detection(
            make_edges_df(shuffling, edges),
            make_ids_df(shuffling, [5]),
            str(tmp_path),
            stop_after=0,
        )
    assert len([count for count in shuffle_counts if count > len(edges) / 2]) == 4
