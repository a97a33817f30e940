"""Tests for two-hop and three-hop path scores of given vertex pairs, checked against a brute-force reference."""

import random
from collections import defaultdict

from kithgraph.operators.links.two_hop import compute_three_hop_scores
from kithgraph.runtime.skew import ROWS_PER_TASK_SETTING
from tests.building import make_edges_df, make_weighted_graph
from tests.comparing import assert_rows
from tests.watching import before_every_write, get_shuffle_row_counts


def random_pairs(rng, num_vertices, num_samples):
    return sorted(
        {tuple(sorted(rng.sample(range(num_vertices), 2))) for _ in range(num_samples)}
    )


def enumerate_paths(edge_weights, pairs):
    adjacency = defaultdict(dict)
    for (a, b), weight in edge_weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    for src, dst in pairs:
        first_hops, dst_neighbors = [
            (a, w1) for a, w1 in adjacency[src].items() if a != dst
        ], adjacency[dst]
        two_hop_weights = [
            w1 * dst_neighbors[a] for a, w1 in first_hops if a in dst_neighbors
        ]
        three_hop_weights = [
            w1 * w2 * dst_neighbors[b]
            for a, w1 in first_hops
            for b, w2 in adjacency[a].items()
            if b != src and b in dst_neighbors
        ]
        yield src, dst, len(two_hop_weights), float(sum(two_hop_weights)), len(
            three_hop_weights
        ), float(sum(three_hop_weights))


def test_shuffles_only_first_hop_of_each_pair(shuffling):
    rng, shuffle_counts = random.Random(1), []
    edge_weights = {pair: rng.randint(1, 4) for pair in random_pairs(rng, 200, 1000)}
    pairs = random_pairs(rng, 205, 500)
    with before_every_write(
        lambda df: shuffle_counts.extend(get_shuffle_row_counts(df))
    ):
        scores_df = compute_three_hop_scores(
            make_weighted_graph(shuffling, edge_weights),
            make_edges_df(shuffling, pairs),
        )
    assert max(shuffle_counts + get_shuffle_row_counts(scores_df)) < 11 * len(pairs)
    assert_rows(scores_df, list(enumerate_paths(edge_weights, pairs)))


def test_scores_match_brute_force_for_pairs_near_and_far_from_hub(spark):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set(ROWS_PER_TASK_SETTING, "400")
    edges = [*random_pairs(rng, 100, 250), *((-1, v) for v in range(30))]
    edge_weights = {pair: rng.randint(1, 4) for pair in edges}
    pairs = [(-1, 5), (-1, 50), *random_pairs(rng, 105, 500)]
    scores_df = compute_three_hop_scores(
        make_weighted_graph(session, edge_weights), make_edges_df(session, pairs)
    )
    assert_rows(scores_df, list(enumerate_paths(edge_weights, pairs)))
