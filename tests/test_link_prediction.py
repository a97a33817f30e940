"""Test temporal weights and two-hop scores on hand-computed examples, and hub-aware operators against brute force."""

import random
from bisect import bisect_left
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.census import ScoreDistribution
from kithgraph.operators.links.evaluation import (
    approx_score_quantiles,
    compute_link_auc,
    compute_link_precision_recall,
)
from kithgraph.operators.links.forecast import forecast_community_links
from kithgraph.operators.links.history import ContactHistory
from kithgraph.operators.links.recommend import top_new_links
from kithgraph.operators.links.two_hop import (
    compute_link_scores,
    find_scored_vertices,
    two_hop_paths,
)
from kithgraph.operators.temporal.snapshots import (
    Timeline,
    ZeroWidthError,
    compute_pair_weights,
    compute_signed_weights,
    temporal_graph,
)
from kithgraph.plans.link_prediction import score_contacts
from kithgraph.runtime.skew import ROWS_PER_TASK_SETTING
from kithgraph.settings import PredictionSettings
from tests import brute_force
from tests.building import make_edges_df, frame, random_edges, make_weighted_graph
from tests.comparing import assert_rows
from tests.watching import before_every_write, get_shuffle_row_counts

SECONDS_PER_DAY = 86_400
EXAMPLE_CONTACT_LOG = [
    (1, 2, 5),
    (2, 1, 4),
    (1, 2, 2),
    (2, 3, 4),
    (2, 3, 1),
    (3, 4, 3),
    (1, 4, 4),
    (1, 3, 4),
    (1, 3, 2),
    (3, 1, 2),
    (8, 9, 5),
]


def make_contact_log_df(spark, contacts):
    return frame(spark, "src bigint, dst bigint, ts bigint", contacts)


def make_contact_history(spark, links, extra_known_pairs=()):
    known_pairs = {pair for pair in (*links, *extra_known_pairs) if pair[0] != pair[1]}
    return ContactHistory(
        make_weighted_graph(spark, links), make_edges_df(spark, known_pairs)
    )


def make_links_with_hubs(seed, weights):
    """Return the weighted links of a sparse 150-vertex graph with three overlapping hubs."""
    rng = random.Random(seed)
    pairs = [
        (hub, v)
        for hub, prob in ((3, 0.9), (77, 0.5), (140, 0.4))
        for v in range(150)
        if rng.random() < prob
    ]
    pairs += [rng.choices(range(150), k=2) for _ in range(60)]
    return {tuple(sorted(pair)): rng.choice(weights) for pair in pairs}


def expected_recommendations(links, known_pairs, limit):
    candidates = [
        (v, -round(s, 6), u, s)
        for p, s in brute_force.link_scores(links).items()
        if p not in known_pairs
        for v, u in (p, p[::-1])
    ]
    by_vertex = {}
    for v, _, u, score in sorted(candidates):
        by_vertex.setdefault(v, []).append((u, score))
    return [
        (v, rank, u, score)
        for v, ranked in by_vertex.items()
        for rank, (u, score) in enumerate(ranked[:limit], 1)
    ]


def test_example_log_weights_and_scores(spark):
    log_df = make_contact_log_df(
        spark, [(a, b, day * SECONDS_PER_DAY) for a, b, day in EXAMPLE_CONTACT_LOG]
    )
    prediction_settings = PredictionSettings(decay=0.5, windows=2)
    assert_rows(
        temporal_graph(log_df, prediction_settings),
        [(1, 2, 1.5), (1, 4, 1.0), (2, 3, 1.25), (3, 4, 0.5), (8, 9, 1.0)],
    )
    assert_rows(
        score_contacts(log_df, prediction_settings),
        [(1, 3, 2.375), (2, 4, 2.125), (8, 9, 1.0)],
    )


def test_drops_link_with_weight_within_rounding_error_of_zero(spark):
    log_df = make_contact_log_df(
        spark, [(7, 8, 0), (7, 8, 50), (1, 2, 35), *[(1, 2, 25)] * 5]
    )
    assert [(row.src, row.dst) for row in temporal_graph(log_df).collect()] == [(7, 8)]


def test_signed_weights_for_positive_negative_and_zero_weight_pairs(spark):
    # The log spans timestamps 0 to 50, so snapshots 0 to 5 end at 50, 40, 30, 20, 10 and 0.
    timestamps_by_pair = {
        (7, 8): [50, 0],  # 1 + 0.8**5
        (2, 1): [
            35,
            *[25] * 5,
        ],  # (1 - 5) * 0.8 + 5 * 0.64, which is 4e-16 in floating point
        (3, 4): [45, *[35] * 10],  # (1 - 10) + 10 * 0.8
        (5, 5): [41, 41, 40],  # (2 - 1) + 1 * 0.8
        (5, 6): [
            45,
            *[25] * 10,
        ],  # 1 + 10 * 0.64: the drop to zero in the empty snapshot is not subtracted
    }
    log_df = make_contact_log_df(
        spark,
        [
            (*pair, ts)
            for pair, timestamps in timestamps_by_pair.items()
            for ts in timestamps
        ],
    )
    weights_df = compute_signed_weights(compute_pair_weights(log_df))
    assert weights_df.columns == ["src", "dst", "weight", "is_link"]
    rows = weights_df.collect()
    positive_rows = [(5, 5, 1.8, True), (5, 6, 7.4, True), (7, 8, 1.32768, True)]
    assert_rows(rows, [(1, 2, 0.0, False), (3, 4, -1.0, False), *positive_rows])
    assert [row.weight for row in rows if row.src == 1] == [0.0]
    assert_rows(temporal_graph(log_df), [row[:3] for row in positive_rows])


def test_two_hop_paths_include_intermediate_vertex_and_kind(spark):
    links = {(1, 2): 2, (2, 3): 3, (1, 4): 5, (3, 4): 7, (1, 1): 0.5, (4, 4): 9}
    stars = {
        (10, 11): 2,
        (11, 12): 3,
        (20, 21): 4,
        (30, 31): 6,
        (31, 31): 8,
        (40, 40): 3,
        (40, 41): 5,
    }
    assert_rows(
        two_hop_paths(make_weighted_graph(spark, links | stars)),
        [
            # A 4-cycle has two paths between opposite vertices. Only the smaller id's self-loop counts, and it is doubled.
            *[
                (1, 3, 2, "path", 6.0),
                (1, 3, 4, "path", 35.0),
                (2, 4, 1, "path", 10.0),
                (2, 4, 3, "path", 21.0),
            ],
            *[(1, 2, 1, "loop", 2.0), (1, 4, 1, "loop", 5.0)],
            # The centre of a star keeps its direct links to larger ids.
            *[(10, 12, 11, "path", 6.0), (11, 12, 12, "direct", 3.0)],
            # So does the smaller endpoint of an isolated link, unless it has a self-loop.
            *[
                (20, 21, 21, "direct", 4.0),
                (30, 31, 31, "direct", 6.0),
                (40, 41, 40, "loop", 30.0),
            ],
        ],
    )


def test_snapshot_indices_are_not_clamped_and_zero_width_raises(spark):
    assert Timeline.over(0, 9, 5).oldest_snapshot == 9
    assert Timeline.over(None, None, 5).oldest_snapshot == -1
    with pytest.raises(ZeroWidthError, match="4 seconds cannot make 5 windows"):
        temporal_graph(make_contact_log_df(spark, [(1, 2, 10), (1, 2, 14)]))


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    contacts=st.lists(
        st.tuples(st.integers(-2, 3), st.integers(-2, 3), st.integers(0, 100)),
        min_size=10,
        max_size=60,
    ),
    shift=st.integers(-(10**10), 10**10),
)
def test_weights_are_invariant_to_direction_row_order_and_time_shift(
    spark, contacts, shift
):
    contacts = [*contacts, (1, 2, 0), (1, 2, 100)]
    transformed = [(b, a, ts + shift) for a, b, ts in reversed(contacts)]
    assert_rows(
        temporal_graph(make_contact_log_df(spark, transformed).repartition(5)),
        temporal_graph(make_contact_log_df(spark, contacts)).collect(),
    )


def test_scores_include_direct_star_links_and_only_smaller_id_self_loops(spark):
    triangle = {(1, 2): 2, (2, 3): 3, (1, 3): 5}
    star = {(4, 5): 2, (5, 6): 3}
    loops = {(7, 7): 2, (7, 8): 3, (10, 11): 3, (11, 11): 2}
    expected = [
        (1, 2, 15.0),
        (1, 3, 6.0),
        (2, 3, 10.0),
        (4, 6, 6.0),
        (5, 6, 3.0),
        (7, 8, 12.0),
        (10, 11, 3.0),
    ]
    assert_rows(
        compute_link_scores(make_weighted_graph(spark, triangle | star | loops)),
        expected,
    )


def test_tiled_scores_match_brute_force_on_random_graphs(cramped):
    rng = random.Random(3)
    graphs = {
        g: {tuple(sorted(edge)): rng.random() for edge in random_edges(rng, 14, 1 + g)}
        for g in range(80)
    }
    rows = [
        (g, *pair, weight)
        for g, links in graphs.items()
        for pair, weight in links.items()
    ]
    graph = Graph.from_links(
        frame(cramped, "g int, src bigint, dst bigint, weight double", rows), ["g"]
    )
    expected = [
        (g, *pair, score)
        for g, links in graphs.items()
        for pair, score in brute_force.link_scores(links).items()
    ]
    assert_rows(compute_link_scores(graph), expected)
    assert_rows(
        find_scored_vertices(graph),
        {(g, vertex) for g, *pair, _ in expected for vertex in pair},
    )


@pytest.mark.parametrize(
    "weights",
    [
        [1.0],
        [0.64, 0.8, 1.0],
        [1.0, 1.0 + 1e-9, 1.0 + 2e-9],
        [0.8**i for i in range(-8, 9)],
    ],
    ids=["all tied", "few levels", "tied only after rounding", "spread out"],
)
def test_recommendations_with_hubs_are_exact(spark, weights):
    links = make_links_with_hubs(1, weights)
    inactive_pairs = [(0, v) for v in range(1, 60)]
    actual_df = top_new_links(
        make_contact_history(spark, links, inactive_pairs), limit=4, hub_size=20
    )
    assert_rows(
        actual_df, expected_recommendations(links, {*links, *inactive_pairs}, 4)
    )


def test_approximate_recommendations_meet_target_recall(spark):
    links = make_links_with_hubs(2, [0.8**i for i in range(-3, 4)])
    scores = brute_force.link_scores(links)
    exact = expected_recommendations(links, links, 10)
    cutoff_scores = {v: round(score, 6) for v, _, _, score in exact}
    actual = top_new_links(
        make_contact_history(spark, links), recall=0.9, hub_size=20
    ).collect()
    for row in actual:
        pair = tuple(sorted((row.id, row.other_id)))
        assert pair not in links and row.score == pytest.approx(scores[pair])
    assert sum(
        round(row.score, 6) >= cutoff_scores[row.id] for row in actual
    ) >= 0.9 * len(exact)


@pytest.mark.parametrize(
    "weights", [[1.0], [0.64, 0.8, 1.0, 2.0]], ids=["all tied", "few levels"]
)
def test_score_distribution_counts_and_ranks_pairs_without_enumerating_them(
    cramped, weights
):
    links = make_links_with_hubs(4, weights)
    scores = brute_force.link_scores(links)
    distribution = ScoreDistribution(make_weighted_graph(cramped, links))

    groups = distribution.groups().collect()
    pair_counts = Counter()
    for row in groups:
        pair_counts[round(row.score, 6)] += row.pairs
    assert +pair_counts == Counter(round(score, 6) for score in scores.values())
    assert len(groups) < len(scores) / 3

    top_rows = distribution.leading(200).collect()
    explicit_pairs = sorted(
        (-round(row.score, 6), row.src, row.dst)
        for row in top_rows
        if row.src is not None
    )
    assert (
        explicit_pairs[:200]
        == sorted((-round(score, 6), *pair) for pair, score in scores.items())[:200]
    )
    assert sum(row.pairs for row in top_rows) == len(scores)


def test_score_distribution_finds_top_pairs_with_distinct_weights_and_known_pairs_excluded(
    cramped,
):
    rng = random.Random(6)
    links = {pair: rng.uniform(0.5, 1.5) for pair in make_links_with_hubs(6, [1.0])}
    ranking = sorted(
        (-round(score, 6), *pair)
        for pair, score in brute_force.link_scores(links).items()
    )
    known_df = frame(
        cramped,
        "src bigint, dst bigint, known boolean",
        [(*pair, True) for _, *pair in ranking[:150]],
    )
    top_rows = (
        ScoreDistribution(make_weighted_graph(cramped, links), known_df)
        .leading(100)
        .collect()
    )
    explicit_pairs = sorted(
        (-round(row.score, 6), row.src, row.dst)
        for row in top_rows
        if row.src is not None and not row.known
    )
    assert explicit_pairs[:100] == ranking[150:250]
    assert sum(row.pairs for row in top_rows) == len(ranking)


def test_evaluates_hub_without_enumerating_a_billion_neighbour_pairs(spark):
    degree = 50_000
    history = make_contact_history(
        spark, {(0, v): 2.0 if v <= 3 else 1.0 for v in range(1, degree + 1)}
    )
    held_out_df = make_edges_df(spark, [(2, 1), (1, 4), (degree, degree - 1)])

    recommendations_df = top_new_links(history, limit=4)
    assert recommendations_df.count() == 4 * degree
    assert_rows(
        recommendations_df.filter("id = 4").select("rank", "other_id"),
        [(1, 1), (2, 2), (3, 3), (4, 5)],
    )

    metrics_df = compute_link_precision_recall(
        history, held_out_df, cutoffs=[3, 4, 10]
    ).filter("scope = 'new'")
    assert_rows(metrics_df.select("k", "hits"), [(3, 1), (4, 2), (10, 2)])

    high_negatives = len(list(combinations(range(3), 2))) - 1
    mid_negatives = 3 * (degree - 3) - 1
    low_negatives = (degree - 3) * (degree - 4) // 2 - 1
    u_statistic = (
        (high_negatives / 2 + mid_negatives + low_negatives)
        + (mid_negatives / 2 + low_negatives)
        + low_negatives / 2
    )
    negatives = high_negatives + mid_negatives + low_negatives
    assert_rows(
        compute_link_auc(history, held_out_df).filter("scope = 'new'"),
        [("new", 3, negatives, u_statistic / (3 * negatives))],
    )


def test_approximate_recommendations_are_independent_of_task_size(
    spark, cramped, caplog
):
    links = make_links_with_hubs(2, [0.8**i for i in range(-3, 4)])
    results = []
    for session in (spark, cramped):
        caplog.clear()
        with caplog.at_level("INFO", "kithgraph.operators.links.recommend"):
            results.append(
                (
                    top_new_links(
                        make_contact_history(session, links), 4, recall=0.9
                    ).collect(),
                    caplog.messages,
                )
            )
    assert_rows(results[0][0], results[1][0])
    assert results[0][1] == results[1][1] != []


def test_auc_and_median_from_sorted_weights_match_brute_force(spark):
    session = spark.newSession()
    rng = random.Random(7)
    session.conf.set(ROWS_PER_TASK_SETTING, "2000")
    links = {
        pair: round(rng.uniform(0.5, 1.5), 4) for pair in make_links_with_hubs(7, [1.0])
    }
    scores, held_out = brute_force.link_scores(links), {
        tuple(sorted(rng.sample(range(150), 2))) for _ in range(20)
    }
    pairs = list(combinations(sorted(brute_force.neighbor_sets(links)), 2))
    held_out |= {min(links.keys() & scores.keys()), min(set(pairs) - scores.keys())}
    expected = [
        (
            scope,
            brute_force.area_under_roc(
                [
                    (round(scores.get(pair, 0) * 1e6), pair in held_out)
                    for pair in candidates
                ]
            ),
        )
        for scope, candidates in (("all", pairs), ("new", set(pairs) - links.keys()))
    ]
    history = make_contact_history(session, links)
    assert_rows(
        compute_link_auc(history, make_edges_df(session, held_out)).select(
            "scope", "auc"
        ),
        expected,
    )

    median = sorted(scores.values())[(len(scores) - 1) // 2]
    quantile_rows = approx_score_quantiles(history.graph, [500]).collect()
    assert_rows(quantile_rows, [(500, len(scores), median)], tolerance=1e-6)
    assert quantile_rows[0] in approx_score_quantiles(history.graph).collect()


@pytest.mark.parametrize(
    "weights", [[1.0], [0.9**i for i in range(40)]], ids=["all tied", "spread out"]
)
def test_forecast_with_hubs_matches_brute_force(cramped, weights):
    links = make_links_with_hubs(8, weights)
    scores = brute_force.link_scores(links)
    community_by_vertex = {v: v * v % 11 for v in range(150) if v % 9}
    inactive_pairs = sorted(scores, key=scores.get)[-2500::2]
    history = make_contact_history(cramped, links, inactive_pairs)
    assignments_df = frame(
        cramped, "id bigint, community_id bigint", community_by_vertex.items()
    )
    expected = brute_force.aggregate_scores_by_community(
        {pair: scores[pair] for pair in scores.keys() - {*links, *inactive_pairs}},
        community_by_vertex,
    )
    assert_rows(
        forecast_community_links(history.graph, history.known, assignments_df), expected
    )


def test_evaluates_hub_with_50_000_distinct_weights_without_enumerating_pairs(spark):
    degree = 50_000
    weights = np.arange(1, degree + 1)
    num_pairs = degree * (degree + 1) // 2
    history = make_contact_history(
        spark, {(0, int(v)): v for v in weights}, [(degree - 1, degree)]
    )

    def count_pairs_below(score):
        """Count pairs scoring below `score`, including the hub's direct links since it is the centre of a star."""
        return int(
            np.maximum(np.minimum((score - 1) // weights, degree) - weights, 0).sum()
            + (weights < score).sum()
        )

    held_out = [(1, 6), (700, 9000), (20_000, 45_000)]
    u_statistic = (
        sum(
            (count_pairs_below(a * b) + count_pairs_below(a * b + 1)) / 2
            for a, b in held_out
        )
        - len(held_out) ** 2 / 2
    )
    auc_df = compute_link_auc(history, make_edges_df(spark, held_out)).filter(
        "scope = 'all'"
    )
    assert_rows(
        auc_df,
        [("all", 3, num_pairs - 3, u_statistic / (3 * (num_pairs - 3)))],
        tolerance=1e-12,
    )

    quantiles = [
        (
            p,
            num_pairs,
            bisect_left(
                range(degree**2), -(-num_pairs * p // 1000), key=count_pairs_below
            )
            - 1.0,
        )
        for p in (100, 999)
    ]
    assert_rows(
        approx_score_quantiles(history.graph, (100, 999)), quantiles, tolerance=1e-6
    )

    assignments_df = spark.range(degree + 1).selectExpr("id", "7L AS community_id")
    forecast_df = forecast_community_links(history.graph, history.known, assignments_df)
    total_score = (int(weights.sum()) ** 2 - int((weights**2).sum())) / 2 - degree * (
        degree - 1
    )
    assert_rows(
        forecast_df,
        [(7, 7, num_pairs - degree - 1, total_score, degree * (degree - 2.0))],
    )


def test_skips_hub_search_when_hub_has_small_share_of_paths(cramped):
    links = {(v, v + 1): 1.0 + v % 3 for v in range(100)} | {
        (v, 200): 0.5 for v in range(0, 80, 10)
    }
    history = make_contact_history(cramped, links)
    written_columns = []
    with before_every_write(lambda df: written_columns.append(df.columns)):
        actual_df = top_new_links(history, limit=4)
    assert_rows(actual_df, expected_recommendations(links, links, 4))
    assert not [columns for columns in written_columns if "score" in columns]


def test_recommendations_shuffle_adjacency_lists_instead_of_paths(shuffling):
    rng = random.Random(7)
    links = {
        tuple(sorted(rng.sample(range(300), 2))): rng.choice([0.5, 1.0, 2.0])
        for _ in range(1500)
    }
    actual_df = top_new_links(make_contact_history(shuffling, links), limit=4)
    assert max(get_shuffle_row_counts(actual_df)) <= 4 * len(links)
    assert_rows(actual_df, expected_recommendations(links, links, 4))
