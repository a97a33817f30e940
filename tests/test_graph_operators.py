"""Tests for graph operators on topologies that the sample data does not cover."""

import random
from itertools import combinations

from kithgraph.operators.graph import density
from kithgraph.operators.graph.components import find_connected_components
from kithgraph.operators.graph.density import compute_core_numbers, find_triangle_truss
from kithgraph.operators.graph.modularity import find_modularity_communities
from kithgraph.operators.graph.profile import paginate_neighbors
from kithgraph.operators.graph.similarity import find_similar_neighborhoods
from kithgraph.queries import graph as queries
from kithgraph.queries.graph_sql import GRAPH_TABLES, SPREAD_LABELS
from tests import brute_force
from tests.building import frame, make_graph, random_edges
from tests.comparing import assert_rows, connect
from tests.watching import before_every_write, get_executed_plan, get_shuffle_row_counts


def test_long_chain_is_one_component(spark):
    graph = make_graph(spark, [*((v, v + 1) for v in range(2000)), (-5, -5)])
    assert_rows(
        find_connected_components(graph),
        [*((v, 0, 2001) for v in range(2001)), (-5, -5, 1)],
    )


def test_core_numbers_converge_on_ring_with_tail(cramped):
    ring = [(v, (v + 1) % 200) for v in range(200)]
    tail = [(v, v + 1) for v in range(199, 207)]
    assert_rows(
        compute_core_numbers(make_graph(cramped, ring + tail)),
        [(v, 2 if v < 200 else 1) for v in range(208)],
    )


def test_late_core_iterations_skip_converged_dense_subgraph(spark, monkeypatch):
    arc_counts, original_sweep = [], density._sweep
    monkeypatch.setattr(
        density,
        "_sweep",
        lambda arcs, bounds: arc_counts.append(arcs.rows.count())
        or original_sweep(arcs, bounds),
    )
    graph = make_graph(
        spark,
        [
            *combinations(range(80), 2),
            *((v, v + 1) for v in range(79, 119)),
            (200, 200),
        ],
    )
    assert_rows(
        compute_core_numbers(graph),
        [*((v, 79 if v < 80 else 1) for v in range(120)), (200, 0)],
    )
    assert arc_counts[0] > 6000 and max(arc_counts[2:]) < 80


def test_truss_prunes_triangle_strip_attached_to_clique(spark, monkeypatch):
    monkeypatch.setattr(density, "_OLD_PER_FRESH_LOSS", 1)
    clique = list(combinations(range(4), 2))
    strip = [(v - offset, v) for v in range(4, 12) for offset in (1, 2)]
    assert_rows(
        find_triangle_truss(make_graph(spark, clique + strip)),
        [(*pair, 2, 0) for pair in clique],
    )


def test_hub_neighbors_are_paginated_in_order(cramped):
    pages_df = paginate_neighbors(
        make_graph(cramped, [(0, v) for v in range(101)]), page_size=40
    ).filter("id = 0")
    assert_rows(
        pages_df,
        [
            (0, page, list(range(1, 101))[40 * page : 40 * page + 40])
            for page in range(3)
        ],
    )


def test_similar_neighborhoods_match_brute_force_with_custom_thresholds(spark):
    edges = random_edges(random.Random(4), 120, 900)
    neighbors = {
        v: adjacent - {v} for v, adjacent in brute_force.neighbor_sets(edges).items()
    }
    overlaps = [
        (a, b, len(neighbors[a] & neighbors[b]))
        for a, b in combinations(sorted(neighbors), 2)
    ]
    scored = [
        (a, b, common, common / len(neighbors[a] | neighbors[b]), b in neighbors[a])
        for a, b, common in overlaps
        if common >= 2
    ]
    expected = [row for row in scored if row[3] >= 0.3]
    assert len(expected) > 50
    assert_rows(
        find_similar_neighborhoods(
            make_graph(spark, edges), min_jaccard=0.3, min_common=2
        ),
        expected,
    )


def test_followers_sharing_only_two_hubs_are_not_paired(spark):
    follower_edges = [(hub, v) for hub in (-1, -2) for v in range(50_000)]
    similar_df = find_similar_neighborhoods(
        make_graph(spark, [*follower_edges, (-3, 0), (-3, 1)])
    )
    assert_rows(similar_df, [(-2, -1, 50_000, 1.0, False), (0, 1, 3, 1.0, False)])


def test_modularity_detects_each_clique_in_ring(spark):
    cliques = [range(10 * k, 10 * k + 6) for k in range(12)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[0], cliques[k - 1][1]) for k, clique in enumerate(cliques)]
    assert_rows(
        find_modularity_communities(make_graph(spark, edges)),
        [(v, clique[0], 6) for clique in cliques for v in clique],
    )


def test_modularity_exceeds_label_propagation_baseline(spark, sample_folder):
    conn = connect(sample_folder)
    edges = conn.sql(f"WITH {GRAPH_TABLES} FROM edges").fetchall()
    baseline = {v: label for v, label, _ in conn.sql(SPREAD_LABELS).fetchall()}
    detected = {
        row.id: row.community_id
        for row in queries.modularity_communities(spark, sample_folder).collect()
    }
    assert detected.keys() == baseline.keys()
    assert brute_force.modularity(edges, detected) > brute_force.modularity(
        edges, baseline
    )


def test_modularity_iterations_use_bucketed_scans(spark):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with before_every_write(
        lambda df: "wish" in df.columns and plans.append(get_executed_plan(df))
    ):
        communities_df = find_modularity_communities(
            make_graph(session, [(1, 2), (3, 4)])
        )
    assert_rows(communities_df, [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)])
    assert plans and all("Bucketed: true" in plan for plan in plans)


def test_follower_pairs_with_identical_neighborhoods_are_not_shuffled(shuffling):
    followed = (-3, -2, -1)
    followers = range(150)
    shuffle_counts = []
    with before_every_write(
        lambda df: shuffle_counts.extend(get_shuffle_row_counts(df))
    ):
        similar_df = find_similar_neighborhoods(
            make_graph(shuffling, [(a, v) for a in followed for v in followers]),
            min_common=2,
        )
    assert max(shuffle_counts + get_shuffle_row_counts(similar_df)) <= 2 * len(
        followed
    ) * len(followers)
    expected = [(*pair, 3, 1.0, False) for pair in combinations(followers, 2)]
    assert_rows(
        similar_df,
        expected + [(*pair, 150, 1.0, False) for pair in combinations(followed, 2)],
    )
