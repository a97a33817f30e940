"""Tests for spanning backbones, strongly connected components (SCCs) and contact chains.

Small graphs are checked against hand-computed results, and long or random graphs against brute force.
"""

import random
from itertools import pairwise

from kithgraph.operators.graph.backbone import build_spanning_backbone
from kithgraph.operators.graph.flow import find_strongly_connected_components
from kithgraph.operators.temporal.chains import trace_contact_chains
from tests import brute_force
from tests.building import make_edges_df, frame, make_ids_df, random_edges
from tests.comparing import assert_rows
from tests.watching import before_every_write


def make_links_df(spark, links):
    return frame(
        spark,
        "src bigint, dst bigint, weight double",
        [(*pair, float(w)) for pair, w in links.items()],
    )


def test_backbone_drops_min_weight_link_in_cycle_and_breaks_ties_by_id(spark):
    links = {
        (1, 2): 3,
        (2, 3): 2,
        (1, 3): 1,
        (3, 3): 9,
        (9, 9): 9,
        (-7, 5): 1,
        (-7, 6): 1,
        (5, 6): 1.0000001,
    }
    expected = [
        (1, 2, 3.0, 1, 3),
        (2, 3, 2.0, 1, 3),
        (-7, 5, 1.0, -7, 3),
        (-7, 6, 1.0, -7, 3),
    ]
    assert_rows(build_spanning_backbone(make_links_df(spark, links)), expected)


def test_backbone_matches_brute_force_without_iterating_per_hop(spark):
    rng, writes = random.Random(1), []
    links = {
        tuple(sorted(edge)): rng.choice([0.5, 1, 2, rng.random()])
        for edge in random_edges(rng, 400, 700)
    }
    links |= {(v, v + 1): v for v in range(2000, 3000)} | {
        (2000, 3000): 1,
        (-(2**63), 2**63 - 1): 1,
    }
    with before_every_write(writes.append):
        assert_rows(
            build_spanning_backbone(make_links_df(spark, links)),
            brute_force.maximum_spanning_forest(links),
        )
    assert len(writes) < 50


def test_flow_roles_are_relative_to_first_of_two_largest_sccs(spark):
    arcs = [
        (1, 2),
        (2, 1),
        (2, 1),
        (2, 3),
        (3, 4),
        (4, 3),
        (5, 1),
        (5, 6),
        (7, 4),
        (8, 8),
        (None, 9),
    ]
    expected = [
        (1, 1, 2, "core"),
        (2, 1, 2, "core"),
        (3, 3, 2, "downstream"),
        (4, 3, 2, "downstream"),
    ]
    expected += [
        (5, 5, 1, "upstream"),
        (6, 6, 1, "other"),
        (7, 7, 1, "other"),
        (8, 8, 1, "other"),
    ]
    assert_rows(
        find_strongly_connected_components(make_edges_df(spark, arcs)), expected
    )


def test_sccs_match_brute_force_on_many_small_graphs(spark):
    rng = random.Random(2)
    arcs = [
        (100 * subgraph + a, 100 * subgraph + b)
        for subgraph in range(60)
        for a, b in random_edges(rng, 8, 14)
    ]
    assert_rows(
        find_strongly_connected_components(make_edges_df(spark, arcs)),
        brute_force.strongly_connected_components(arcs),
    )


def test_long_cycle_forms_one_scc_without_iterating_per_hop(spark):
    cycle_df = make_edges_df(spark, pairwise([*range(200), 0]))
    writes = []
    with before_every_write(writes.append):
        assert_rows(
            find_strongly_connected_components(cycle_df),
            [(v, 0, 200, "core") for v in range(200)],
        )
    assert len(writes) < 60


def test_later_contact_chain_iterations_write_only_changed_rows(spark):
    star_contacts = [(0, v, 1) for v in range(100, 600)]
    chain_contacts = [
        (0, 1, 1),
        (1, 2, 2),
        (2, 3, 3),
        (0, 3, 9),
        (100, 4, 4),
        (3, 4, 4),
    ]
    contacts_df = frame(
        spark, "src bigint, dst bigint, ts bigint", star_contacts + chain_contacts
    )
    row_counts = []
    with before_every_write(
        lambda df: "previous_ts" in df.columns and row_counts.append(df.count())
    ):
        reached = (
            trace_contact_chains(contacts_df, make_ids_df(spark, [0]))
            .filter("id < 100")
            .collect()
        )
    assert_rows(
        reached, [(0, None, None, 0, 0), *((v, v, v - 1, 0, v) for v in range(1, 5))]
    )
    assert row_counts == [1, 502, 2, 1, 1]


def test_giant_scc_is_not_rewritten_in_every_iteration(spark):
    rng, size, row_counts = random.Random(3), 1000, []
    arcs = [
        (v, u)
        for v in range(size)
        for u in ((v + 1) % size, *rng.sample(range(size), 2))
    ]
    with before_every_write(
        lambda df: "fell" in df.columns and row_counts.append(df.count())
    ):
        assert_rows(
            find_strongly_connected_components(make_edges_df(spark, arcs)),
            [(v, 0, size, "core") for v in range(size)],
        )
    assert sum(row_counts) < 2 * size
