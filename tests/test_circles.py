"""Tests for neighbor circles that form long paths, around both hub and non-hub vertices."""

import random
from itertools import pairwise

from kithgraph.operators.graph.circles import find_neighbor_circles
from tests.building import make_graph
from tests.comparing import assert_rows
from tests.watching import before_every_write

CHAINS = [
    random.Random(0).sample(range(-90, -1), 40),
    [2**62 + 2, 2**62, 2**62 + 1],
    [7],
]
FAN_EDGES = [(0, v) for chain in CHAINS for v in chain] + [
    pair for chain in CHAINS for pair in pairwise(chain)
]
EXPECTED_CIRCLES = [(0, v, min(chain), len(chain)) for chain in CHAINS for v in chain]


def test_non_hub_circles_require_no_iterations(spark):
    graph, writes = make_graph(spark, FAN_EDGES), []
    with before_every_write(writes.append):
        circles_df = find_neighbor_circles(graph)
    assert_rows(circles_df.filter("id = 0"), EXPECTED_CIRCLES)
    assert len(writes) <= 3


def test_returns_one_row_per_arc_for_hub_and_its_neighbors(cramped):
    rows = find_neighbor_circles(make_graph(cramped, FAN_EDGES)).collect()
    assert_rows([row for row in rows if row.id == 0], EXPECTED_CIRCLES)
    assert sorted(row[:2] for row in rows) == sorted(
        FAN_EDGES + [pair[::-1] for pair in FAN_EDGES]
    )
