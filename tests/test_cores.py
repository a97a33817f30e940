"""Tests for k-core decomposition: correctness against the peeling algorithm, and message volume."""

import random

from kithgraph.operators.graph.density import compute_core_numbers
from kithgraph.runtime.buckets import Bucketed
from tests import brute_force
from tests.building import make_graph, random_edges
from tests.comparing import assert_rows


def test_only_vertices_with_decreased_core_estimate_resend_messages(spark, monkeypatch):
    sender_counts, original_at = [], Bucketed.at

    def spy_at(arcs, values, **kwargs):
        sender_counts.append(values.count())
        return original_at(arcs, values, **kwargs)

    monkeypatch.setattr(Bucketed, "at", spy_at)
    cycle_with_tail = [(0, 99), *((v, v + 1) for v in range(103))]
    assert_rows(
        compute_core_numbers(make_graph(spark, cycle_with_tail)),
        [(v, 2 if v < 100 else 1) for v in range(104)],
    )
    assert sum(sender_counts) == 104 + 4


def test_core_numbers_match_peeling_algorithm(spark):
    rng = random.Random(4)
    edges = [
        (100 * subgraph + a, 100 * subgraph + b)
        for subgraph in range(40)
        for a, b in random_edges(rng, 14, 5 * subgraph)
    ]
    adjacency = {
        v: neighbors - {v} for v, neighbors in brute_force.neighbor_sets(edges).items()
    }
    expected, core = [], 0
    while adjacency:
        min_degree_vertex = min(adjacency, key=lambda v: len(adjacency[v]))
        expected.append(
            (min_degree_vertex, core := max(core, len(adjacency[min_degree_vertex])))
        )
        for neighbor in adjacency.pop(min_degree_vertex):
            adjacency[neighbor].remove(min_degree_vertex)
    assert_rows(compute_core_numbers(make_graph(spark, edges)), expected)
