"""Test that scoring several weight variants of a graph in shared rows matches scoring each one separately."""

import random

import pytest

from kithgraph.operators.graph.model import Graph
from kithgraph.operators.links.variants import VariantScoreDistribution
from kithgraph.plans.link_experiments import run_link_parameter_sweep
from tests import brute_force
from tests.building import make_edges_df, frame, random_edges
from tests.watching import before_every_write


def test_sweep_writes_each_pair_once_across_runs(spark):
    rng, written_counts = random.Random(0), []
    log = [(*edge, rng.randrange(1000)) for edge in random_edges(rng, 200, 800)]
    contacts_df = frame(spark, "src bigint, dst bigint, ts bigint", log)
    with before_every_write(
        lambda df: "src" in df.columns
        and written_counts.append(df.dropna(subset="src").count())
    ):
        runs = run_link_parameter_sweep(
            contacts_df, make_edges_df(spark, [(1000, 1001)])
        ).collect()
    assert len(runs) == 9
    assert max(written_counts) < 2 * max(run.scored_pairs for run in runs)


@pytest.mark.parametrize("session", ["spark", "cramped"], ids=["listed", "with giants"])
def test_top_pairs_and_pair_count_match_brute_force_per_variant(request, session):
    session = request.getfixturevalue(session)
    rng = random.Random(1)
    limit = 25
    pairs = {tuple(sorted(edge)) for edge in random_edges(rng, 60, 70)}
    pairs |= {(v, hub) for hub in (200, 201) for v in range(60) if rng.random() < 0.8}
    pairs |= {(v, v + offset) for v in range(300, 400, 4) for offset in range(3)}
    weights_by_pair = {
        pair: [rng.choice([None, 0.25, 0.5, 1.0, 3.0]) for _ in range(3)]
        for pair in sorted(pairs)
    }
    rows = [(*pair, weights) for pair, weights in weights_by_pair.items()]
    graph = Graph.from_links(
        frame(session, "src bigint, dst bigint, weight array<double>", rows)
    )
    known_df = frame(
        session,
        "src bigint, dst bigint, known boolean",
        [(a, b, True) for a, b in pairs if a != b],
    )
    top_rows = VariantScoreDistribution(graph, 3, known_df).leading(limit).collect()
    for variant in range(3):
        scores = brute_force.link_scores(
            {
                pair: weights[variant]
                for pair, weights in weights_by_pair.items()
                if weights[variant]
            }
        )
        variant_rows = [row for row in top_rows if row.variant == variant]
        explicit_pairs = sorted(
            (-row.score, row.src, row.dst)
            for row in variant_rows
            if row.src is not None and not row.known
        )
        assert (
            explicit_pairs[:limit]
            == sorted(
                (-score, *pair) for pair, score in scores.items() if pair not in pairs
            )[:limit]
        )
        assert sum(row.pairs for row in variant_rows) == len(scores)
        assert len(explicit_pairs) < len(scores) / 4
