"""Test link score evaluation against a dense score matrix when many vertices share the same supernodes."""

import random

import numpy as np
import pytest

from kithgraph.operators.links.evaluation import (
    approx_score_quantiles,
    compute_link_auc,
)
from kithgraph.operators.links.history import ContactHistory
from kithgraph.runtime.skew import ROWS_PER_TASK_SETTING
from tests.building import make_edges_df, make_weighted_graph
from tests.comparing import assert_rows

BOX_LOGGER_NAME = "kithgraph.operators.links.boxes"
SIZE = 1500


@pytest.fixture(scope="module")
def links():
    """Link most vertices to supernodes 0 and 1, some to only one of them or to a third, and some to each other."""
    rng = random.Random(12)
    supernodes_by_vertex = {
        v: (0,) if v % 10 == 0 else (0, 1, 2)[v % 2 :] if v % 13 == 0 else (0, 1)
        for v in range(3, SIZE)
    }
    supernode_links = {
        (supernode, v): 1.0 if v % 7 == 0 else rng.uniform(0.5, 1.5)
        for v, supernodes in supernodes_by_vertex.items()
        for supernode in supernodes
    }
    return supernode_links | {(v, v + 1): rng.uniform(0.5, 1.5) for v in range(3, 60)}


@pytest.fixture(scope="module")
def scores(links):
    weights = np.zeros((SIZE, SIZE))
    for (a, b), weight in links.items():
        weights[a, b] = weights[b, a] = weight
    return weights @ weights


@pytest.fixture(scope="module")
def history(spark, links):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "4900")
    return ContactHistory(
        make_weighted_graph(session, links), make_edges_df(session, links)
    )


def count_generated_pairs(caplog):
    return sum(
        record.args[0] for record in caplog.records if record.name == BOX_LOGGER_NAME
    )


def test_auc_is_exact_without_generating_all_pairs(history, scores, caplog):
    held_out = [(3, 5), (700, 1001), (101, 902)]
    with caplog.at_level("INFO", BOX_LOGGER_NAME):
        actual = (
            compute_link_auc(history, make_edges_df(history.graph.spark, held_out))
            .filter("scope = 'all'")
            .collect()
        )
    quantized = np.rint(scores * 1e6)
    pair_scores = quantized[np.triu_indices(SIZE, 1)]
    rank_sum = sum(
        (pair_scores < quantized[pair]).sum()
        + (pair_scores == quantized[pair]).sum() / 2
        for pair in held_out
    )
    negatives = len(pair_scores) - len(held_out)
    assert_rows(
        actual,
        [
            (
                "all",
                3,
                negatives,
                float(rank_sum - len(held_out) ** 2 / 2) / (3 * negatives),
            )
        ],
        tolerance=1e-12,
    )
    assert 0 < count_generated_pairs(caplog) < len(pair_scores) / 2


def test_quantiles_have_exact_rank_without_generating_all_pairs(
    history, scores, caplog
):
    with caplog.at_level("INFO", BOX_LOGGER_NAME):
        actual = approx_score_quantiles(history.graph, (100, 990)).collect()
    pair_scores = scores[np.triu_indices(SIZE, 1)]
    positive_scores = np.sort(pair_scores[pair_scores > 0]).tolist()
    assert_rows(
        actual,
        [
            (
                p,
                len(positive_scores),
                positive_scores[-(-len(positive_scores) * p // 1000) - 1],
            )
            for p in (100, 990)
        ],
        tolerance=1e-6,
    )
    assert 0 < count_generated_pairs(caplog) < len(positive_scores) / 2
