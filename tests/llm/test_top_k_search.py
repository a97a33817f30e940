"""Test MaxScore top-k search against brute-force inner product search."""

import math
import random

import numpy as np
import pytest

from kithgraph.llm.kernels import maxscore
from kithgraph.llm.top_k_search import quantize, top_k_search
from tests.building import frame
from tests.comparing import assert_rows
from tests.watching import before_every_write, get_executed_plan


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    ("low", "high", "density", "sign"),
    [
        (-500, 500, 1, 1),
        (-1, 2, 1, 1),
        (1, 90, 0.1, 1),
        (1, 90, 1, -1),
        (-(2**28), 2**28, 1, 1),
    ],
    ids=["dense", "many ties", "sparse", "all scores negative", "beyond floats"],
)
def test_single_shard_search_matches_brute_force(low, high, density, sign):
    rng = np.random.default_rng(0)
    vectors = rng.integers(low, high, (900, 12)) * (rng.random((900, 12)) < density)
    ids = rng.permutation(900) - 300
    queries = sign * vectors[:140]
    accumulator = maxscore.TopKAccumulator(queries, ids[:140], 7, skip_own=True)
    for batch in (slice(0, 3), slice(3, 500), slice(500, None)):
        accumulator.add(vectors[batch], ids[batch])
    query_indices, neighbor_ids, scores = accumulator.results()
    expected = brute_force_top_k(
        zip(ids.tolist(), queries.tolist()),
        list(zip(ids.tolist(), vectors.tolist())),
        7,
    )
    assert list(zip(ids[query_indices], neighbor_ids, scores)) == [
        (query_id, *rest) for query_id, _, *rest in expected
    ]


def test_sparse_search_skips_most_postings_of_query_terms():
    rng = np.random.default_rng(1)
    frequencies = 0.9 / np.arange(1, 301)
    idf = np.ceil(-10 * np.log(frequencies)).astype(int)
    vectors = (
        (rng.random((20_000, 300)) < frequencies)
        * rng.integers(8, 11, (20_000, 300))
        * idf
    )
    postings_read = total_postings = 0
    for query in vectors[:20]:
        accumulator = maxscore.TopKAccumulator(
            query[None], np.array([-1]), 5, skip_own=False
        )
        scores = vectors @ query
        accumulator.add(vectors, np.arange(len(vectors)))
        assert (
            accumulator.results()[1].tolist()
            == np.argsort(-scores, kind="stable")[:5].tolist()
        )
        postings_read = postings_read + accumulator.postings_read
        total_postings = total_postings + np.count_nonzero(vectors[:, query != 0])
    assert postings_read < total_postings / 2


def test_supports_large_vectors_and_raises_only_if_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [4e6, 0.0]),
        (2, [0.0, 1.0]),
        (3, [-1e30, -1e30]),
        (100, [0.0, 3e6]),
    ]
    vectors_df = quantize(frame(spark, "vec_id bigint, embedding array<float>", rows))
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert_rows(
        top_k_search(queries_df, vectors_df, k=1),
        [(0, 1, 1, 4_194_304_000_000), (100, 1, 2, 3_145_728_000_000)],
    )
    with pytest.raises(Exception, match="and 3 overflows"):
        top_k_search(queries_df, vectors_df, k=4)


@pytest.mark.parametrize(
    ("k", "block_cells"),
    [(10, 200), (500, 1 << 19)],
    ids=["many blocks", "fewer rows than k"],
)
def test_merged_shard_results_match_brute_force_and_exclude_invalid_rows(
    cramped, k, block_cells
):
    rng = random.Random(1)
    valid_rows = [
        (vec_id, [rng.randint(-2000, 2000) / 4096 for _ in range(6)])
        for vec_id in range(-20, 180)
    ]
    valid_rows += [
        *((vec_id, valid_rows[0][1]) for vec_id in range(200, 300)),
        valid_rows[0],
        (0, [1.0]),
        (310, []),
        (320, [0.0] * 6),
    ]
    valid_rows += [(440, [2.0**30]), (441, [0.5] * 5000)]
    invalid_rows = [
        (400, None),
        (410, [None, 1.0]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = frame(
        cramped, "vec_id bigint, embedding array<float>", valid_rows + invalid_rows
    ).selectExpr("*", "1 AS vector")
    vectors_df = quantize(embeddings_df)
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    plans = []
    with before_every_write(lambda df: plans.append(get_executed_plan(df))):
        actual_df = top_k_search(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, block_cells=block_cells
        )
    assert not [
        plan for plan in plans if "Exchange" in plan.partition("MapInArrow")[2]
    ], "vectors were shuffled"
    assert_rows(
        actual_df,
        brute_force_top_k(
            [row for row in quantized_rows if row[0] % 10 == 0], quantized_rows, k
        ),
    )
