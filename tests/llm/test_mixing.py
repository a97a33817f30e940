"""Test per-source token budgets against iterative redistribution, and the mixed output against its plan."""

import random
from collections import Counter

import pytest

from kithgraph.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

RECIPE = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
SOURCES = ["big"] * 6 + ["Zed", "a10", "a9", "", "￮", "😀", None]


def count_tokens(text):
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [random_text(rng, rng.randint(1, 90)) for _ in range(400)] + EDGE_CASE_TEXTS
    base_rows = [
        (doc_id, text, rng.choice(SOURCES)) for doc_id, text in enumerate(texts)
    ]
    return [
        *base_rows,
        (1000, None, "blank"),
        (1001, random_text(rng, 9000), "lone"),
        *[(None, random_text(rng, 37), "same")] * 200,
    ]


def expected_targets(rows, config):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    if isinstance(config.weights, dict):
        weights = {source: config.weights.get(source, 0) for source in sources}
    else:
        weights = {
            source: config.weights[i % len(config.weights)]
            for i, source in enumerate(sources)
        }
    fixed_targets = {source: 0.0 for source in sources if not weights[source]}
    while True:
        uncapped, remaining = [
            s for s in sources if s not in fixed_targets
        ], config.volume * sizes.total() - sum(fixed_targets.values())
        shares = {
            source: remaining * weights[source] / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        capped = {
            s: float(config.max_epochs * sizes[s])
            for s in uncapped
            if shares[s] > config.max_epochs * sizes[s]
        }
        if not capped:
            return sizes, fixed_targets | shares
        fixed_targets |= capped


@pytest.mark.parametrize(
    "recipe",
    [
        RECIPE,
        MixConfig({"big": 1, None: 0.5, "lone": 2, "unknown": 1}, volume=0.3),
        MixConfig([1], volume=5, max_epochs=3),
    ],
    ids=["in turn", "by name", "more than there is"],
)
def test_plan_meets_token_budget_for_every_source(cramped, rows, recipe):
    sizes, targets = expected_targets(rows, recipe)
    plan = plan_mix(
        make_documents_df(cramped, rows, ", source string"), recipe
    ).collect()
    assert_rows(
        [row[:4] for row in plan],
        [
            (doc_id, count_tokens(text), sizes[s], targets[s])
            for doc_id, text, s in rows
        ],
    )
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    for source, target in targets.items():
        source_rows = [
            row for row in plan if source_by_id[row.doc_id] == source and row.size
        ]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
        assert all(
            abs(row.taken / row.size - target / sizes[source]) < 1
            for row in source_rows
        )
    assert all(0 <= row.taken <= recipe.max_epochs * row.size for row in plan)


@pytest.mark.parametrize("whole_documents", [False, True])
def test_mix_matches_independently_computed_plan(spark, cramped, rows, whole_documents):
    documents_df = make_documents_df(spark, rows, ", source string")
    mixed_df = mix_documents(documents_df, RECIPE, whole_documents)
    assert mixed_df.dtypes == documents_df.dtypes
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    actual_tokens = Counter()
    planned_tokens = Counter()
    for row in mixed_df.collect():
        assert (
            row.text == text_by_id[row.doc_id]
            if whole_documents
            else text_by_id[row.doc_id].startswith(row.text)
        )
        actual_tokens[row.doc_id] += count_tokens(row.text)
    for row in (
        plan_mix(make_documents_df(cramped, rows[::-1], ", source string"), RECIPE)
        .filter("size > 0")
        .collect()
    ):
        planned_tokens[row.doc_id] += (
            int(row.taken / row.size + 0.5) * row.size if whole_documents else row.taken
        )
    assert actual_tokens == planned_tokens


def test_config_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixConfig([1, -1])


def test_plan_matches_sequential_sampling_of_each_source_in_hash_order(spark, rows):
    rows = [*rows, (2000, random_text(random.Random(1), 100_000), "big")]
    documents_df = make_documents_df(spark, rows, ", source string")
    hashed_rows = documents_df.selectExpr(
        "doc_id", "text", "source", "xxhash64(0L, doc_id, text) AS lot"
    ).collect()
    expected = []
    for source, target in expected_targets(rows, RECIPE)[1].items():
        source_rows = sorted(
            (row for row in hashed_rows if row.source == source),
            key=lambda row: row.lot,
        )
        sampled_tokens, remaining = [0] * len(source_rows), int(target + 0.5)
        for position, row in [*enumerate(source_rows)] * RECIPE.max_epochs:
            num_tokens = min(count_tokens(row.text), remaining)
            sampled_tokens[position], remaining = (
                sampled_tokens[position] + num_tokens,
                remaining - num_tokens,
            )
        expected += [
            (row.doc_id, num_tokens)
            for row, num_tokens in zip(source_rows, sampled_tokens)
        ]
    assert_rows(plan_mix(documents_df, RECIPE).select("doc_id", "taken"), expected)
