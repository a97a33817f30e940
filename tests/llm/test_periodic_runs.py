"""Test periodic run detection against a brute-force search over every period and offset."""

import random

import numpy as np
import pytest

from kithgraph.llm.kernels import periods, ragged
from kithgraph.llm.periodic_runs import MOST_REPEATED_RUN, collapse_periodic_runs
from tests.comparing import assert_rows
from tests.llm import plain_repairs as plain
from tests.llm.corpora import make_documents_df, make_edge_case_rows, words


def make_nested_repeats(rng, size):
    """Generate a token stream of possibly nested runs with just under, exactly or more than three repeats."""
    stream = []
    while len(stream) < size:
        period = rng.randint(1, max(size // 3, 1))
        unit = (
            make_nested_repeats(rng, period)
            if period > 4 and rng.random() < 0.5
            else rng.choices(range(4), k=period)
        )
        stream += (unit * 6)[
            : 3 * period + rng.choice([-1, 0, 0, 1, period, 3 * period])
        ]
    return stream[:size]


def find_runs(streams, *limits):
    tokens = np.array([token for stream in streams for token in stream], np.int32)
    return list(
        map(
            tuple,
            periods.find_periodic_runs(
                tokens, ragged.lengths_to_bounds([*map(len, streams)]), *limits
            ).tolist(),
        )
    )


@pytest.mark.parametrize("limits", [(24, 3), (1, 3), (60, 5)])
def test_kernel_matches_brute_force(limits):
    rng = random.Random(limits[0])
    fibonacci_words = [[0], [0, 1]]
    while len(fibonacci_words[-1]) < 1500:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    thue_morse = [n.bit_count() % 2 for n in range(2048)]
    streams = [[], *fibonacci_words, thue_morse, [0] * 23, [0] * 24]
    streams += [make_nested_repeats(rng, rng.randint(1, 700)) for _ in range(200)]
    expected = [
        (i, *run)
        for i, stream in enumerate(streams)
        for run in plain.runs_of([*map(str, stream)], *limits)
    ]
    assert find_runs(streams, *limits) == expected


def test_detects_exactly_three_repeats_at_every_period():
    units = [
        unit
        for period in range(8, 400)
        for unit in ([*[1] * (period - 1), 2], [*range(1, period + 1)])
    ]
    expected = [(i, 1, 3 * len(unit), len(unit)) for i, unit in enumerate(units)]
    assert [
        run
        for run in find_runs([[0, *unit * 3, 0] for unit in units], 24, 3)
        if run[3] > 1
    ] == expected


def test_long_run_is_extended_only_once(monkeypatch):
    calls, original_agreement = [], periods._agreement
    monkeypatch.setattr(
        periods,
        "_agreement",
        lambda *args: calls.append(1) or original_agreement(*args),
    )
    streams = [[*range(50)] * 4000, [*range(60_001)] * 3]
    assert find_runs(streams, 24, 3) == [(0, 0, 200_000, 50), (1, 0, 180_003, 60_001)]
    assert len(calls) == 4


def test_collapse_matches_brute_force_on_edge_case_rows(spark):
    rng = random.Random(3)
    vocabulary = ["a", "A", "é", "a\xa0a"]
    streams = (make_nested_repeats(rng, rng.randint(20, 300)) for _ in range(40))
    rows = make_edge_case_rows(
        "".join(
            vocabulary[token] + rng.choice([" ", " ", "\n\n", "\t"]) for token in stream
        )
        for stream in streams
    )
    actual = collapse_periodic_runs(make_documents_df(spark, rows)).collect()
    expected = []
    for doc_id, text in rows:
        runs = plain.runs_of(doc_words := plain.split_words(text))
        expected.append(
            (doc_id, len(doc_words), runs, plain.remove_repeated_words(doc_words, runs))
        )
    assert_rows(
        [
            (*row[:2], [*map(tuple, row.runs)], plain.split_words(row.text))
            for row in actual
        ],
        expected,
    )
    assert {row.text for row in actual if not row.runs} <= {text for _, text in rows}


def test_collapse_preserves_whitespace_and_ties_resolve_to_first_run(spark):
    unit = " ".join(words(random.Random(4), 70_000))
    texts = ["Title\n\n" + "ha ho " * 12 + "\nend " + "x y " * 12, " ".join([unit] * 4)]
    actual_df = collapse_periodic_runs(
        make_documents_df(spark, enumerate(texts))
    ).selectExpr("doc_id", MOST_REPEATED_RUN, "text")
    assert_rows(
        actual_df,
        [(0, (1, 24, 2), "Title\n\nha ho \nend x y "), (1, (0, 280_000, 70_000), unit)],
    )


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert collapse_periodic_runs(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3"):
        collapse_periodic_runs(make_documents_df(spark, []), min_repeats=2)
