"""Test the prefix-filtered join against a brute-force search for every window at every position."""

import random
import re

import pytest

from kithgraph.llm import decontamination
from kithgraph.llm.decontamination import drop_contaminated, find_contamination
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_overlap(rows, items, window_size):
    item_ids_by_window = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window_size + 1, bool(tokens))):
            item_ids_by_window.setdefault(
                tuple(tokens[start : start + window_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        spans = (
            (start, n)
            for start in range(len(tokens))
            for n in range(1, min(window_size, len(tokens) - start) + 1)
        )
        matches = [
            (start, n)
            for start, n in spans
            if tuple(tokens[start : start + n]) in item_ids_by_window
        ]
        item_ids = set().union(
            *(
                item_ids_by_window[tuple(tokens[start : start + n])]
                for start, n in matches
            )
        ) - {None}
        yield doc_id, len(tokens), len(
            {start + i for start, n in matches for i in range(n)}
        ), sorted(item_ids), matches


def make_corpus():
    rng = random.Random(0)
    texts = [random_text(rng, size) for size in (2, 3, 4, 9, 10, 11, 25, 40)] + [
        "ka " * 12,
        "École",
        "one",
        None,
        "?!",
    ]
    items = [
        *enumerate(texts),
        (7, texts[7]),
        (100, texts[6]),
        (7, random_text(rng, 12)),
        (None, random_text(rng, 12)),
    ]
    leaks = [
        apply_random_edits(rng, text, num_edits)
        for _, text in items
        if text
        for num_edits in (0, 0, 1, 2)
    ]
    documents = [
        f"{random_text(rng, rng.choice((0, 1, 30)))} {leak} {random_text(rng, rng.choice((0, 30)))}"
        for leak in leaks
    ]
    item_words = texts[4].split()
    documents += [
        texts[7].title().replace(" ", ",\n"),
        " ".join(item_words[:5]),
        " ".join(item_words[5:]),
        "ka " * 40,
    ]
    return (
        make_edge_case_rows(
            [*documents, f"{random_text(rng, 30_000)} {texts[6]} {texts[6]}"]
        ),
        items,
    )


@pytest.mark.parametrize(
    ("session", "window", "shingle"),
    [("spark", 10, 3), ("cramped", 4, 1), ("spark", 2, 3)],
)
def test_contamination_matches_brute_force(request, session, window, shingle):
    session, (rows, items) = request.getfixturevalue(session), make_corpus()
    benchmark_df = frame(session, "item_id bigint, text string", items).selectExpr(
        "*", "1 AS words"
    )
    contamination_df = find_contamination(
        make_documents_df(session, rows), benchmark_df, window, shingle
    )
    assert_rows(contamination_df, brute_force_overlap(rows, items, window))


def test_keeps_clean_rows_with_all_columns_and_accepts_string_item_ids(spark):
    rows, items = make_corpus()
    documents_df = make_documents_df(spark, rows)
    benchmark_df = frame(
        spark,
        "item_id string, text string",
        [(str(item_id), text) for item_id, text in items],
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes
    expected = [
        row
        for row, overlap in zip(rows, brute_force_overlap(rows, items, 10))
        if not overlap[2]
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected)
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == len(rows)


def test_phrase_in_every_document_is_not_used_as_join_key(spark):
    rng = random.Random(1)
    phrase = "which of the following is the best"
    documents_df = make_documents_df(
        spark,
        [
            (n, f"{random_text(rng, 20)} {phrase} {random_text(rng, 20)}")
            for n in range(300)
        ],
    )
    benchmark_df = frame(
        spark, "item_id bigint, text string", [(1, f"{phrase} way to swim")]
    )
    scanned_df, _ = decontamination._search(documents_df, benchmark_df, 10, 3)
    assert scanned_df.filter("size(probes) > 0").count() == 0
