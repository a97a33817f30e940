"""Test line and paragraph deduplication against brute force, and the removal of injected duplicate passages."""

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from kithgraph.llm.queries import texts_without_repeats
from kithgraph.llm.runtime.repeats import (
    assign_salted_keys,
    ensure_deterministic_batches,
)
from kithgraph.llm.substring_dedup import UnitSizes, remove_duplicate_substrings
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)


def remove_spans(text, spans):
    removed_offsets = {offset for start, end in spans for offset in range(start, end)}
    return "".join(
        char for offset, char in enumerate(text) if offset not in removed_offsets
    )


def dedup_with_production_settings(spark, folder, texts):
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{folder}/documents.parquet"
    )
    return [
        row.text for row in sorted(texts_without_repeats(spark, str(folder)).collect())
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_line_and_paragraph_hashing_matches_brute_force(request, session):
    rng = random.Random(0)
    lines = [random_text(rng, rng.randint(0, 8)) for _ in range(150)] + [
        "the Same three"
    ] * 70

    def vary_case_or_whitespace(line):
        return rng.choice(
            [line, line.replace("k", "K"), f" {line}\r", line.replace(" ", "\t ")]
        )

    texts = [
        "\n".join(map(vary_case_or_whitespace, rng.choices(lines, k=rng.randint(1, 9))))
        for _ in range(120)
    ]
    texts += [re.sub(" ", lambda _: rng.choice(" \n"), text) for text in texts[:60]]

    def extract_units(text):
        line_matches = re.finditer(r"[^\n]*\n?", text)
        paragraph_matches = re.finditer(r"(?:^[^\n]*\S[^\n]*\n?)+", text, re.MULTILINE)
        document_matches = re.finditer(
            r"^[^\n]*\S(?:.*\S)?[^\n]*\n?", text, re.MULTILINE | re.DOTALL
        )
        spans = sorted(
            {
                match.span()
                for match in [*line_matches, *paragraph_matches, *document_matches]
            }
        )
        return [
            (start, end, tuple(text[start:end].lower().split())) for start, end in spans
        ]

    counts = Counter(unit for text in texts for _, _, unit in extract_units(text))
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        duplicate_mask = bytearray(len(text))
        for start, end, unit in extract_units(text):
            if unit and unit in seen and (len(unit) >= 3 or counts[unit] >= 10):
                duplicate_mask[start:end] = b"x" * (end - start)
            seen.add(unit)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        expected.append(
            (
                doc_id,
                remove_spans(text, spans),
                sum(end - start for start, end in spans),
                spans,
            )
        )
    documents_df = make_documents_df(request.getfixturevalue(session), enumerate(texts))
    assert_rows(
        remove_duplicate_substrings(
            documents_df, UnitSizes(line_words=3, passage_words=None)
        ),
        expected,
    )


def test_keeps_only_first_occurrence_of_frequent_lines_of_any_length(spark, tmp_path):
    rng = random.Random(4)
    lines = [random_text(rng, count) for count in range(1, 14)] * 10
    surrounding_lines = [(random_text(rng, 8), random_text(rng, 8)) for _ in lines]
    texts = [
        f"{above}\n{line}\n{below}"
        for line, (above, below) in zip(lines, surrounding_lines)
    ]
    assert dedup_with_production_settings(spark, tmp_path, texts) == texts[:13] + [
        "\n".join(pair) for pair in surrounding_lines[13:]
    ]


def test_deduplicates_short_documents_and_keeps_infrequent_short_lines(spark, tmp_path):
    rng = random.Random(5)
    originals = [
        random_text(rng, 4),
        random_text(rng, 11),
        "\n\n".join(random_text(rng, 2) for _ in range(4)),
    ]
    clean_texts = [f"{random_text(rng, 8)}\nand so on" for _ in range(9)]
    assert (
        dedup_with_production_settings(spark, tmp_path, clean_texts + originals * 2)
        == clean_texts + originals + [""] * 3
    )


def test_preserves_frequently_repeated_braces_in_code(spark, tmp_path):
    snippets = [
        f"int f{n}()\n{{\n  return {n};\n}}\n\n— * — * —\n\n" for n in range(30)
    ]
    texts = [f"{snippet}/* да но */" for snippet in snippets]
    assert dedup_with_production_settings(spark, tmp_path, [*texts, texts[3]]) == [
        texts[0],
        *snippets[1:],
        "",
    ]


def test_deduplicates_paragraphs_regardless_of_line_wrapping(spark):
    paragraph = random_text(random.Random(3), 24)
    narrow = textwrap.fill(paragraph, 30)
    wide = textwrap.fill(paragraph, 70)
    with_blank_lines = narrow.replace("\n", "\n \n", 2)
    texts = [
        f"one\n\n{narrow}",
        f"two\n\n{wide}\n\nend",
        paragraph,
        f"heading\n{narrow}",
        with_blank_lines,
    ]
    texts.append(f"three\n{narrow}".replace("\n", "\n \n"))
    actual = sorted(
        remove_duplicate_substrings(
            make_documents_df(spark, enumerate(texts))
        ).collect()
    )
    # These two texts contain different paragraphs, so only their duplicate lines of four or more words are removed.
    expected_with_heading, expected_with_extra_paragraph = (
        re.sub(r"(?m)^(\S+ ){3,}\S+\n?", "", text) for text in texts[3::2]
    )
    assert [row.text for row in actual] == [
        texts[0],
        "two\n\n\nend",
        "",
        expected_with_heading,
        "",
        expected_with_extra_paragraph,
    ]


def test_removes_inline_duplicate_passages_and_preserves_surrounding_text(spark):
    rng = random.Random(1)
    passages = [
        f"{random_text(rng, n % 50)}\n{random_text(rng, 50 + n % 7 - n % 50)}"
        for n in range(150)
    ]
    texts = [
        f"{random_text(rng, 40)} a{n} {passage} b{n} {random_text(rng, 40)}"
        for n, passage in enumerate(passages * 2)
    ]
    actual = sorted(
        remove_duplicate_substrings(
            make_documents_df(spark, enumerate(texts))
        ).collect()
    )
    assert [row.text for row in actual[:150]] == texts[:150]
    for row, text, passage in zip(actual[150:], texts[150:], passages):
        [(start, end)] = row.removed
        assert text[start:end] == passage.strip()
        assert row.text == remove_spans(text, row.removed)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_removes_full_extent_of_passages_seen_in_any_earlier_document(request, session):
    rng = random.Random(6)
    source_words = random_text(rng, 900).split()
    excerpts = [
        " ".join(source_words[offset : offset + rng.randint(30, 160)])
        for offset in rng.choices(range(860), k=120)
    ]
    texts = [
        apply_random_edits(rng, f"{first} {second}", rng.randint(0, 3))
        for first, second in zip(excerpts[::2], excerpts[1::2])
    ]

    def find_duplicate_ngram_positions(length):
        first_seen, positions = {}, set()
        for doc_id, tokens in enumerate(text.split() for text in texts):
            for offset in range(len(tokens) - length + 1):
                if first_seen.setdefault(
                    tuple(tokens[offset : offset + length]), (doc_id, offset)
                ) <= (doc_id, offset - length):
                    positions.update(
                        (doc_id, word_index)
                        for word_index in range(offset, offset + length)
                    )
        return positions

    removed_positions = {
        (row.doc_id, word_index)
        for row in remove_duplicate_substrings(
            make_documents_df(request.getfixturevalue(session), enumerate(texts))
        ).collect()
        for word_index, match in enumerate(re.finditer(r"\S+", texts[row.doc_id]))
        if any(
            start <= match.start() and match.end() <= end for start, end in row.removed
        )
    }
    assert (
        find_duplicate_ngram_positions(50)
        <= removed_positions
        <= find_duplicate_ngram_positions(30)
    )


def test_keeps_first_occurrences_and_short_texts_in_edge_case_rows(spark):
    rng = random.Random(2)
    first = random_text(rng, 60)
    second = random_text(rng, 25)
    third = random_text(rng, 70)
    long_text = random_text(rng, 200_000)
    rows = make_edge_case_rows(
        [first, second, third, "short", long_text, long_text, "echo " * 500]
    )
    actual = remove_duplicate_substrings(make_documents_df(spark, rows)).collect()
    [repeated_word_row] = [row for row in actual if row.doc_id == 6]
    assert len(repeated_word_row.text.split()) == 30
    duplicate_rows = [(5, long_text), (None, third)]
    expected = [
        (row[0], "" if row in duplicate_rows else row[1]) for row in rows if row[0] != 6
    ]
    assert_rows([row[:2] for row in actual if row is not repeated_word_row], expected)


def test_salting_emits_one_unsalted_row_per_key_in_a_batch():
    keys = np.array([7] * 1000 + [8, 9, 9])
    row_indices, salted_keys, salts = assign_salted_keys(keys)
    assert (salted_keys ^ salts == keys[row_indices]).all() and set(row_indices) == set(
        range(len(keys))
    )
    assert sorted(salted_keys[salts == 0]) == [7, 8, 9]


def test_only_shuffled_input_is_materialized_before_batching(spark):
    unshuffled_df = spark.range(10)
    assert (
        ensure_deterministic_batches(unshuffled_df) is unshuffled_df
        and ensure_deterministic_batches(unshuffled_df.repartition(2)).inputFiles()
    )
