"""Test the forward algorithm against brute-force segmentation, and the language classifier on unseen texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm.kernels.lattice import Vocabulary
from kithgraph.llm.language_id import LanguageModel
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows

# Synthetic languages; the first two differ only in letter order.
SYLLABLES = {
    "north": "ta ro mi ke".split(),
    "south": "at or im ek".split(),
    "east": "да но ми 語".split(),
}


def random_language_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return make_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(0)
    rows = [
        (doc_id, random_language_text(rng, language, 40), language)
        for doc_id, language in enumerate([*SYLLABLES] * 60)
    ]
    return [*rows, (None, None, "ghost"), (1, "unlabelled", None), (2, "", "north")]


@pytest.fixture(scope="module")
def model(spark, piece_model, training_rows):
    return LanguageModel.fit(
        make_labelled_df(spark, training_rows), piece_model, sample_bytes=8000
    )


def test_lattice_sums_over_all_segmentations(piece_model):
    vocabulary = Vocabulary(piece_model)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    log_probabilities = -np.random.default_rng(0).uniform(1, 6, len(piece_ids))

    def list_segmentations(data):
        prefix_ends = [
            end for end in range(1, len(data) + 1) if data[:end] in piece_ids
        ]
        return (
            [
                [piece_ids[data[:end]], *rest]
                for end in prefix_ends
                for rest in list_segmentations(data[end:])
            ]
            if data
            else [[]]
        )

    words = ["a", "nations", "größe", "語😀", "aaaaaa"]
    counts = [1, 3, 2, 1, 5]
    likelihoods = []
    piece_counts = Counter()
    for word, count in zip(words, counts):
        paths = [
            (path, math.exp(log_probabilities[path].sum()))
            for path in list_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece_id in path:
                piece_counts[piece_id] += count * probability / likelihoods[-1]
    encoded = pa.array([word.encode() for word in words])
    lattice = vocabulary.lattice(encoded)
    assert vocabulary.log_likelihoods(encoded, log_probabilities[None])[
        :, 0
    ] == pytest.approx(np.log(likelihoods))
    expected = [piece_counts[piece_id] for piece_id in range(len(piece_ids))]
    assert np.allclose(
        lattice.expected_counts(log_probabilities, np.array(counts)), expected
    )


def forward_sum(word, piece_ids, log_probabilities):
    """Return the word's log-likelihood under each row of log probabilities, using a bytewise forward algorithm."""
    data = f" {word}".encode()
    alphas = [np.zeros(len(log_probabilities))]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 50, 0), end)
            if data[start:end] in piece_ids
        ]
        alphas.append(
            np.logaddexp.reduce(
                [
                    alphas[start] + log_probabilities[:, piece_ids[data[start:end]]]
                    for start in starts
                ]
            )
        )
    return alphas[-1]


def test_long_word_likelihood_includes_segmentations_across_windows(
    piece_model, monkeypatch
):
    monkeypatch.setattr("kithgraph.llm.kernels.lattice.LATTICE_BYTES", 2500)
    vocabulary = Vocabulary(piece_model)
    rng = random.Random(4)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    log_probabilities = -np.random.default_rng(1).uniform(1, 12, (2, len(piece_ids)))
    words = [
        "x" * 1023,
        "x" * 1024,
        "a",
        "international" * 500,
        "語да" * 700,
        "".join(rng.choices("acgt", k=3000)),
    ]
    actual = vocabulary.log_likelihoods(
        pa.array([word.encode() for word in words]), log_probabilities
    )
    assert np.allclose(
        actual,
        [forward_sum(word, piece_ids, log_probabilities) for word in words],
        rtol=0,
        atol=1e-6,
    )


def test_predictions_match_reference_and_ties_resolve_to_first_language(
    spark, piece_model
):
    piece_ids = {
        piece: piece_id for piece_id, piece in enumerate(Vocabulary(piece_model).pieces)
    }
    log_probabilities = -5 + np.random.default_rng(2).normal(
        0, 0.01, (2, len(piece_ids))
    )
    tied_model = LanguageModel(
        piece_model,
        ["a", "b", "twin of b"],
        np.log([1 / 3] * 3),
        log_probabilities[[0, 1, 1]],
    )
    texts = [
        "Some words, 12 of_them",
        "größe",
        "nation" * 400 + " again",
        "ta ro",
        "mi",
        "да но",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())
        log_joint = sum(
            forward_sum(word, piece_ids, tied_model.log_probabilities) for word in words
        )
        expected.append(
            (
                doc_id,
                tied_model.languages[log_joint.argmax()],
                math.exp(log_joint.max() - np.logaddexp.reduce(log_joint)),
            )
        )
    assert {language for _, language, _ in expected} == {"a", "b"}
    assert_rows(
        tied_model.predict(make_documents_df(spark, enumerate(texts))).drop("share"),
        expected,
        tolerance=1e-7,
    )


def test_filter_keeps_texts_with_similar_labels_and_drops_mixed_language_text(
    spark, piece_model, training_rows
):
    rows = [
        (doc_id, text, f"north-{doc_id % 4}" if label == "north" else label)
        for doc_id, text, label in training_rows[:180]
    ]
    mixed_text = " ".join(
        random_language_text(random.Random(5), language, 30) for language in SYLLABLES
    )
    documents_df = make_labelled_df(spark, [*rows, (-1, mixed_text, None)])
    identified_df = LanguageModel.fit(documents_df, piece_model).keep_identified(
        documents_df
    )
    assert sorted(row.doc_id for row in identified_df.collect()) == list(range(180))
    with pytest.raises(ValueError, match="more than 5"):
        LanguageModel.fit(documents_df, piece_model, max_languages=5)


def test_identifies_unseen_texts_regardless_of_label(spark, model):
    rng = random.Random(1)
    true_languages = [*SYLLABLES] * 30
    rows = [
        (doc_id, random_language_text(rng, language, 8).upper(), "north")
        for doc_id, language in enumerate(true_languages)
    ]
    rows.append(
        (len(rows), random_language_text(rng, "east", 20_000).replace(" ", ""), None)
    )
    predictions = sorted(model.predict(make_labelled_df(spark, rows)).collect())
    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [*true_languages, "east"]
    assert all(0.9 < row.score <= 1 and row.share > 0.7 for row in predictions)


def test_prediction_does_not_truncate_long_text(spark, model):
    rng = random.Random(2)
    text = f"{random_language_text(rng, 'north', 30_000)} {random_language_text(rng, 'south', 200_000)}"
    assert (
        model.predict(make_documents_df(spark, [(1, text)])).first().lang_pred
        == "south"
    )


def test_filter_drops_text_without_majority_language(spark, model):
    rng = random.Random(3)
    mixtures = [(60, 10, 10), (32, 24, 24)]
    rows = [
        (
            doc_id,
            " ".join(
                random_language_text(rng, *part) for part in zip(SYLLABLES, counts)
            ),
        )
        for doc_id, counts in enumerate(mixtures)
    ]
    documents_df = make_documents_df(spark, rows)
    assert_rows(
        model.predict(documents_df).select("doc_id", "share"),
        [(0, 0.75), (1, 0.35)],
        tolerance=0.07,
    )
    assert [row.doc_id for row in model.keep_identified(documents_df).collect()] == [0]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = make_edge_case_rows(["tata romi", "atat orim", "да", "٣ — ½"])
    documents_df = make_documents_df(spark, rows)
    predictions = model.predict(documents_df, keep=["doc_id", "text"]).collect()
    assert_rows([row[:2] for row in predictions], rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letters
            else row[2:] == ("und", 0.0, 0.0)
        )
    identified_df = model.keep_identified(
        documents_df.filter("doc_id IN (0, 1, 3, 4)"), languages=["south"]
    )
    assert (
        identified_df.dtypes == documents_df.dtypes
        and [row.text for row in identified_df.collect()] == ["atat orim"] * 2
    )


def test_fit_is_independent_of_row_order(cramped, piece_model, training_rows, model):
    refitted_model = LanguageModel.fit(
        make_labelled_df(cramped, training_rows[::-1]), piece_model, sample_bytes=8000
    )
    assert np.allclose(
        refitted_model.log_probabilities, model.log_probabilities, atol=1e-4
    )


def test_model_fitted_without_labels_predicts_undetermined(spark, piece_model):
    documents_df = make_labelled_df(spark, [(1, "some words", None)])
    assert_rows(
        LanguageModel.fit(documents_df, piece_model).predict(documents_df),
        [(1, "und", 0.0, 0.0)],
    )
