"""Test the transducer's token counts against the SentencePiece library."""

import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm.kernels import transducer
from kithgraph.llm.kernels.lattice import load_normal_pieces
from kithgraph.llm.token_counts import count_tokens
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_text


@pytest.fixture(scope="module")
def library(piece_model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    return lambda texts: [len(processor.encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def compiled(piece_model):
    """Return a transducer whose table is small enough to overflow repeatedly."""
    return transducer.Transducer(load_normal_pieces(piece_model), table_bits=9)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text() | st.text(" ▁\r\n;=-.ab", max_size=90), min_size=1),
    chunk_chars=st.integers(1, 9),
)
def test_counts_match_sentencepiece_for_any_chunk_size(
    compiled, library, texts, chunk_chars
):
    assert transducer.count_tokens(compiled, texts, chunk_chars).tolist() == library(
        texts
    )


def test_counts_match_sentencepiece_for_concatenated_vocabulary_pieces(
    compiled, library, piece_model, monkeypatch
):
    monkeypatch.setattr(transducer, "_MAX_STATES", 20_000)
    pieces = list(load_normal_pieces(piece_model))
    random.Random(0).shuffle(pieces)
    for batch_start in range(0, len(pieces), 8000):
        texts = [
            "".join(pieces[offset : offset + 10])
            for offset in range(batch_start, batch_start + 8000, 10)
        ]
        assert transducer.count_tokens(compiled, texts, 16).tolist() == library(texts)


def test_state_count_stays_bounded_on_long_runs_without_reset(piece_model, library):
    fresh_transducer = transducer.Transducer(
        load_normal_pieces(piece_model), table_bits=12
    )
    texts = [
        unit * count
        for unit in (" ", "a", "=", "ab", "the")
        for count in (1, 15, 16, 17, 20_001)
    ]
    assert transducer.count_tokens(fresh_transducer, texts, 128).tolist() == library(
        texts
    )
    assert len(fresh_transducer._pending) < 500


def test_counts_document_tokens_without_truncation(spark, piece_model, library):
    rng = random.Random(1)
    rows = make_edge_case_rows(
        [random_text(rng, size) for size in (1, 10, 100, 1000, 150_000)]
    )
    counts = library([text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert_rows(count_tokens(make_documents_df(spark, rows), piece_model), expected)
