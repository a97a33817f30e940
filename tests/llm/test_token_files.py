"""Test PFOR block encoding round trips, and token file contents against the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from kithgraph.llm import token_files
from kithgraph.llm.kernels import pfor
from kithgraph.llm.queries import WORD_TOKENIZER
from kithgraph.llm.runtime.tasks import read_tokenizer
from kithgraph.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 700),
    st.integers(0, 31),
    st.integers(0, 32),
    st.floats(0, 0.3),
    st.integers(0, 100),
)
def test_blocks_round_trip_together_and_individually(
    count, typical_bits, outlier_bits, outlier_rate, percentile
):
    rng = np.random.default_rng(count)
    typical_values = rng.integers(0, 2**typical_bits, count) + rng.integers(
        0, 2**typical_bits
    )
    values = np.where(
        rng.random(count) < outlier_rate,
        rng.integers(0, 2**outlier_bits, count),
        typical_values,
    )
    packed, block_offsets = pfor.pack(values, percentile)
    assert pfor.unpack(packed, block_offsets)[:count].tolist() == values.tolist()
    last_block = values[(len(block_offsets) - 1) * pfor.BLOCK_VALUES :]
    assert (
        pfor.unpack(packed, block_offsets[-1:])[: len(last_block)].tolist()
        == last_block.tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 40_000 + np.arange(128) % 8
    values[[5, 77]] = 2**32 - 1
    packed, _ = pfor.pack(values)
    assert packed[:7] == (40_000).to_bytes(4, "little") + bytes([3, 2, 4])
    assert len(packed) == 7 + 3 * 16 + 2 * 5


def test_per_word_encoding_matches_reference_tokenizer_with_small_cache(monkeypatch):
    monkeypatch.setattr(token_files, "_MEMO_BYTES", 2000)
    rng = random.Random(0)
    tokenizer_json = read_tokenizer(WORD_TOKENIZER)
    encoder = token_files._Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_buffer(tokenizer_json)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:12]),
        *" .,'" * 8,
        "'s",
        "<|endoftext|>",
        "\u0085",
        "ǅ",
    ]
    for _ in range(60):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) + random_text(rng, 5)
            for _ in range(4)
        ]
        token_ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, bounds[1:-1])
        ] == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer_in_doc_id_order(cramped, tmp_path, name):
    rng = random.Random(1)
    tokenizer_json = read_tokenizer(name)
    path = str(tmp_path / "tokens")
    rows = make_edge_case_rows(
        [random_text(rng, size) for size in (*range(1, 120), 60_000)]
    )
    write_token_files(
        make_documents_df(cramped, rows),
        path,
        tokenizer_json,
        end_id=1,
        segment_ids=1000,
    )
    actual = read_token_files(cramped, path).orderBy("start").collect()

    reference_tokenizer = Tokenizer.from_buffer(tokenizer_json)
    expected = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
        )
        for doc_id, text in rows
    ]
    assert_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        expected,
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]

    token_stream = np.frombuffer(b"".join(row.ids for row in actual), "<u4").tolist()
    assert_rows(
        read_token_range(cramped, path, 777, 30_001),
        list(enumerate(token_stream))[777:30_001],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(cramped, rows), path, tokenizer_json, end_id=1
        )
