"""Fixtures for the public tokenizer files used by the corpus tests."""

import pytest

from kithgraph.llm.queries import PIECE_TOKENIZER
from kithgraph.llm.runtime.tasks import read_tokenizer


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    return read_tokenizer(PIECE_TOKENIZER)
