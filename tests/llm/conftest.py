"""Shared tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from pitchframe.llm.byte_pairs import BytePairModel
from pitchframe.llm.queries import BYTE_PAIR_FILE
from pitchframe.llm.storage import resolve_vocabulary_path


@pytest.fixture(scope="session")
def byte_pairs():
    return BytePairModel.load(resolve_vocabulary_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTE_PAIR_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
