"""Shared fixtures for the corpus operator tests."""

import pytest

from millrace.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a function that encodes a full text to token IDs with the reference tokenizer."""
    return lambda text: vocabulary.tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
