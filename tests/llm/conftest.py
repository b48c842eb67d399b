"""Tokenizer fixtures for the corpus operator tests."""

import os
from functools import cache
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from corate.llm.tokens import ArrayTokenizer


@pytest.fixture(scope="session")
def tokenizers():
    """Return a loader for a vocabulary's ``ArrayTokenizer`` and Hugging Face ``Tokenizer``."""

    @cache
    def load_tokenizers(name):
        path = Path(os.environ["TOKENIZER_DIR"], name)
        return ArrayTokenizer(path), Tokenizer.from_file(str(path))

    return load_tokenizers
