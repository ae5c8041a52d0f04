"""Shared tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from moodwire.llm.tokenization import DEFAULT_TOKENIZER, BroadcastTokenizer


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(spark):
    return BroadcastTokenizer(spark)


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a reference encoder that passes the whole text directly to ``tokenizers``."""
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
