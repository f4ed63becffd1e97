"""Fixture for the public tokenizer used as the reference in tests."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.vocabulary import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
