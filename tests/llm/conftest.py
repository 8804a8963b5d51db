"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from airledger.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
