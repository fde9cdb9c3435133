"""Shared fixtures for the corpus tests: our BPE codec and its reference from the `tokenizers` library."""

import os

import pytest
from tokenizers import Tokenizer

from peerprice.llm.bpe import load_codec


@pytest.fixture(scope="session")
def codec():
    return load_codec()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
