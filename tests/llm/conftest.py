"""Fixtures for the vocabulary under test and a reference tiktoken tokenizer with the same ranks."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from tillproof.llm.vocabulary import DEFAULT_RANK_FILE, read_vocabulary

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="session")
def tokenizer():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "same ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
