from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from riskloom.llm.bpe import Tokenizer
from riskloom.llm.pieces import SPLIT_PATTERN


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def encode_plainly(tokenizer):
    """Return a reference tiktoken encoder that uses the same vocabulary."""
    ranks = tokenizer.merges.ranks
    reference_encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoding.encode_ordinary


@pytest.fixture(scope="session")
def table(data_dir):
    """Return a function that reads an input table as a list of dicts."""
    return lambda name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
