"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from kerbline.llm.tokenizing import default_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_corpus_from_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the provided sample dataset with 1,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """`EDGE_CASE_ROWS` plus extra columns whose names conflict with the operators' internal columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(
        make_corpus_from_rows(spark, EDGE_CASE_ROWS)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty") / "documents.parquet")
    odd_docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def encode():
    """Reference encoder that tokenizes a whole text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_tokens(encode) -> dict[int, list[int]]:
    return {doc_id: encode(text) for doc_id, text in EDGE_CASE_TEXTS.items()}
