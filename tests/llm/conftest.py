"""Shared fixtures for text operator tests: edge-case and empty DataFrames, and a tokenizer."""

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tripline.llm.pretokenizer import resolve_tokenizer_path


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return with_conflicting_columns(documents(spark, []))


@pytest.fixture(scope="session")
def word_level_file():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def library(word_level_file):
    return Tokenizer.from_file(word_level_file)
