"""Shared fixtures for the LLM training-data tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tests.support import table


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return the edge-case corpus in multiple partitions, not sorted by ID."""
    return table(spark, corpora.DOCS_SCHEMA, corpora.EDGE_CASE_ROWS).repartition(
        3, "text"
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, corpora.DOCS_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_texts(small_dir) -> dict[int, str]:
    """Return the texts of the smallest sample corpus, keyed by document ID."""
    return dict(
        zip(
            *pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
