"""Fixtures for the sample corpus and tokenizer vocabulary files."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> list[tuple[int, str]]:
    """Return `(doc_id, text)` for every document in the sample corpus."""
    return list(
        zip(
            *pq.read_table(
                f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("Set TOKENIZER_DIR to the folder of the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
