from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def library(data_root) -> str:
    """A data directory with 1,000 documents, their labels and a benchmark."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
