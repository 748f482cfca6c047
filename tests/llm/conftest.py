from __future__ import annotations

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls, empty and long texts, duplicate rows and IDs, and conflicting columns."""
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [], clashing=True)
