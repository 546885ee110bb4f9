"""Shared vocabulary and edge-case document fixtures for the corpus tests."""

import pytest

from tastegrid.llm.pieces import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(params=["odd", "empty"])
def odd_rows(request):
    """Parametrize a test over the edge-case rows and an empty input."""
    return EDGE_CASE_ROWS if request.param == "odd" else []


@pytest.fixture
def odd_docs(spark, odd_rows):
    return documents(spark, odd_rows, clashing=True)
