"""Fixtures for the corpus tests."""

import pytest

from barlake.llm import groups
from barlake.operators import skew
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch):
    """Run a test with both the small-corpus plan (broadcast) and the large-corpus plan (shuffle, sliced groups)."""
    if request.param == "shuffled":
        monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(groups, "MAX_SLICE_ROWS", 7)
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
