"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge cases: nulls in every column, empty and very long texts, duplicates, and conflicting column names."""
    return make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [], clashing=True)
