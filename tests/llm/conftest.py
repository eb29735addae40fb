"""Fixtures for the text operator tests."""

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write ``make_edge_case_documents`` with labels and pages, adding conflicting column names to each table."""
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents(), clashing=True
    )


@pytest.fixture(params=["odd_corpus_dir", "sample_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
