"""Shared corpus fixtures."""

import pytest

from tests.llm.support import EDGE_CASE_DOCS, read_sample_rows, write_corpus


@pytest.fixture(scope="session")
def mixed_rows():
    return EDGE_CASE_DOCS + [
        (doc_id + 100, text)
        for doc_id, text in read_sample_rows("documents", ["doc_id", "text"])
    ]


@pytest.fixture(scope="session")
def mixed_corpus(tmp_path_factory, mixed_rows):
    return write_corpus(
        tmp_path_factory.mktemp("mixed"),
        mixed_rows,
        read_sample_rows("benchmark", ["item_id", "text"]),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-documents"), [])
