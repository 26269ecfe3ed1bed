"""Corpus fixtures for comparing each operator with a brute-force reference."""

import pytest

from tests.llm.corpora import Doc, make_edge_case_docs, load_sample_docs


@pytest.fixture(params=["sample", "odd", "empty"])
def docs(request: pytest.FixtureRequest) -> list[Doc]:
    if request.param == "sample":
        return load_sample_docs(request.getfixturevalue("sample_dir"))
    return make_edge_case_docs() if request.param == "odd" else []
