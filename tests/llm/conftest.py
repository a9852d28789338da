import pytest

from tests.llm.corpus import build_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("none"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize over the sample, edge-case (with conflicting extra columns) and empty corpora."""
    return request.getfixturevalue(request.param)
