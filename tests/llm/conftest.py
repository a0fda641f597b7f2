import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """A small edge-case corpus with nulls, blanks, duplicate rows, duplicate ids and unusual text."""
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=corpora.edge_case_documents(),
        embeddings=corpora.edge_case_embeddings(),
        labels=corpora.edge_case_labels(),
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    """A corpus in which every table is empty."""
    return corpora.write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["given", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the provided, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
