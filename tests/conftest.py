import pytest

from tests import samples, support


@pytest.fixture(scope="session", autouse=True)
def spark():
    return support.get_spark_session()


@pytest.fixture(scope="session")
def given():
    """The provided sf0.01 dataset, with a few thousand records."""
    return support.data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """A small edge-case dataset with nulls, duplicates, ties, malformed text and hot keys."""
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A dataset in which every table except ``saved_models`` is empty."""
    return support.write_tables(
        tmp_path_factory.mktemp("empty"), saved_models=samples.saved_models()
    )


@pytest.fixture(params=["given", "awkward"])
def data(request):
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    """An output path that does not exist yet."""
    return str(tmp_path / "output")
