"""Test every registered query against its DuckDB reference SQL and on empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from trendloom.plans.registry import QUERIES

# These queries return one row per feature slot even when there is no training data.
EMPTY_INPUT_ROW_COUNTS = {"fit_hashtag_model": 100, "random_label_baseline": 100}


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="module")
def outcomes(request, spark, given, awkward, empty):
    """Run the selected checks in a thread pool, since small queries spend most of their time waiting."""
    data_dirs = {"given": given, "awkward": awkward, "empty": empty}

    def check_query(name: str, data_set: str = "empty"):
        result_df = QUERIES[name](spark, data_dirs[data_set])
        if data_set == "empty":
            return result_df.toArrow().num_rows
        return assert_matches_sql(
            result_df, get_reference_sql(name), data_dirs[data_set]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.nodeid: pool.submit(check_query, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("data_set", ["given", "awkward"])
def test_query_matches_reference_sql(request, outcomes, name, data_set):
    outcomes[request.node.nodeid].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(request, outcomes, name):
    assert outcomes[request.node.nodeid].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
