"""Compare the built-in queries with their reference SQL on sample, edge-case and empty input."""

from __future__ import annotations

import importlib
import inspect
import random
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files
from pathlib import Path
from unittest import mock

import pytest

from changewake.operators import skew
from changewake.plain_sql import load_statement
from tests.building import create_landing_folder
from tests.comparing import assert_matches_sql
from tests.odd_rows import generate_edge_case_inputs

PACKAGES = ("analytics", "capture", "layers", "models", "plans", "quality", "streaming")
QUERIES = {
    name: function
    for package in PACKAGES
    for module in [importlib.import_module(f"changewake.{package}.queries")]
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
SQL_STATEMENTS = {
    path.stem: load_statement(path.parent.parent.name, path.stem)
    for path in sorted(Path(files("changewake")).glob("*/sql/*.sql"))
}
# These streaming queries must produce the same final table as their batch equivalents.
SQL_STATEMENTS["stream_daily_activity"] = SQL_STATEMENTS["daily_user_activity"]
SQL_STATEMENTS["stream_user_lifetime"] = SQL_STATEMENTS["user_lifetime"]

EMPTY_INPUT_ROW_COUNTS = {
    "event_cardinality_approx": 1,
    "table_sizes": 5,
    "reclaim_storage": 5,
    "consumer_lag_alerts": 4,
}


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Concurrently run the queries for all selected tests that use the calling fixture.

    Planning dominates on inputs this small, so running queries serially leaves cores idle.
    """

    def run_query(name: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    return create_landing_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_inputs(random.Random(7))
    )


@pytest.fixture(scope="module")
def no_data(spark, tmp_path_factory) -> str:
    return create_landing_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def sample_results(request, spark, medium_data):
    return run_selected_queries(request, spark, medium_data)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_data):
    with mock.patch.object(skew, "MIN_HOT_ROWS", 1):
        return run_selected_queries(request, spark, odd_data)


@pytest.fixture(scope="module")
def empty_results(request, spark, no_data):
    return run_selected_queries(request, spark, no_data)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_data(name, sample_results, medium_data):
    assert_matches_sql(sample_results[name].result(), SQL_STATEMENTS[name], medium_data)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases(name, odd_results, odd_data):
    assert_matches_sql(odd_results[name].result(), SQL_STATEMENTS[name], odd_data)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(name, empty_results, no_data):
    result = empty_results[name].result()
    if name in SQL_STATEMENTS:
        assert_matches_sql(result, SQL_STATEMENTS[name], no_data)
    else:
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
