"""Verify that every built-in query with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow
import pytest

from tests.support import assert_same_table
from uptally.plans.catalog import available_queries

QUERIES = available_queries()
SQL_STATEMENTS = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield futures for the selected tests' queries, run concurrently because each leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name, sql in SQL_STATEMENTS.items() if sql])
def test_query_matches_its_sql(running, duck, name):
    expected = duck.sql(SQL_STATEMENTS[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(running[name].result(), expected)


def test_only_approximate_and_ml_queries_lack_reference_sql():
    assert {name for name, sql in SQL_STATEMENTS.items() if not sql} == {
        "approx_arrival_delay",
        "approx_distinct_environments",
        "approx_popular_files",
        "cluster_project_audiences",
        "forecast_downloads",
        "learn_comment_sentiment",
    }


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 2], [1, 2, 2]),
        ([1.0], [1.001]),
        (["x", None], ["x", ""]),
        ([[1, 2]], [[2, 1]]),
        ([1], [1.0]),
    ],
)
def test_assert_same_table_raises_on_mismatch(one, other):
    with pytest.raises(AssertionError):
        assert_same_table(pyarrow.table({"a": one}), pyarrow.table({"a": other}))
