"""Check that every query with a SQL equivalent matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, expected_rows
from tickertone.plans import steps
from tickertone.plans.catalog import has_sql, named_queries

QUERIES = {name: query for name, query in named_queries().items() if has_sql(name)}
SAMPLED = [
    name for name, query in QUERIES.items() if query.__module__ != steps.__name__
]


def run_selected_cases(request, spark, data_dir):
    """Yield a dict of (actual, expected) futures for the selected test cases that use the fixture.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_case(name):
        return QUERIES[name](spark, str(data_dir)).toArrow(), expected_rows(
            data_dir, name
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_case, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_dir):
    yield from run_selected_cases(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, data_root):
    yield from run_selected_cases(request, spark, data_root / "sf0.001")


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_case_tables(awkward_outcomes, name):
    assert_same_table(*awkward_outcomes[name].result())


@pytest.mark.parametrize("name", SAMPLED)
def test_query_matches_sql_on_sample_data(sample_outcomes, name):
    assert_same_table(*sample_outcomes[name].result())
