"""Tests that each query with a SQL equivalent returns the same results on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from runlake.catalog import discover_queries
from runlake.plans.statements import get_sql_statement
from tests.support.build import LARGE_SCALE_CONF
from tests.support.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_statement(query)
}
CONF_BY_FIXTURE = {
    "sample_dir": {},
    "awkward_dir": LARGE_SCALE_CONF
    | {"spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, each in its own session, since each one mostly waits."""

    def run_comparison(query, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        assert_matches_sql(query(session, data_dir), get_sql_statement(query), data_dir)

    executor, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            fixture_name = item.callspec.params["tables"]
            data_dir = request.getfixturevalue(fixture_name)
            futures[name, fixture_name] = executor.submit(
                run_comparison,
                QUERIES_WITH_SQL[name],
                data_dir,
                CONF_BY_FIXTURE[fixture_name],
            )
    yield futures
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", CONF_BY_FIXTURE)
def test_query_matches_sql_statement(comparisons, name, tables):
    comparisons[name, tables].result()
