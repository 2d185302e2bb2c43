"""Check every query with an exact result against its reference SQL in DuckDB.

Each query runs on the provided tables, and on edge-case tables with broadcast joins disabled so
that Spark uses the same join strategies as it would on large tables.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.queries.catalog import discover_queries
from tests.compare import assert_tables_equal, run_sql


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, medium_dir, awkward_dir):
    """Submit the selected tests' queries to a thread pool up front; one query leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # Use a separate database: some queries overwrite a fixed table name, and their two runs may overlap.
    no_broadcast_session.sql("CREATE DATABASE IF NOT EXISTS awkward")
    no_broadcast_session.catalog.setCurrentDatabase("awkward")
    setups = {
        "given": (spark, medium_dir),
        "awkward": (no_broadcast_session, awkward_dir),
    }

    def run_case(name: str, tables: str):
        session, data_dir = setups[tables]
        return EXACT_QUERIES[name](session, data_dir).toArrow(), run_sql(
            get_reference_sql(EXACT_QUERIES[name]), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "awkward"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)
