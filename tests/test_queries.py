"""Compare catalog queries with their reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparison import assert_tables_equal, run_duckdb_query
from tests.sessions import create_default_session, create_low_limit_session
from vaultloom.queries.catalog import QUERIES

# Query planning dominates the runtime of small jobs, so run several queries concurrently.
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit each selected test's query and yield the futures, keyed by (query name, dataset)."""
    # Use thread-local sessions, since staging view names would collide in a shared session.
    sessions = threading.local()

    def init_sessions():
        sessions.plain, sessions.strained = create_default_session(
            spark
        ), create_low_limit_session(spark)

    def run_query(name, dataset):
        session = sessions.strained if dataset == "odd" else sessions.plain
        return QUERIES[name].run(session, folders[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES, initializer=init_sessions)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_duckdb_query(folders[tables], QUERIES[name].sql)
    assert_tables_equal(results[name, tables].result(), expected)


def test_every_query_has_summary():
    assert all(query.summary.endswith(".") for query in QUERIES.values())


@pytest.mark.parametrize(
    "change",
    [
        {"name": ["a", "b", "b"]},
        {"name": ["a", "a", None]},
        {"share": [0.5, 0.5, 0.0]},
        {"share": [0.5, 0.5000001, None]},
        {"share": ["0.5", "0.5", None]},
    ],
)
def test_assert_tables_equal_detects_small_differences(change):
    columns = {"name": ["a", "a", "b"], "share": [0.5, 0.5, None]}
    assert_tables_equal(pa.table(columns), pa.table(columns).take([2, 0, 1]))
    with pytest.raises(AssertionError):
        assert_tables_equal(pa.table(columns), pa.table(columns | change))
