"""Every query that has SQL beside it returns what that SQL does."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import reelindex.queries
from reelindex.queries import streams
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.settings import LARGE_DATA_SETTINGS


def find_queries_with_sql() -> dict:
    found = {}
    for listed in pkgutil.iter_modules(reelindex.queries.__path__):
        module = importlib.import_module(f"reelindex.queries.{listed.name}")
        for name, query in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and getattr(query, "__module__", None) == module.__name__:
                found[query] = sql
    return found


SQL_BY_QUERY = find_queries_with_sql()


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder_and_results(request, spark):
    """Start all queries. Small ones leave most cores idle, so several run at once."""
    folder = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    if request.param == "odd":
        for name, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(name, value)

    def run(query) -> list[dict]:
        return collect_rows(query(session, folder))

    pools = {"stream": ThreadPoolExecutor(1), "batch": ThreadPoolExecutor(3)}
    kinds = {
        query: "stream" if query.__module__ == streams.__name__ else "batch"
        for query in SQL_BY_QUERY
    }
    yield folder, {
        query: pools[kind].submit(run, query) for query, kind in kinds.items()
    }
    for pool in pools.values():
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_its_sql(folder_and_results, query):
    folder, results = folder_and_results
    expected = run_duckdb_query(folder, SQL_BY_QUERY[query])
    assert expected, "the tables give this query nothing to do"
    assert_same_rows(results[query].result(), expected)
