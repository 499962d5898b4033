"""Run every catalog query against the sample, edge-case and empty datasets.

Queries with DuckDB reference SQL must match its columns, types and rows. The rest are only
smoke-tested here; their results are verified in the operator tests.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from scrubwell.queries.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Small jobs are mostly idle, so they run concurrently."""

    def run_query(name, data_dir):
        return QUERIES[name].run(spark, data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query(request, results, name, tables):
    result = results[name, tables].result()
    if QUERIES[name].sql is None:
        return
    connection = duckdb.connect(config={"threads": 1})
    for path in Path(request.getfixturevalue(tables)).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    connection.register("actual", result)
    connection.execute(f"CREATE TABLE expected AS {QUERIES[name].sql}")

    def fetch(statement):
        return connection.sql(statement).fetchall()

    schema_sql = "SELECT column_name, column_type FROM (DESCRIBE {})"
    assert fetch(schema_sql.format("actual")) == fetch(schema_sql.format("expected"))
    assert fetch("FROM actual EXCEPT ALL FROM expected") == []
    assert fetch("FROM expected EXCEPT ALL FROM actual") == []


def test_every_query_documents_its_purpose():
    assert all(query.purpose for query in QUERIES.values())
