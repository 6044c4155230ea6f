"""Tests comparing each named query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from farehouse.plans import queries_sql as plans_sql
from farehouse.quality import queries_sql as quality_sql
from farehouse.queries import discover_queries
from farehouse.reports import queries_sql as reports_sql
from farehouse.streaming import queries_sql as streaming_sql
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (plans_sql, quality_sql, reports_sql, streaming_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(
    request, spark, sample, odd, empty
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves cores idle."""
    snapshots = {"sample": sample, "odd": odd, "empty": empty}
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, snapshot_name: str):
        return QUERIES[name](spark, snapshots[snapshot_name]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, request, name, tables):
    result = results[name, tables].result()
    assert result.num_rows or tables == "empty"
    assert_matches_sql(result, SQL_STATEMENTS[name], request.getfixturevalue(tables))


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_reference_sql_accepts_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
