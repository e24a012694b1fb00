"""Tests that compare each query with its equivalent SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wearline.queries import catalog, get_equivalent_sql

QUERIES = catalog()
WITH_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]


@pytest.fixture(scope="class")
def comparisons(request, spark, typical, odd, empty) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since query planning dominates the runtime."""
    folders = {"typical": typical, "odd": odd, "empty": empty}

    def compare(name: str, tables: str) -> None:
        query, folder = QUERIES[name], folders[tables]
        assert_matches_sql(query(spark, folder), get_equivalent_sql(query), folder)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("tables", ["typical", "odd", "empty"])
    @pytest.mark.parametrize("name", WITH_SQL)
    def test_same_columns_and_rows(self, comparisons, name, tables):
        comparisons[name, tables].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty).isEmpty()
