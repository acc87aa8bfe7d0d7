"""Verify that each query with reference SQL returns exactly the same results as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lakewarden.queries import expected
from lakewarden.queries.registry import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if expected.has_sql(name)]
EXPORT_FIXTURES = ["sample_export", "hostile_export", "empty_export"]


def _check(spark: SparkSession, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the selected checks concurrently, since running them sequentially would leave most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["export"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, export): pool.submit(
            _check, spark, name, request.getfixturevalue(export)
        )
        for name, export in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", EXPORT_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(checks, name, export):
    checks[name, export].result()
