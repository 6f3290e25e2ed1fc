"""Check that each query with a SQL equivalent returns the same rows, columns and types as that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from repotide.cli import public_functions
from tests.compare import assert_same_rows, run_sql

PACKAGES = (
    "plans",
    "ingestion",
    "dashboard",
    "analytics",
    "graph",
    "jobs",
    "streaming",
)
SQL_BY_QUERY = {
    query: statement
    for package in PACKAGES
    for query in public_functions(import_module(f"repotide.{package}.queries"))
    if (
        statement := getattr(
            import_module(f"repotide.{package}.sql"), query.__name__.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, datasets):
    """Run the selected cases concurrently, since queries on tables this small spend most of their time waiting."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]

    def run_query(query, dataset):
        return query(*datasets[dataset]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["dataset"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, datasets, query, dataset):
    assert_same_rows(
        results[query, dataset].result(),
        run_sql(SQL_BY_QUERY[query], datasets[dataset][1]),
    )
