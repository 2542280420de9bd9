"""Check that every job with a reference SQL statement matches the result DuckDB computes for it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from carekin.cli import JOBS
from carekin.plans import (
    vocabulary,
)
from tests.comparison import assert_tables_equal, run_sql

STATEMENTS = {
    job: statement
    for job in JOBS.values()
    if find_spec(f"{job.__module__}_sql")
    if (
        statement := getattr(
            import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
        )
    )
}


def check(spark, job, folder: str) -> None:
    try:
        assert_tables_equal(job(spark, folder), run_sql(folder, STATEMENTS[job]))
    except Exception as error:
        error.add_note(f"{job.__name__} on {folder}")
        raise


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected cases concurrently, since query planning dominates on tables this small."""
    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=8)
    yield {
        (job, tables): pool.submit(check, spark, job, request.getfixturevalue(tables))
        for job, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "empty", "sample"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
