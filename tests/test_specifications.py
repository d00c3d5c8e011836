"""Tests that every job with an exact result matches its SQL specification."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from foldsmith.cli import find_jobs
from foldsmith.session import session_settings
from foldsmith.specifications import load_specification, specification_files
from tests.support import LARGE_DATA_SETTINGS, assert_same_table, run_sql

JOBS = find_jobs()
JOBS_WITH_SPECIFICATIONS = sorted(JOBS.keys() & specification_files().keys())

# Scenario name -> (data directory fixture, session settings).
SCENARIOS = {
    "sample": ("tiny_dir", {}),
    "odd_rows": ("odd_dir", {"spark.sql.session.timeZone": "Asia/Tokyo"}),
    "odd_rows_as_if_large": ("odd_dir", LARGE_DATA_SETTINGS),
    "unlabelled": ("unlabelled_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected jobs' comparisons for one scenario concurrently, since each mostly waits on Spark."""
    fixture_name, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(name: str) -> None:
        assert_same_table(
            JOBS[name](spark, data_dir), run_sql(load_specification(name), data_dir)
        )

    with session_settings(spark, settings), ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATIONS)
def test_job_matches_its_specification(comparisons, name):
    comparisons[name].result()
