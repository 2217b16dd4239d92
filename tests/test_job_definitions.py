"""Tests that every job with a SQL definition returns exactly the same result as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from factmill.jobs.catalogue import discover_jobs
from factmill.jobs.definitions import SQL_FOLDER, build_definition_query
from tests.support import assert_matches_sql

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if (SQL_FOLDER / f"{name}.sql").exists()
}

# Typical data uses default settings; the edge-case setup also forces the large-scale code paths.
SETUPS = {"ordinary": ("spark", "small_dir"), "odd": ("strained_spark", "odd_dir")}
# The small dataset has no rows that match these jobs' criteria.
SETUP_OVERRIDES = {("superseded_call_versions", "ordinary"): ("spark", "medium_dir")}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since jobs on tiny tables spend most time waiting."""

    def submit_job(name: str, setup: str):
        session, data_dir = map(
            request.getfixturevalue, SETUP_OVERRIDES.get((name, setup), SETUPS[setup])
        )
        return data_dir, pool.submit(lambda: JOBS[name](session, data_dir).toArrow())

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    cases = [
        (item.callspec.params["name"], item.callspec.params["setup"])
        for item in selected
    ]
    yield {case: submit_job(*case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_definition(results, name, setup):
    data_dir, future = results[name, setup]
    result = future.result()
    assert result.num_rows > 0
    assert_matches_sql(result, data_dir, build_definition_query(name))
