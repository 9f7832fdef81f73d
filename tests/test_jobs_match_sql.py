"""Check that every job with a reference SQL query returns exactly the same result as the query.

The jobs for each dataset run concurrently in one Spark session. This is faster and verifies that
they do not interfere with each other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from reelrank.cli import JOBS
from tests.support import TINY_LIMITS, assert_same_table, run_sql, settings

LIMITS_BY_DATASET = {"small_dir": {}, "awkward_dir": TINY_LIMITS, "empty_dir": {}}


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module", params=LIMITS_BY_DATASET)
def finished(request, spark):
    """Run the selected jobs and return the data directory and completed futures by job name."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["finished"] == request.param
    ]

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    with settings(spark, LIMITS_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return data_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(finished, name):
    data_dir, futures = finished
    assert_same_table(
        futures[name].result(), run_sql(get_reference_sql(name), data_dir)
    )
