"""Helpers for caching the results of slow jobs across tests."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.support.results import Rows


def memoise_runs(
    request: pytest.FixtureRequest, job_names: list[str], run_job: Callable[[str], Rows]
) -> Callable[[str], Rows]:
    """Memoise ``run_job`` by job name, for a fixture used by roughly one test per job.

    Query planning dominates runtime on tiny tables, so if most of the tests are selected, all jobs run
    concurrently up front. A job's exception is raised in the test that requests its result.
    """
    n_selected = sum(
        request.fixturename in item.fixturenames for item in request.session.items
    )
    if n_selected <= len(job_names) / 2:
        return cache(run_job)
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_job, name) for name in job_names}
    return lambda name: futures[name].result()
