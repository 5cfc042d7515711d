"""Check every job that has reference SQL against it, on edge-case data and on a realistic sample."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketyard.cli import discover_jobs
from marketyard.jobs.sql import get_expected_sql, list_sql_jobs
from tests.comparison import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield a future for each selected test case. Jobs this small leave most cores idle, so they run concurrently."""

    def run_job(job_name, data_dir):
        result_df = JOBS[job_name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_expected_sql(request, runs, name, data):
    result, plan = runs[name, data].result()
    assert_matches_sql(result, get_expected_sql(name), request.getfixturevalue(data))
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan
