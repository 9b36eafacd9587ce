"""Check that every job with an exact result matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse import jobs
from spokehouse.expected import statement_names
from tests.support import assert_same_table, run_reference_query, sample_dir

JOBS_WITH_SQL = sorted(set(jobs.__all__) & set(statement_names()))
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module")
def snapshots(odd_dir, empty_dir):
    return {"sample": sample_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, snapshots):
    """Submit the selected jobs up front to run concurrently, since each spends most time waiting."""

    def run_job(job: str, snapshot: str):
        return getattr(jobs, job)(spark, snapshots[snapshot]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        item.name: pool.submit(run_job, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_query(request, results, snapshots, job, snapshot):
    expected = run_reference_query(snapshots[snapshot], job)
    assert_same_table(results.pop(request.node.name).result(), expected)
