"""Compare the output of each job that has a SQL cross-check with the result of that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.tables import assert_same_table, run_sql, write_tables
from tillproof.cross_checks import cross_check_sql, has_cross_check
from tillproof.jobs import JOBS

CROSS_CHECKED_JOBS = [name for name, job in JOBS.items() if has_cross_check(job)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' jobs, run concurrently because each is too small to use all cores."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["messy_dir", "sample_dir"])
@pytest.mark.parametrize("name", CROSS_CHECKED_JOBS)
def test_job_matches_cross_check_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), cross_check_sql(JOBS[name]))
    assert expected.num_rows > 0
    assert_same_table(results[name, tables].result(), expected)
