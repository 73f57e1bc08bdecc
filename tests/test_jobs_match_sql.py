"""Test that every job with a reference SQL query returns exactly the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterline.plans import get_all_jobs
from rosterline.session import configured
from tests.conftest import LARGE_DATA_SETTINGS
from tests.support import SQL, assert_matches_sql, to_row_multiset, run_sql

JOBS = get_all_jobs()
ORDERED_JOBS = (
    "users_by_nationality",
    "avg_age_by_nationality",
    "avg_age_by_country",
    "email_domain_counts",
)
EXPECTED_ROWS_FOR_EMPTY_INPUT = {"approx_distinct_users": [("all", None, 0, 0)]}
CASES = [(dataset, name) for dataset in ("sample", "odd") for name in SQL] + [
    ("empty", name) for name in JOBS
]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected case to a future. Query planning dominates small jobs, so several run concurrently."""

    def run_job(tables, name):
        session = spark.newSession()
        with configured(session, LARGE_DATA_SETTINGS if tables == "odd" else {}):
            return JOBS[name](session, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_job_matches_reference_sql(results, folders, tables, name):
    result = results[tables, name].result()
    if name in SQL:
        assert_matches_sql(result, SQL[name], folders[tables])
    else:
        assert list(to_row_multiset(result)) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(
            name, []
        )
    if name in ORDERED_JOBS:
        assert list(to_row_multiset(result)) == list(
            to_row_multiset(run_sql(SQL[name], folders[tables]))
        )
