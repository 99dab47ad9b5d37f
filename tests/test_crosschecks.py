"""Tests that every job with a reference SQL query returns exactly the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pennyproof.cli import REPORTS
from pennyproof.crosscheck import build_expected_sql, find_statement_files
from pennyproof.models.queries import fct_data_quality_log
from pennyproof.plans import build
from pennyproof.plans import queries as plans
from tests.support import NO_BROADCAST_SETTINGS, to_multiset, run_sql


def defect_counts(spark, data_dir):
    return fct_data_quality_log(spark, data_dir).select(
        "sort_order", "row_count", "gbp_value", "status"
    )


_STORING_JOBS = (
    build.nightly_build,
    plans.incremental_payment_fact,
    plans.incremental_settlement_upsert,
    plans.backfill_corrected_deliveries,
    plans.period_close,
    plans.delete_where,
    plans.copy_tables,
    defect_counts,
)
JOBS = {
    job.__name__: job
    for job in (*_STORING_JOBS, *REPORTS.values())
    if job.__name__ in find_statement_files()
}

CASES = {
    "sample": ("small_dir", {}),
    "empty": ("empty_dir", {}),
    "awkward": ("awkward_dir", {"spark.sql.session.timeZone": "Pacific/Kiritimati"}),
    "awkward_and_large": ("awkward_dir", NO_BROADCAST_SETTINGS),
}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark):
    """Return the data directory and a future for each selected job. The jobs are small, so they run concurrently."""
    fixture_name, conf_overrides = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    session = spark.newSession()
    for key, value in conf_overrides.items():
        session.conf.set(key, value)

    def run_job(name):
        result = JOBS[name](session, data_dir)
        return result.columns, result.collect()

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return data_dir, {
            name: pool.submit(run_job, name) for name in JOBS if name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(case, name):
    data_dir, futures = case
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(data_dir, build_expected_sql(name))
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
