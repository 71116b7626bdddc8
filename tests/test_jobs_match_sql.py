"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from scorelab.cli import discover_jobs
from tests.support import assert_same_rows, large_scale_plans, run_sql, session_settings

NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_sql_for_job(job):
    sql_module = f"{job.__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), job.__name__.upper(), None
    )


SQL_BY_JOB = {
    name: get_sql_for_job(job)
    for name, job in discover_jobs().items()
    if get_sql_for_job(job)
}


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs for all selected tests concurrently, since jobs on tables this small spend most of their time waiting."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), discover_jobs()[name]
            )
            for name in job_names
        }


@pytest.fixture(scope="module")
def ordinary_results(request, spark, small_data):
    return run_selected_jobs(request, spark, small_data)


@pytest.fixture(scope="module")
def rough_results(request, spark, rough_data):
    with session_settings(spark, NON_DEFAULT_SESSION_CONF), large_scale_plans():
        return run_selected_jobs(request, spark, rough_data)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_typical_data(ordinary_results, small_data, name):
    assert_same_rows(
        ordinary_results[name].result(), run_sql(SQL_BY_JOB[name], small_data)
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_dirty_data_with_large_scale_plans(
    rough_results, rough_data, name
):
    assert_same_rows(
        rough_results[name].result(), run_sql(SQL_BY_JOB[name], rough_data)
    )
