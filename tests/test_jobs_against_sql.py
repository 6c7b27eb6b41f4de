"""Tests comparing each job that can be expressed in SQL with its reference query."""

from importlib.resources import files

import pytest

from runshift.cli import get_dump_jobs
from runshift.jobs.common import load_result_sql
from runshift.operators import skew
from runshift.session import session_settings
from tests.support import assert_matches_sql, get_sample_dump_path

JOBS = get_dump_jobs()
SQL_FILES = {
    file.name.removesuffix(".sql") for file in files("runshift.jobs.sql").iterdir()
} - {"shared_definitions"}
STATEMENTS = {name: name for name in JOBS if name in SQL_FILES}
STATEMENTS |= {
    "migrate_store": "migration_results",
    "results_table": "migration_results",
}
JOBS_REQUIRING_EXPERIMENT = {
    "experiment_by_id",
    "experiment_by_name",
    "migrate_experiment_by_id",
    "migrate_experiment_by_name",
    "migrate_runs",
    "migrate_runs_into_experiment",
}


def test_every_sql_file_maps_to_a_job():
    assert set(STATEMENTS.values()) == SQL_FILES


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_sample_dump(spark, name):
    data_dir = get_sample_dump_path("sf0.01")
    assert_matches_sql(
        JOBS[name](spark, data_dir), load_result_sql(STATEMENTS[name]), data_dir
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_cases_with_salting_and_shuffle_joins(
    spark, odd_dump, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 2)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            JOBS[name](spark, odd_dump), load_result_sql(STATEMENTS[name]), odd_dump
        )


@pytest.mark.parametrize("name", ["target_catalog", "migrate_store_strict"])
def test_job_matches_sql_when_rerun_with_same_output_dir(
    spark, odd_dump, tmp_path, name
):
    for _ in range(2):
        result = JOBS[name](spark, odd_dump, output_dir=str(tmp_path))
        assert_matches_sql(result, load_result_sql(STATEMENTS[name]), odd_dump)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_dump(spark, empty_dump, name):
    if name in JOBS_REQUIRING_EXPERIMENT:
        with pytest.raises(ValueError, match="no experiment"):
            JOBS[name](spark, empty_dump)
    elif name in STATEMENTS:
        assert_matches_sql(
            JOBS[name](spark, empty_dump), load_result_sql(STATEMENTS[name]), empty_dump
        )
    else:
        assert JOBS[name](spark, empty_dump).collect() == (
            [(0, 0, 0, 0)] if name == "approx_store_overlap" else []
        )
