"""Tests for completing partial copies in place."""

import hashlib

import pytest
from pyspark.errors import AnalysisException

from runshift import Batch, Dump
from runshift.jobs.common import load_result_sql
from runshift.plans import repairs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    write_dump,
)

BATCH = Batch("mended", int(timestamp_at(5).timestamp() * 1000))


def make_target_run(run_id, start_time, *array_fields, status="RUNNING"):
    return run_id, "9", status, start_time, None, "active", None, *array_fields


@pytest.fixture
def dump(spark, tmp_path):
    start_times = {"whole": 1, "spoiled": 2, "twin a": 3, "twin b": 3}
    dump_dir = write_dump(
        tmp_path / "dump",
        src_experiments=[("1", "name")],
        src_runs=[
            (run_id, "1", "FINISHED", start_time)
            for run_id, start_time in start_times.items()
        ],
        src_tags=[
            ("whole", "sys.user", "someone"),
            ("whole", "note", None),
            ("whole", "team", "a"),
        ]
        * 2,
        src_params=[(run_id, "p", "1") for run_id in start_times]
        + [("whole", "q", "2")],
        src_metrics=[("whole", "m", 9.0, 0, 0), ("whole", "m", 0.5, 1, 0)],
        src_artifacts=[
            ("whole", "a", b"1"),
            ("whole", "b", b"22"),
            ("spoiled", "a", b"1"),
            ("spoiled", "x", None),
        ]
        * 2,
        tgt_experiments=[("9", "name")],
        tgt_runs=[
            make_target_run(
                "begun",
                1,
                [("team", "edited")],
                [("p", None)],
                None,
                [("a", None, None)],
            ),
            make_target_run("blank", 1),
            make_target_run("fileless", 2),
            make_target_run("ambiguous", 3),
            make_target_run("logged", 1),
            make_target_run("ended", 1, status="FAILED"),
        ],
        copy_ledger=[("logged", "whole", "b1", timestamp_at(), 1)],
        # An error during a trial migration does not make a file invalid.
        run_faults=[("whole", "artifacts", "throttled", timestamp_at())],
    )
    return Dump(spark, dump_dir)


def run_finish_copies(dump, runs, ledger, output_dir):
    return repairs.finish_copies(
        dump.source, dump.target.experiments, runs, ledger, str(output_dir), BATCH
    )


def test_finish_copies_backfills_missing_data_and_is_idempotent(spark, dump, tmp_path):
    first_pass = run_finish_copies(dump, dump.target_runs, dump.ledger, tmp_path / "1")
    expected_changes = [
        ("begun", "whole", "FINISHED", 1, 1, 1, 1, 2),
        ("blank", "whole", "FINISHED", 2, 2, 1, 2, 3),
        ("fileless", "spoiled", "FINISHED", 0, 1, 0, 0, 0),
    ]
    assert_rows_equal(first_pass.changes, expected_changes)
    assert_matches_sql(
        first_pass.changes, load_result_sql("finish_partial_copies"), f"{tmp_path}/dump"
    )
    listing = [("a", None, None), ("b", 2, hashlib.md5(b"22").hexdigest())]
    assert_rows_equal(
        first_pass.runs.where("run_id = 'begun'").select(
            "tags", "params", "metrics", "files"
        ),
        [
            (
                [("team", "edited"), ("note", None)],
                [("p", None), ("q", "2")],
                [("m", 0.5)],
                listing,
            )
        ],
    )
    expected_artifacts = [
        ("begun", "b", b"22"),
        ("blank", "a", b"1"),
        ("blank", "b", b"22"),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/1/artifacts"), expected_artifacts)
    unchanged_filter = "run_id IN ('ambiguous', 'logged', 'ended')"
    assert_rows_equal(
        first_pass.runs.where(unchanged_filter),
        dump.target_runs.where(unchanged_filter),
    )
    new_ledger_entries = [
        (*row[:2], "mended", timestamp_at(5), None) for row in expected_changes
    ]
    assert_rows_equal(
        first_pass.ledger,
        [("logged", "whole", "b1", timestamp_at(), 1), *new_ledger_entries],
    )

    second_pass = run_finish_copies(
        dump, first_pass.runs, first_pass.ledger, tmp_path / "2"
    )
    assert second_pass.changes.isEmpty()
    assert_rows_equal(second_pass.runs, first_pass.runs)
    assert_rows_equal(second_pass.ledger, first_pass.ledger)


def test_runs_and_ledger_are_not_written_if_artifact_write_fails(dump, tmp_path):
    (tmp_path / "out" / "artifacts").mkdir(parents=True)
    with pytest.raises(AnalysisException, match="already exists"):
        run_finish_copies(dump, dump.target_runs, dump.ledger, tmp_path / "out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["artifacts"]
