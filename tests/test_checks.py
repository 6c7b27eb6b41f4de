"""Tests for verifying and dumping stores after a migration."""

from pathlib import Path

import pytest

from runshift import (
    FULL_HISTORY,
    NESTED,
    Batch,
    Dump,
    Ledger,
    migrate_store,
    open_store,
    take_dump,
    verify_copies,
)
from runshift.jobs import audit, reports
from runshift.model import SCHEMAS
from runshift.plans import checks
from runshift.sources.base import ReadOnlyStore
from tests.support import assert_rows_equal, make_df, new_run_id, make_tables

BATCH = Batch("b1", time_ms=9_000)


def test_verify_detects_corrupted_files_and_entries(spark, tmp_path):
    run_ids = ["fine", "edited", "flipped"]
    source_tables = make_tables(
        spark,
        experiments=[("1", "name", None, "active")],
        runs=[(run_id, "1", "FINISHED") for run_id in run_ids],
        tags=[("fine", "sys.parentRunId", "edited"), ("fine", "review", None)],
        params=[(run_id, "seed", "1") for run_id in run_ids],
        artifacts=[(run_id, "m/.w", b"abc") for run_id in run_ids],
    )
    source = ReadOnlyStore(spark, source_tables)
    target = open_store(spark, f"tree:{tmp_path}/tree", create=True)
    pairs = migrate_store(
        source, target, all_experiments=True, batch=BATCH, policy=NESTED
    ).run_map()

    def get_target_file(run_id: str, path: str) -> Path:
        return next(tmp_path.glob(f"tree/*/{new_run_id(BATCH, run_id)}/{path}"))

    # Deliberately corrupt both files.
    get_target_file("edited", "params/seed").write_text("2")
    get_target_file("flipped", "artifacts/m/.w").write_text("abd")
    purged_pairs = make_df(
        spark, "source_run_id string, target_run_id string", [("fine", "purged")] * 2
    )
    result = verify_copies(source, target, pairs.union(purged_pairs), policy=NESTED)

    assert_rows_equal(
        result.copies.drop("target_run_id"),
        [
            ("fine", "faithful", 0, 0, 0, 0),
            ("fine", "target_gone", 0, 0, 0, 0),
            ("edited", "different", 1, 0, 0, 0),
            ("flipped", "different", 0, 1, 0, 0),
        ],
    )
    assert_rows_equal(
        result.entries.drop("target_run_id"), [("edited", "param", "seed", "changed")]
    )
    assert_rows_equal(
        result.files.drop("target_run_id"), [("flipped", "m/.w", "changed", 3, 3)]
    )


def test_verify_detects_field_mismatches_and_missing_metric_points(spark):
    def make_store(experiment_id, status, times, stage, steps):
        tables = make_tables(
            spark,
            experiments=[("1", "right"), ("2", "wrong")],
            runs=[("r", experiment_id, status, *times, stage)],
            metrics=[("r", "loss", 0.5, step, 7) for step in steps],
        )
        return ReadOnlyStore(spark, tables)

    source = make_store("1", "FINISHED", (5, 6), "deleted", [0, 1])
    target = make_store("2", "FAILED", (8, 9), "active", [1])
    pairs = make_df(spark, "source_run_id string, target_run_id string", [("r", "r")])
    mismatches = [("status", "FINISHED", "FAILED"), ("start_time", "5", "8")]
    result = verify_copies(source, target, pairs, target_experiment_id="2")
    assert_rows_equal(result.fields.select("field", "expected", "found"), mismatches)
    assert_rows_equal(result.copies, [("r", "r", "different", 0, 0, 2, 0)])

    result = verify_copies(source, target, pairs, policy=FULL_HISTORY)
    mismatches += [
        ("experiment_name", "right", "wrong"),
        ("end_time", "6", "9"),
        ("lifecycle_stage", "deleted", "active"),
    ]
    assert_rows_equal(result.fields.select("field", "expected", "found"), mismatches)
    assert_rows_equal(result.points, [("r", "r", "loss", 0, 7, 0.5, "missing")])


def test_jobs_run_on_dump_of_trial_migration(spark, odd_dump, tmp_path):
    input_dump = Dump(spark, odd_dump)
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    source = input_dump.source_store()
    target = open_store(spark, f"{tmp_path}/target", create=True)
    report = migrate_store(
        source,
        target,
        all_experiments=True,
        run_faults=input_dump.run_faults,
        ledger=ledger,
    )
    dump = take_dump(
        source,
        target,
        f"{tmp_path}/dump",
        copy_ledger=ledger.read(),
        run_faults=report.faults(),
    )

    for name in SCHEMAS:
        assert_rows_equal(dump.source[name], input_dump.source[name])
    assert_rows_equal(reports.failed_runs(spark, dump.folder), report.failed_runs)
    assert audit.verify_copied_values(spark, dump.folder).isEmpty()
    lost_files = input_dump.source.artifacts.join(
        report.outcomes.where("files_lost"), "run_id", "left_semi"
    )
    assert not lost_files.isEmpty()
    assert_rows_equal(
        audit.verify_copied_files(spark, dump.folder).select(
            "source_run_id", "path", "problem"
        ),
        lost_files.selectExpr("run_id", "path", "'missing'").distinct(),
    )


def test_take_dump_rejects_unknown_log_name(spark, tmp_path):
    empty_store = ReadOnlyStore(spark, make_tables(spark))
    with pytest.raises(ValueError, match="no log named ledger"):
        take_dump(empty_store, empty_store, str(tmp_path), ledger=spark.range(0))


def test_key_level_comparison_runs_only_on_candidate_mismatches(spark, monkeypatch):
    run_ids = ["same", "bare", "repeated", "swapped", "emptied", "moved"]
    shared_rows = {
        "experiments": [("1", "name", None, "active")],
        "runs": [(run_id, "1") for run_id in run_ids],
    }
    source = make_tables(
        spark,
        tags=[
            ("same", "sys.user", "someone"),
            ("emptied", "note", None),
            ("moved", "a", "1"),
        ],
        params=[
            ("same", "a", "1"),
            *[("repeated", "a", "1"), ("swapped", "a", "1")] * 2,
        ],
        metrics=[("same", "loss", 1.0, 1, 1), ("same", "loss", float("nan"), 2, 2)],
        **shared_rows,
    )
    target = make_tables(
        spark,
        tags=[("emptied", "note", "")],
        params=[
            ("same", "a", "1"),
            ("repeated", "a", "1"),
            ("moved", "a", "1"),
            *[("swapped", "a", "2")] * 2,
        ],
        metrics=[("same", "loss", float("nan"), 0, 9)],
        **shared_rows,
    )
    compared_run_ids = []
    value_differences = checks.value_differences

    def spy_value_differences(source, entries, pairs, ignored_tags):
        compared_run_ids.extend(pair.source_run_id for pair in pairs.collect())
        return value_differences(source, entries, pairs, ignored_tags)

    monkeypatch.setattr(checks, "value_differences", spy_value_differences)
    pairs = make_df(
        spark, "target_run_id string, source_run_id string", zip(run_ids, run_ids)
    )
    result = verify_copies(
        ReadOnlyStore(spark, source),
        ReadOnlyStore(spark, target),
        pairs,
        only_runs=True,
    )
    assert sorted(compared_run_ids) == ["emptied", "moved", "repeated", "swapped"]
    assert_rows_equal(
        result.entries.select("source_run_id", "problem"),
        [
            ("swapped", "changed"),
            ("emptied", "changed"),
            ("moved", "missing"),
            ("moved", "extra"),
        ],
    )
