"""Tests for the migration report tables that list failed experiments and runs with lost files."""

from runshift import STRICT, Dump, Migration, migrate_store, open_store
from runshift.jobs import reports
from runshift.jobs.common import build_migration
from runshift.model import RUN_FAULTS_SCHEMA
from runshift.policy import Batch
from runshift.sources.base import ReadOnlyStore
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    new_run_id,
    make_tables,
    write_dump,
    write_file_tree,
)

EXPERIMENTS = [("1", "name", None, "active")]


def test_failed_experiments_aggregates_errors_into_one_row_per_experiment(
    spark, tmp_path
):
    dump = write_dump(
        tmp_path,
        src_experiments=[
            ("7", "sound"),
            ("07", "silent", None, "deleted"),
            ("007", "loud"),
        ],
        src_runs=[
            ("a", "7"),
            ("b", "007"),
            ("c", "007", "FAILED", None, None, "deleted"),
        ],
        experiment_faults=[
            ("07", None),
            ("8", "x"),
            *[("007", error) for error in ("b", "", None, "B", "b", "b ")],
        ],
    )
    expected = [("07", "silent", [], 0), ("007", "loud", ["", "B", "b", "b "], 2)]
    assert_rows_equal(reports.failed_experiments(spark, dump), expected)


def test_lost_files_report_includes_first_cause_and_earliest_error(spark, tmp_path):
    files = [
        ("both", "a", None),
        ("both", "z/../x", b"12"),
        ("both", "z//", None),
        ("both", "fine", b"123"),
    ]
    files += [("blank", "b", None), ("failed", "b", None), ("whole", "fine", b"1")]
    faults = [
        ("bare", "artifacts", error, timestamp_at(minutes))
        for error, minutes in ((None, 0), ("z", 0), ("a", 1))
    ]
    dump = write_dump(
        tmp_path,
        src_experiments=EXPERIMENTS,
        src_runs=[
            (run_id, "1") for run_id in ("both", "blank", "bare", "failed", "whole")
        ],
        src_artifacts=files * 2,
        run_faults=[
            *faults,
            ("both", "artifacts", "late", timestamp_at(9)),
            ("failed", "status", "x", timestamp_at()),
        ],
    )
    assert_rows_equal(
        reports.runs_with_lost_files(spark, dump),
        [
            ("both", "1", "name", "unsafe", "z/../x", "late", 4, 5),
            ("blank", "1", "name", "unreadable", "b", None, 1, 0),
            ("bare", "1", "name", "fault", None, "z", 0, 0),
        ],
    )


def test_persisted_migration_reports_match_predictions(spark, odd_dump, tmp_path):
    dump = Dump(spark, odd_dump)
    report = build_migration(dump, dump.target_store(str(tmp_path))).copy_experiments(
        all_experiments=True
    )
    for job in (reports.failed_experiments, reports.runs_with_lost_files):
        stored_df = spark.read.parquet(f"{report.folder}/{job.__name__}")
        assert not stored_df.isEmpty()
        assert_rows_equal(stored_df, job(spark, odd_dump))
    migrated_ids, failed_ids = [
        df.select("source_experiment_id")
        for df in (report.results, report.failed_experiments)
    ]
    assert_rows_equal(
        migrated_ids.union(failed_ids), dump.source.experiments.select("experiment_id")
    )


def test_reports_bytes_lost_for_uncopied_files_on_disk(spark, tmp_path):
    batch = Batch("b")
    write_file_tree(
        tmp_path / "files",
        {"blocked/d/x": b"123", "blocked/y": b"4", "faulted/z": b"56", "whole/z": b"7"},
    )
    write_file_tree(
        tmp_path / "landing",
        {f"{new_run_id(batch, 'blocked')}/artifacts/d": b"in the way"},
    )
    runs = [
        (root.name, "1", "FINISHED", 1, 2, "active", str(root))
        for root in (tmp_path / "files").iterdir()
    ]
    options = {"create": True, "artifact_root": str(tmp_path)}
    source, target = [
        open_store(spark, f"{tmp_path}/{side}", **options) for side in ("old", "new")
    ]
    source.append(
        **make_tables(spark, experiments=EXPERIMENTS, runs=runs).open(
            "experiments", "runs"
        )
    )
    target.append(
        experiments=make_tables(
            spark, experiments=[("9", "other", f"{tmp_path}/landing")]
        ).experiments
    )

    faults = make_df(
        spark,
        RUN_FAULTS_SCHEMA,
        [("faulted", "artifacts", "timeout: 60 s", timestamp_at())],
    )
    report = Migration(source, target, batch=batch, run_faults=faults).copy_runs("9")
    lost_files = report.runs_with_lost_files.selectExpr(
        "source_run_id", "cause", "split(error, ':')[0]", "bytes_lost"
    )
    assert_rows_equal(
        lost_files,
        [("blocked", "fault", "unwritable", 4), ("faulted", "fault", "timeout", 2)],
    )
    assert report.summary().endswith(
        "failed: 0, copied without their files: 2. Experiments that failed: 0."
    )


def test_strict_policy_fails_run_instead_of_dropping_files(spark, tmp_path):
    source_tables = make_tables(
        spark,
        experiments=EXPERIMENTS,
        runs=[("r", "1", "FINISHED")],
        artifacts=[("r", "w", None)],
    )
    target = open_store(spark, str(tmp_path))
    report = migrate_store(
        ReadOnlyStore(spark, source_tables), target, all_experiments=True, policy=STRICT
    )
    assert report.runs_with_lost_files is None
    assert report.summary().startswith(
        "Runs copied: 0 of 1, failed: 1, copied without their files: 0."
    )
