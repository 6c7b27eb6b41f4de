"""Test migration behavior on small, hand-written stores."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runshift import (
    FULL_HISTORY,
    NESTED,
    STRICT,
    TOLERANT,
    Batch,
    Migration,
    Policy,
    StoreError,
    migrate_store,
)
from runshift.model import EXPERIMENT_FAULTS_SCHEMA, RUN_FAULTS_SCHEMA, SCHEMAS, Tables
from runshift.operators.entries import get_removed_tags
from runshift.plans.follow_ups import copy_new_runs, retry_runs
from runshift.sources.base import ReadOnlyStore
from runshift.sources.dump import Dump
from runshift.sources.folder import FolderStore
from runshift.sources.ledger import Ledger
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    to_multiset,
    read_file_tree,
    make_df,
    new_run_id,
    make_tables,
)

BATCH = Batch("b1", time_ms=9_000)
EXISTING_RUN = ("old", "7", "FINISHED", 1, 2, "deleted", "new/7/old")


@pytest.fixture(scope="module")
def source(spark):
    tables = make_tables(
        spark,
        experiments=[
            ("7", "fresh", "old/7", "deleted"),
            ("007", "shared", "old/007", "active"),
            ("9", "idle", None, "active"),
        ],
        runs=[
            ("parent", "007", "FINISHED", 100, 200, "active"),
            ("child", "007", "RUNNING", None, None, "deleted"),
            ("torn", "7", "KILLED", 300, 400, "active"),
        ],
        tags=[
            ("child", "sys.parentRunId", "parent"),
            ("child", "sys.user", "someone"),
            ("child", "sys.workspace.runURL", "somewhere"),
            ("child", "sys.user.team", None),
            ("child", "sys.user.team", None),
        ],
        params=[
            ("parent", "seed", "007"),
            ("parent", "note", ""),
            ("torn", "seed", "1"),
            ("ghost", "seed", "2"),
        ],
        metrics=[
            ("parent", "loss", 0.9, 0, 10),
            ("parent", "loss", 0.1, 1, 11),
            ("parent", "loss", math.nan, 1, 11),
        ],
        artifacts=[
            ("parent", "m/.env", b""),
            ("parent", "m/.env", b""),
            ("torn", "fine", b"x"),
            ("torn", "../out", b"y"),
        ],
    )
    return ReadOnlyStore(spark, tables)


@pytest.fixture(scope="module")
def existing(spark):
    experiments = [
        ("7", "shared", "new/7/", "deleted"),
        ("8", "Fresh", "new/8", "active"),
    ]
    return make_tables(spark, experiments=experiments, runs=[EXISTING_RUN])


@pytest.fixture
def target(spark, existing, tmp_path):
    return FolderStore(spark, str(tmp_path / "target"), create=True, base=existing)


def get_target_run_id(run_id):
    return new_run_id(BATCH, run_id)


def contents(store):
    return {name: to_multiset(store.read()[name]) for name in SCHEMAS}


def test_tolerant_migration_writes_expected_rows(source, target):
    report = migrate_store(source, target, all_experiments=True, batch=BATCH)

    assert_rows_equal(
        report.results.drop("target_experiment_id"),
        [
            ("007", "shared", False, 2, 2, 0),
            ("7", "fresh", True, 1, 1, 0),
            ("9", "idle", True, 0, 0, 0),
        ],
    )
    assert_rows_equal(
        report.outcomes.where("files_lost").select("run_id", "file_error"),
        [("torn", "unsafe: ../out")],
    )
    after = target.read()
    assert_rows_equal(
        after.experiments.select("name", "lifecycle_stage"),
        [
            ("shared", "deleted"),
            ("Fresh", "active"),
            ("fresh", "active"),
            ("idle", "active"),
        ],
    )
    assert_rows_equal(
        after.runs.where("experiment_id = '7'"),
        [
            EXISTING_RUN,
            (
                get_target_run_id("parent"),
                "7",
                "FINISHED",
                100,
                None,
                "active",
                f"new/7/{get_target_run_id('parent')}/artifacts",
            ),
            (
                get_target_run_id("child"),
                "7",
                "RUNNING",
                9_000,
                None,
                "active",
                f"new/7/{get_target_run_id('child')}/artifacts",
            ),
        ],
    )
    assert_rows_equal(after.tags, [(get_target_run_id("child"), "sys.user.team", None)])
    assert_rows_equal(
        after.params,
        [
            (get_target_run_id("parent"), "seed", "007"),
            (get_target_run_id("parent"), "note", ""),
            (get_target_run_id("torn"), "seed", "1"),
        ],
    )
    assert_rows_equal(
        after.metrics, [(get_target_run_id("parent"), "loss", math.nan, 0, 9_000)]
    )
    assert_rows_equal(after.artifacts, [(get_target_run_id("parent"), "m/.env", b"")])


def test_strict_policy_fails_run_with_invalid_artifact_without_partial_writes(
    source, target
):
    report = migrate_store(
        source, target, all_experiments=True, policy=STRICT, batch=BATCH
    )

    assert_rows_equal(
        report.failed_runs, [("torn", "fresh", "7", "artifacts", "unsafe: ../out")]
    )
    written = target.read_appended()
    assert_rows_equal(
        written.runs.select("run_id", "start_time"),
        [(get_target_run_id("parent"), 9_000), (get_target_run_id("child"), 9_000)],
    )
    assert_rows_equal(
        written.tags.select("key"),
        [("sys.user",), ("sys.workspace.runURL",), ("sys.user.team",)],
    )
    assert_rows_equal(
        written.params.select("run_id").distinct(), [(get_target_run_id("parent"),)]
    )


def test_only_runs_skips_artifact_reads_and_ignores_artifact_faults(
    spark, source, target
):
    def read_non_artifact_table(name):
        assert name != "artifacts"
        return source.read()[name]

    faults = make_df(
        spark, RUN_FAULTS_SCHEMA, [("parent", "artifacts", "denied", timestamp_at())]
    )
    source_without_artifacts = ReadOnlyStore(spark, Tables(read_non_artifact_table))
    report = migrate_store(
        source_without_artifacts,
        target,
        all_experiments=True,
        only_runs=True,
        policy=STRICT,
        run_faults=faults,
    )
    assert report.run_map().count() == 3
    assert target.read().artifacts.isEmpty()


@pytest.mark.parametrize(
    ("policy", "stage"), [(STRICT, "artifacts"), (TOLERANT, "status")]
)
def test_run_fails_at_first_fatal_stage(spark, source, target, policy, stage):
    faults = [
        ("parent", "status", "b", timestamp_at(0)),
        ("parent", "artifacts", "a", timestamp_at(5)),
        ("child", "unheard of", "c", timestamp_at()),
    ]
    run_faults = make_df(spark, RUN_FAULTS_SCHEMA, faults)
    report = migrate_store(
        source, target, experiment_id="007", policy=policy, run_faults=run_faults
    )
    assert_rows_equal(
        report.failed_runs.select("failed_run_id", "stage"), [("parent", stage)]
    )


def test_failed_experiment_is_skipped_without_blocking_others(spark, source, target):
    faults = make_df(spark, EXPERIMENT_FAULTS_SCHEMA, [("7", None), ("7", None)])
    report = migrate_store(
        source, target, all_experiments=True, experiment_faults=faults
    )
    assert_rows_equal(
        report.results.select("experiment_name"), [("shared",), ("idle",)]
    )
    assert_rows_equal(target.read_appended().experiments.select("name"), [("idle",)])


@pytest.mark.parametrize(
    ("selectors", "names"),
    [
        (
            {"all_experiments": True, "experiment_id": "unknown"},
            ["fresh", "shared", "idle"],
        ),
        ({"experiment_id": "007", "experiment_name": "fresh"}, ["shared"]),
        ({"experiment_id": "", "experiment_name": "fresh"}, ["fresh"]),
    ],
)
def test_selector_precedence_is_all_then_id_then_name(source, target, selectors, names):
    assert_rows_equal(
        migrate_store(source, target, **selectors).results.select("experiment_name"),
        zip(names),
    )


@pytest.mark.parametrize(
    "selectors", [{}, {"experiment_id": "07"}, {"experiment_name": "Shared"}]
)
def test_missing_or_unmatched_selector_raises_before_any_write(
    source, target, tmp_path, selectors
):
    with pytest.raises(ValueError):
        migrate_store(source, target, **selectors, report_dir=str(tmp_path))
    assert not read_file_tree(tmp_path)


def test_unreadable_store_raises_before_any_write(spark, source, target, tmp_path):
    missing_dump = Dump(spark, str(tmp_path / "nothing"))
    with pytest.raises(StoreError, match="Cannot read"):
        migrate_store(missing_dump.source_store(), target, all_experiments=True)
    with pytest.raises(StoreError, match="Cannot read"):
        migrate_store(
            source, missing_dump.target_store(target.path), all_experiments=True
        )
    assert not read_file_tree(tmp_path)


@pytest.mark.parametrize("overwrite", [False, True])
def test_each_new_batch_appends_copies_and_preserves_existing_rows(
    source, target, overwrite
):
    for _ in range(2):
        migrate_store(source, target, all_experiments=True, overwrite=overwrite)
    after = target.read()
    assert after.runs.select("run_id").distinct().count() == 1 + 3 + 3
    assert after.experiments.count() == 4
    assert EXISTING_RUN in to_multiset(after.runs)


@pytest.mark.parametrize(
    "stop_at", ["experiments", "tags", "metrics", "artifacts", "runs"]
)
def test_restarted_batch_matches_uninterrupted_batch(
    spark, source, existing, target, tmp_path, stop_at
):
    class FailingStore(FolderStore):
        def append_table(self, name, df):
            super().append_table(name, df.limit(1) if name == stop_at else df)
            if name == stop_at:
                raise InterruptedError

    def read_without_locations(store):
        return {
            name: to_multiset(
                store.read()[name].drop("artifact_uri", "artifact_location")
            )
            for name in SCHEMAS
        }

    settings = {
        "all_experiments": True,
        "batch": BATCH,
        "policy": Policy(keep_history=True, relink_parents=True),
    }
    uninterrupted_target = FolderStore(
        spark, str(tmp_path / "unbroken"), create=True, base=existing
    )
    expected = migrate_store(source, uninterrupted_target, **settings)
    with pytest.raises(InterruptedError):
        migrate_store(
            source,
            FailingStore(spark, target.path, create=True, base=existing),
            **settings,
        )
    assert target.read_appended().runs.count() == (stop_at == "runs")

    assert_rows_equal(
        migrate_store(source, target, **settings).results, expected.results
    )
    assert read_without_locations(target) == read_without_locations(
        uninterrupted_target
    )


def test_rerunning_completed_batch_with_new_timestamp_is_idempotent(source, target):
    migrate_store(source, target, all_experiments=True, batch=BATCH)
    before = contents(target)
    migrate_store(source, target, all_experiments=True, batch=Batch(BATCH.id))
    assert contents(target) == before


def test_full_history_preserves_metrics_timestamps_and_lifecycle_stages(source, target):
    migrate_store(
        source, target, experiment_name="shared", policy=FULL_HISTORY, batch=BATCH
    )
    written = target.read_appended()
    assert_rows_equal(
        written.metrics.drop("run_id"), source.read().metrics.drop("run_id")
    )
    assert_rows_equal(
        written.runs.select("start_time", "end_time", "lifecycle_stage"),
        [(100, 200, "active"), (None, None, "deleted")],
    )


def test_nested_policy_remaps_parent_run_ids(source, target):
    migrate_store(source, target, experiment_name="shared", policy=NESTED, batch=BATCH)
    assert (
        get_target_run_id("child"),
        "sys.parentRunId",
        get_target_run_id("parent"),
    ) in to_multiset(target.read().tags)


@pytest.mark.parametrize(
    "policy", [Policy(dropped_tags=()), TOLERANT.with_reserved_prefix("other.")]
)
def test_tags_not_listed_in_policy_are_preserved(source, target, policy):
    migrate_store(source, target, experiment_name="shared", policy=policy)
    assert target.read().tags.count() == 4


def test_with_reserved_prefix_renames_store_tags():
    policy = Policy(dropped_tags=("sys.user", "secret")).with_reserved_prefix("other.")
    assert (policy.dropped_tags, policy.parent_tag) == (
        ("other.user", "secret"),
        "other.parentRunId",
    )


def test_copy_runs_writes_selected_runs_to_existing_experiment(source, target):
    migration = Migration(source, target, batch=BATCH)
    report = migration.copy_runs(
        "8", choose_runs=lambda tables: tables.runs.where(F.col("status") == "KILLED")
    )
    assert_rows_equal(report.run_map(), [("torn", get_target_run_id("torn"))])
    written = target.read_appended()
    assert_rows_equal(
        written.runs.select("experiment_id", "artifact_uri"),
        [("8", f"new/8/{get_target_run_id('torn')}/artifacts")],
    )
    assert written.experiments.isEmpty()


def test_report_is_written_to_report_dir(spark, source, target, tmp_path):
    report = migrate_store(
        source,
        target,
        all_experiments=True,
        policy=STRICT,
        report_dir=str(tmp_path / "reports"),
    )
    assert report.folder.startswith(f"file:{tmp_path}/reports/")
    for name in ("experiment_map", "outcomes", "results", "failed_runs"):
        assert_rows_equal(
            spark.read.parquet(f"{report.folder}/{name}"), getattr(report, name)
        )


def test_migration_leaves_no_temporary_files(spark, source, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    target = FolderStore(
        spark, f"{tmp_path}/target", create=True, artifact_root=f"{tmp_path}/files"
    )
    report = migrate_store(source, target, all_experiments=True, batch=BATCH)

    assert [f"file:{child}" for child in set(checkpoint_dir.iterdir()) - before] == [
        report.folder
    ]
    [path] = read_file_tree(tmp_path / "files")
    assert path.endswith(f"/{get_target_run_id('parent')}/artifacts/m/.env")


def test_copy_new_runs_is_idempotent(spark, source, target, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    first = copy_new_runs(Migration(source, target, batch=BATCH), ledger)
    assert_rows_equal(
        first,
        [
            (run_id, "copied", None, get_target_run_id(run_id))
            for run_id in ("parent", "child", "torn")
        ],
    )
    before = contents(target)

    second = copy_new_runs(Migration(source, target), ledger)
    assert_rows_equal(
        second,
        [
            (run_id, "skipped", get_target_run_id(run_id), None)
            for run_id in ("parent", "child", "torn")
        ],
    )
    assert contents(target) == before
    assert ledger.read().count() == 3


def test_retry_copies_only_failed_runs(spark, source, target):
    faults = make_df(
        spark, RUN_FAULTS_SCHEMA, [("child", "params", "timeout", timestamp_at())]
    )
    initial_report = migrate_store(
        source, target, all_experiments=True, run_faults=faults
    )
    retry_report = retry_runs(Migration(source, target), initial_report.failed_runs)
    assert_rows_equal(
        retry_report.outcomes.select("run_id", "first_stage", "ok"),
        [("child", "params", True)],
    )
    assert target.read_appended().runs.count() == 3


def test_edge_case_rows_reconcile_regardless_of_partitioning(spark, odd_dump, tmp_path):
    dump = Dump(spark, odd_dump)
    repartitioned_source = ReadOnlyStore(
        spark, Tables(lambda name: dump.source[name].repartition(5))
    )
    settings = {"all_experiments": True, "batch": BATCH, "run_faults": dump.run_faults}
    first_target, second_target = [
        dump.target_store(f"{tmp_path}/{name}") for name in ("first", "second")
    ]
    report = migrate_store(dump.source_store(), first_target, **settings)
    migrate_store(repartitioned_source, second_target, **settings)
    assert contents(first_target) == contents(second_target)

    written = first_target.read_appended()
    copied = report.outcomes.where("ok")
    assert report.results.where("total_runs != successful_runs + failed_runs").isEmpty()
    assert_rows_equal(
        written.runs.select("run_id"), copied.select("target_run_id").distinct()
    )
    assert written.runs.join(
        first_target.read().experiments, "experiment_id", "left_anti"
    ).isEmpty()
    for name in ("tags", "params", "metrics", "artifacts"):
        assert written[name].join(written.runs, "run_id", "left_anti").isEmpty()
    tags = dump.source.tags.join(copied, "run_id", "left_semi").distinct()
    assert (
        written.tags.count() + get_removed_tags(tags, TOLERANT.dropped_tags).count()
        == tags.count()
    )


@pytest.mark.parametrize("batch_id", ["", "a:b", "../up"])
def test_invalid_batch_id_raises(batch_id):
    with pytest.raises(ValueError):
        Batch(batch_id)
