"""Tests that repairs and imports write only the intended changes and are idempotent."""

import hashlib
import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from runshift.jobs.common import get_fault_settings
from runshift.jobs.repair import adopt_unlogged_copies
from runshift.model import LEDGER_SCHEMA, NESTED_RUNS_SCHEMA
from runshift.operators import matching, validation, verification
from runshift.operators.entries import to_long_entries, unnest_entries
from runshift.operators.experiments import find_name_conflicts
from runshift.plans import follow_ups, intake, repairs
from runshift.sources.dump import Dump
from runshift.sources.folder import FolderStore
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    to_multiset,
    make_df,
    get_sample_dump_path,
    make_tables,
)


@pytest.fixture
def dump(spark, odd_dump):
    return Dump(spark, odd_dump)


def others(runs, changes):
    return runs.join(
        changes.select(F.col("target_run_id").alias("run_id")), "run_id", "left_anti"
    )


def test_sync_copies_leaves_only_extra_keys_and_is_idempotent(dump, tmp_path):
    first = repairs.sync_copies(
        dump.source, dump.target_runs, dump.ledger, f"{tmp_path}/1"
    )
    assert not first.changes.where("inserted > 0 AND updated > 0").isEmpty()
    differences = verification.value_differences(
        dump.source, unnest_entries(first.runs), first.changes
    )
    assert_rows_equal(differences.select("problem").distinct(), [("extra",)])
    assert_rows_equal(
        others(first.runs, first.changes), others(dump.target_runs, first.changes)
    )

    second = repairs.sync_copies(dump.source, first.runs, dump.ledger, f"{tmp_path}/2")
    assert second.changes.where("status_changed OR inserted + updated > 0").isEmpty()
    assert_rows_equal(second.runs, first.runs)


def test_backfill_writes_file_content_and_is_idempotent(spark, dump, tmp_path):
    def collect_file_metadata(runs):
        return {
            row[:2]: row[2:]
            for row in runs.select("run_id", F.inline("files")).collect()
        }

    first = repairs.backfill_files(
        dump.source, dump.target_runs, dump.ledger, f"{tmp_path}/1"
    )
    rows = spark.read.parquet(f"{tmp_path}/1/artifacts").collect()
    written = {
        (run_id, path): (len(content), hashlib.md5(content).hexdigest())
        for run_id, path, content in rows
    }
    assert len(rows) == first.changes.count() > 0
    assert (
        collect_file_metadata(first.runs)
        == collect_file_metadata(dump.target_runs) | written
    )
    assert_rows_equal(first.runs.drop("files"), dump.target_runs.drop("files"))
    assert repairs.backfill_files(
        dump.source, first.runs, dump.ledger, f"{tmp_path}/2"
    ).changes.isEmpty()


def test_only_resolved_references_are_rewritten(dump, tmp_path):
    def collect_params(runs):
        return {
            row[:2]: row.value
            for row in runs.select("run_id", F.inline("params")).collect()
        }

    repair = repairs.rewrite_references(dump.target_runs, dump.ledger, str(tmp_path))
    rewritten = {
        row[:2]: row.new_value for row in repair.changes.where("resolved").collect()
    }
    assert rewritten
    assert collect_params(repair.runs) == collect_params(dump.target_runs) | rewritten
    assert_rows_equal(repair.runs.drop("params"), dump.target_runs.drop("params"))


def test_rollback_removes_one_batch_and_is_idempotent(dump, tmp_path):
    first = repairs.roll_back(dump.target_runs, dump.ledger, "b4", f"{tmp_path}/1")
    assert_rows_equal(
        first.runs, others(dump.target_runs, dump.ledger.where("batch_id = 'b4'"))
    )
    assert_rows_equal(first.ledger, dump.ledger.where("batch_id = 'b1'"))
    assert_rows_equal(
        repairs.roll_back(first.runs, first.ledger, "b4", f"{tmp_path}/2").runs,
        first.runs,
    )


def test_sync_statuses_updates_only_status_and_is_idempotent(dump, tmp_path):
    first = repairs.sync_statuses(
        dump.source.runs, dump.target_runs, dump.ledger, f"{tmp_path}/1"
    )
    before, after = [
        dict(runs.select("run_id", "status").collect())
        for runs in (dump.target_runs, first.runs)
    ]
    assert (
        before
        != after
        == before | dict(first.changes.select("target_run_id", "status").collect())
    )
    assert_rows_equal(first.runs.drop("status"), dump.target_runs.drop("status"))
    assert repairs.sync_statuses(
        dump.source.runs, first.runs, dump.ledger, f"{tmp_path}/2"
    ).changes.isEmpty()


def test_prune_removes_only_redundant_unreferenced_copies(spark, tmp_path):
    def make_run(
        run_id,
        status="FINISHED",
        start_time=None,
        tags=(),
        params=(("seed", "1"),),
        files=(("w", 1, "0a"),),
    ):
        return (
            run_id,
            "1",
            status,
            start_time,
            None,
            "active",
            None,
            tags,
            params,
            [("loss", math.nan)],
            files,
        )

    runs = [
        make_run("first", start_time=5),
        *map(make_run, ("again", "parent", "referred to", "twin", "unlogged")),
        make_run("other status", status="KILLED"),
        make_run("other file", files=[("w", 1, "0b")]),
        *[make_run(f"unverifiable {i}", files=[("w", 1, None)]) for i in range(2)],
        make_run(
            "child",
            tags=[("sys.parentRunId", "parent")],
            params=[("init_from", "runs:/referred to/w")],
        ),
    ]
    entries = [
        ("first", "a", "b1", timestamp_at(0)),
        ("twin", "b", "b2", timestamp_at(1)),
    ]
    entries += [
        (row[0], "a", "b2", timestamp_at(1))
        for row in runs
        if row[0] not in ("first", "twin", "unlogged")
    ] * 2
    first = repairs.prune_copies(
        make_df(spark, NESTED_RUNS_SCHEMA, runs),
        make_df(spark, LEDGER_SCHEMA, entries),
        f"{tmp_path}/1",
    )

    assert_rows_equal(first.changes, [("again", "a", "first")])
    assert_rows_equal(first.runs, [row for row in runs if row[0] != "again"])
    assert_rows_equal(
        first.ledger.drop("duration_ms"),
        [entry for entry in entries if entry[0] != "again"],
    )
    assert repairs.prune_copies(
        first.runs, first.ledger, f"{tmp_path}/2"
    ).changes.isEmpty()


def test_prune_keeps_copies_with_distinct_system_tag_or_end_time(spark):
    user_tag = ("sys.user", "someone")
    parent_tag = ("sys.parentRunId", "elsewhere")
    copies = {
        "first": (1, 7, [user_tag]),
        "bare": (2, None, []),
        "equal": (2, 7, [user_tag]),
        "nested": (2, 7, [user_tag, parent_tag]),
        "other user": (2, 7, [("sys.user", "another")]),
        "other end": (2, 8, []),
    }
    runs = [
        (name, "1", "FINISHED", start, end, "active", None, tags)
        for name, (start, end, tags) in copies.items()
    ]
    ledger = make_df(
        spark, LEDGER_SCHEMA, [(name, "a", "b1", timestamp_at(0)) for name in copies]
    )
    redundant = matching.find_redundant_copies(
        make_df(spark, NESTED_RUNS_SCHEMA, runs), ledger
    )
    assert_rows_equal(redundant, [("bare", "a", "first"), ("equal", "a", "first")])


def test_partial_copy_of_running_run_is_not_adopted(spark):
    name_tag = ("sys.runName", "trial")
    source = make_tables(
        spark,
        experiments=[("1", "e")],
        runs=[("a", "1", "RUNNING")],
        tags=[("a", *name_tag)],
        metrics=[("a", "loss", 1.0, 0, 0), ("a", "gain", 1.0, 0, 0)],
    )
    metrics = {
        "whole": [("loss", 1.0), ("gain", 1.0)],
        "half": [("loss", 1.0)],
        "begun": None,
    }
    runs = [
        (
            run_id,
            "1",
            "RUNNING",
            1,
            None,
            "active",
            None,
            [name_tag],
            None,
            metrics[run_id],
        )
        for run_id in metrics
    ]
    target_runs = make_df(spark, NESTED_RUNS_SCHEMA, runs)
    ledger = make_df(spark, LEDGER_SCHEMA, [])
    assert_rows_equal(
        matching.find_unlogged_copies(source, source.experiments, target_runs, ledger),
        [("whole", "a")],
    )


def test_adopted_copies_are_added_to_ledger_and_not_matched_again(spark, tmp_path):
    dump = Dump(spark, get_sample_dump_path("sf0.01"))
    adopted = adopt_unlogged_copies(spark, dump.folder, output_dir=str(tmp_path))
    ledger = spark.read.parquet(f"{tmp_path}/ledger")
    assert not adopted.isEmpty()
    assert_rows_equal(
        ledger.where("batch_id = 'adopted'").select(*adopted.columns), adopted
    )
    assert_rows_equal(ledger.where("batch_id != 'adopted'"), dump.ledger)
    assert matching.find_unlogged_copies(
        dump.source, dump.target.experiments, dump.target_runs, ledger
    ).isEmpty()


def test_repair_does_not_overwrite_existing_output(dump, tmp_path):
    first = repairs.roll_back(dump.target_runs, dump.ledger, "b4", str(tmp_path))
    before = to_multiset(first.runs)
    with pytest.raises(AnalysisException, match="already exists"):
        repairs.roll_back(dump.target_runs, dump.ledger, "b1", str(tmp_path))
    assert to_multiset(first.runs) == before


def test_replace_runs_leaves_no_orphaned_entries(spark, dump, tmp_path):
    target, _ = follow_ups.replace_runs(
        dump.source_store(),
        dump.target.experiments,
        dump.target_runs,
        str(tmp_path),
        **get_fault_settings(dump),
    )
    target_tables = target.read()
    assert (
        to_long_entries(target_tables)
        .join(target_tables.runs, "run_id", "left_anti")
        .isEmpty()
    )
    unchanged_runs = dump.target_runs.where("experiment_id IN ('7', '007', 'unknown')")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/kept/runs"), unchanged_runs)


def test_merge_documents_is_idempotent(dump, tmp_path):
    first, _ = intake.merge_documents(dump.source, dump.deliveries, f"{tmp_path}/1")
    second, changes = intake.merge_documents(first, dump.deliveries, f"{tmp_path}/2")
    for name in ("runs", "tags", "params"):
        assert_rows_equal(second[name], first[name])
    assert_rows_equal(second.metrics, dump.source.metrics)
    assert_rows_equal(changes.select("change").distinct(), [("replaced",)])


def test_import_creates_folder_store_and_quarantines_raw_rejected_documents(
    spark, dump, tmp_path
):
    tables, _ = intake.import_documents(
        dump.deliveries, dump.source.experiments, str(tmp_path)
    )
    assert_rows_equal(
        to_long_entries(FolderStore(spark, str(tmp_path)).read()),
        to_long_entries(tables),
    )
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    assert {row.reason for row in rejected.collect()} == {
        "empty",
        "malformed",
        "no_run_id",
        "unknown_experiment",
    }
    assert to_multiset(rejected.drop("reason")) <= to_multiset(
        dump.deliveries.select("delivery_id", "body")
    )


def test_quarantined_row_counts_match_findings(spark, dump, tmp_path):
    findings = intake.quarantine_records(dump.source, str(tmp_path))
    for name, item_col in validation.ITEM_COLUMNS.items():
        counts = (
            spark.read.parquet(f"{tmp_path}/quarantine/{name}")
            .groupBy("run_id", item_col, "problem")
            .count()
        )
        assert_rows_equal(
            counts, findings.where(F.col("table_name") == name).drop("table_name")
        )


def test_data_model_violations_are_reported_as_faults(spark):
    tables = make_tables(
        spark,
        experiments=[
            ("1", "fine"),
            ("2", "twice"),
            ("3", "twice"),
            ("4", ""),
            ("5", None),
        ],
        runs=[("a", "1", None), ("fine", "1", "FINISHED")],
        tags=[
            ("b", None, "x"),
            ("c", "k", "x"),
            ("c", "k", None),
            ("fine", "k", None),
            ("fine", "k", None),
        ],
        params=[("d", "k", None), ("e", "k", "1"), ("e", "k", "2")],
        metrics=[
            ("f", "k", None, 0, 0),
            ("fine", "k", 1.0, 0, 0),
            ("fine", "k", 2.0, 0, 0),
        ],
    )
    assert_rows_equal(
        validation.find_record_faults(tables).select("run_id", "stage"),
        [
            ("a", "create"),
            ("b", "create"),
            ("c", "create"),
            ("d", "params"),
            ("e", "params"),
            ("f", "metrics"),
        ],
    )
    assert_rows_equal(
        validation.find_naming_faults(tables.experiments).select("experiment_id"),
        zip("2345"),
    )


def test_exact_name_match_is_not_a_conflict_and_does_not_mask_conflicts(spark):
    source = make_tables(
        spark, experiments=[("1", "café"), ("2", "CAFÉ "), ("3", "cafe")]
    ).experiments
    target = make_tables(spark, experiments=[("1", "café")]).experiments
    assert_rows_equal(
        find_name_conflicts(source, target).drop("source_name", "other_name"),
        [("1", "source", "2"), ("2", "source", "1"), ("2", "target", "1")],
    )
