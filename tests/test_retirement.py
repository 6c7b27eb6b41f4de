"""Tests for archiving source runs that were migrated successfully."""

import hashlib
import math

import pytest

from runshift import Dump
from runshift.jobs.repair import retire_source_runs
from runshift.model import SCHEMAS
from runshift.operators import run_filter
from runshift.plans.retirement import retire_runs, split_by_runs
from runshift.session import session_settings
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    to_multiset,
    get_sample_dump_path,
    write_dump,
)


def test_each_run_gets_first_matching_action(spark, tmp_path):
    def make_copy(
        run_id,
        status="FINISHED",
        stage="active",
        tags=None,
        params=None,
        metrics=None,
        files=None,
    ):
        return (
            run_id,
            "9",
            status,
            None,
            None,
            stage,
            None,
            tags,
            params,
            metrics,
            files,
        )

    checksum = hashlib.md5(b"1").hexdigest()
    matching_entries = {
        "tags": [("t", None)],
        "metrics": [("nan", math.nan), ("zero", -0.0)],
    }
    copies = [
        make_copy("exact 1", **matching_entries),
        make_copy(
            "exact 2",
            **matching_entries,
            params=[("extra", "x")],
            files=[("f", 1, checksum), ("extra", None, None)],
        ),
        make_copy("exact 3", **matching_entries, files=[("f", 1, checksum)]),
        make_copy("binned 1", stage="deleted"),
        make_copy("stale 1", status="RUNNING"),
        make_copy("unproven 1", files=[("f", 1, None)]),
        make_copy("unreadable 1", files=[("f", None, None)]),
        make_copy("untagged 1"),
        make_copy("parent 1", params=[("init", "runs:/model/weights")]),
        *[make_copy(f"{name} 1") for name in ("model", "hen", "egg", "child")],
    ]
    run_ids_by_action = {
        "unfinished": ["busy"],
        "uncopied": ["binned", "forgotten"],
        "differs": ["stale", "unproven", "unreadable", "untagged"],
        "needed": ["parent", "model"],
    }
    expected = [
        (run_id, action, None)
        for action, run_ids in run_ids_by_action.items()
        for run_id in run_ids
    ]
    expected += [
        (run_id.split()[0], "retired", run_id)
        for run_id in ("exact 2", "hen 1", "egg 1", "child 1")
    ]
    parents = {
        "busy": "parent",
        "model": "parent",
        "hen": "egg",
        "egg": "hen",
        "child": "busy",
        "unknown": "exact",
    }
    dump_path = write_dump(
        tmp_path,
        src_runs=[
            (run_id, "1", "SCHEDULED" if run_id == "busy" else "FINISHED")
            for run_id, *_ in expected
        ],
        src_tags=[
            (run_id, "sys.parentRunId", parent) for run_id, parent in parents.items()
        ]
        + [("exact", "t", None), ("untagged", "t", None)],
        src_params=[("parent", "init", "runs:/model/weights")],
        src_metrics=[
            ("exact", "nan", math.nan, 0, 0),
            ("exact", "zero", 5.0, 0, 0),
            ("exact", "zero", 0.0, 1, 0),
        ],
        src_artifacts=[
            ("exact", "f", b"1"),
            ("unproven", "f", b"1"),
            ("unreadable", "f", None),
        ],
        tgt_runs=copies,
        copy_ledger=[
            (run_id, run_id.split()[0], "b1", timestamp_at()) for run_id, *_ in copies
        ]
        * 2,
    )
    assert_rows_equal(retire_source_runs(spark, dump_path), expected)


def test_every_source_row_is_archived_or_retained(spark, tmp_path):
    dump = Dump(spark, get_sample_dump_path("sf0.001"))
    result = retire_runs(dump.source, dump.target_runs, dump.ledger, str(tmp_path))
    archive = result.archive.read()
    retained = result.source.read()
    retired_ids = result.actions.where("action = 'retired'").select("run_id")
    assert not retired_ids.isEmpty()
    for name in SCHEMAS.keys() - {"experiments"}:
        assert_rows_equal(
            archive[name], dump.source[name].join(retired_ids, "run_id", "left_semi")
        )
        assert to_multiset(archive[name]) + to_multiset(retained[name]) == to_multiset(
            dump.source[name]
        )
    assert_rows_equal(retained.experiments, dump.source.experiments)
    assert_rows_equal(
        archive.experiments,
        retained.experiments.join(archive.runs, "experiment_id", "left_semi"),
    )


@pytest.mark.parametrize(
    "words", [1, 10, 1_000], ids=["no filter", "crowded filter", "roomy filter"]
)
def test_split_by_runs_is_exact_despite_filter_false_positives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(run_filter, "MAX_WORDS", words)
    df = spark.range(1_800).selectExpr("string(id % 900) AS run_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched, unmatched = split_by_runs(
            df, spark.range(0, 900, 3).selectExpr("string(id) AS run_id")
        )
        assert_rows_equal(matched, df.where("int(run_id) % 3 = 0"))
        assert_rows_equal(unmatched, df.where("int(run_id) % 3 > 0"))
