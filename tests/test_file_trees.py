"""Tests that file copies are byte-identical, all-or-nothing per run, and confined to the run's directory."""

import hashlib

import pytest
from pyspark import TaskContext

from runshift import STRICT, TOLERANT, Batch, migrate_store
from runshift.model import RUN_FAULTS_SCHEMA
from runshift.sources import file_trees, filesystem, tree_copy
from runshift.sources.file_trees import list_trees
from runshift.sources.filesystem import FileClient
from runshift.sources.folder import FolderStore
from runshift.sources.tree_copy import copy_trees
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    read_file_tree,
    make_df,
    new_run_id,
    make_tables,
    write_file_tree,
)

# Spark's built-in file sources would skip or misread most of these.
EDGE_CASE_FILES = {
    "a.txt": b"plain",
    "m/d/part 1.txt": b"deep",
    "k=v/[1]{a,b}%20*:": b"signs",
    "empty": b"",
    "_SUCCESS": b"marker",
    ".env": b"hidden",
    "code/__init__.py": b"",
    "図/out.tar.gz": bytes(range(256)),
}


def make_run_paths_df(spark, base_dir, *run_ids, column="artifact_uri"):
    return make_df(
        spark,
        f"run_id string, {column} string",
        [(run_id, f"{base_dir}/{run_id}/") for run_id in run_ids],
    )


def test_copies_edge_case_files_in_chunks_and_cleans_up_staging(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "CHUNK_BYTES", 7)
    write_file_tree(tmp_path / "old" / "r", EDGE_CASE_FILES)
    listing = list_trees(
        make_run_paths_df(spark, f"file://{tmp_path}/old", "r", "without files")
    )
    copy_trees(
        listing,
        make_run_paths_df(spark, tmp_path / "new", "r", column="root"),
        str(tmp_path / "new"),
    )
    assert (
        read_file_tree(tmp_path / "new" / "r")
        == read_file_tree(tmp_path / "old" / "r")
        == EDGE_CASE_FILES
    )
    assert [child.name for child in (tmp_path / "new").iterdir()] == ["r"]


def test_lists_large_tree_in_multiple_passes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_trees, "ENTRIES_PER_WALK", 2)
    files = {
        f"{a}/{b}/{c}": b"x" * c for a in range(3) for b in range(3) for c in range(3)
    }
    write_file_tree(tmp_path / "r", files)
    listing = list_trees(make_run_paths_df(spark, tmp_path, "r"))
    assert_rows_equal(
        listing.select("path", "size"),
        [(path, len(content)) for path, content in files.items()],
    )


def test_unreadable_file_blocks_all_files_in_run(spark, tmp_path):
    write_file_tree(tmp_path / "old", {"torn/a": b"1", "whole/a": b"2"})
    listing = list_trees(make_run_paths_df(spark, tmp_path / "old", "torn", "whole"))
    missing_file = make_df(
        spark,
        listing.schema.simpleString(),
        [("torn", "b", f"{tmp_path}/old/torn/b", 1)],
    )
    result = copy_trees(
        listing.union(missing_file),
        make_run_paths_df(spark, tmp_path / "new", "torn", "whole", column="root"),
    )
    assert_rows_equal(
        result.select("run_id", "path", "copied"),
        [("torn", "a", False), ("torn", "b", False), ("whole", "a", True)],
    )
    assert read_file_tree(tmp_path / "new") == {"whole/a": b"2"}


def test_unsafe_path_writes_nothing(spark, tmp_path):
    files = make_tables(
        spark, artifacts=[("r", "../../escape", b"x"), ("r", "fine", b"y")]
    ).artifacts
    assert (
        copy_trees(
            files, make_run_paths_df(spark, tmp_path / "new", "r", column="root")
        )
        .where("copied")
        .isEmpty()
    )
    assert not read_file_tree(tmp_path)


def test_unwritable_destination_fails_only_affected_run(spark, tmp_path):
    write_file_tree(tmp_path, {"blocked": b"a file where the folder should be"})
    files = make_tables(
        spark, artifacts=[("blocked", "a", b"1"), ("free", "a", b"2")]
    ).artifacts
    result = copy_trees(
        files, make_run_paths_df(spark, tmp_path, "blocked", "free", column="root")
    )
    assert_rows_equal(
        result.select("run_id", "copied"), [("blocked", False), ("free", True)]
    )


def test_restart_skips_complete_files_and_recopies_truncated_files(spark, tmp_path):
    write_file_tree(
        tmp_path,
        {
            "old/r/whole": b"1234",
            "old/r/short": b"1234",
            "new/r/whole": b"1234",
            "new/r/short": b"12",
        },
    )
    before = (tmp_path / "new/r/whole").stat()
    copy_trees(
        list_trees(make_run_paths_df(spark, tmp_path / "old", "r")),
        make_run_paths_df(spark, tmp_path / "new", "r", column="root"),
    )
    after = (tmp_path / "new/r/whole").stat()
    assert all(
        getattr(after, name) == getattr(before, name)
        for name in ("st_ino", "st_mtime_ns", "st_ctime_ns")
    )
    assert read_file_tree(tmp_path / "new") == read_file_tree(tmp_path / "old")


@pytest.fixture(params=["real files", "table"])
def given(request, spark, tmp_path):
    """Return a factory that builds a file listing or an artifacts table from a mapping of `RUN/PATH` to bytes."""

    def make_input_df(files):
        if request.param == "table":
            rows = [
                (*location.split("/", 1), content)
                for location, content in files.items()
            ]
            return make_tables(spark, artifacts=rows * 2).artifacts
        write_file_tree(tmp_path / "old", files)
        return list_trees(
            make_run_paths_df(
                spark, tmp_path / "old", *{location.split("/")[0] for location in files}
            )
        )

    return make_input_df


def test_overwrites_file_with_same_size_but_different_content(spark, tmp_path, given):
    write_file_tree(tmp_path / "new", {"r/wrong": b"4321", "r/right": b"1234"})
    files = {"r/wrong": b"1234", "r/right": b"1234"}
    result = copy_trees(
        given(files), make_run_paths_df(spark, tmp_path / "new", "r", column="root")
    )
    assert_rows_equal(
        result.select("path", "published", "copied"),
        [("wrong", True, True), ("right", False, True)],
    )
    assert read_file_tree(tmp_path / "new") == files


@pytest.mark.parametrize("obstacle", ["r/d", "r/d/x/inner"])
def test_path_conflict_blocks_all_files_in_run(spark, tmp_path, given, obstacle):
    write_file_tree(tmp_path / "new", {obstacle: b"in the way"})
    result = copy_trees(
        given({"r/a": b"1", "r/d/x": b"2"}),
        make_run_paths_df(spark, tmp_path / "new", "r", column="root"),
    )
    expected = [("a", None, False), ("d/x", "unwritable", False)]
    assert_rows_equal(result.selectExpr("path", "left(error, 10)", "copied"), expected)
    assert read_file_tree(tmp_path / "new") == {obstacle: b"in the way"}


def test_filename_over_length_limit_blocks_all_files_in_run(spark, tmp_path):
    files = make_tables(
        spark, artifacts=[("r", "a", b"1"), ("r", "é" * 128, b"2")]
    ).artifacts
    assert (
        copy_trees(files, make_run_paths_df(spark, tmp_path, "r", column="root"))
        .where("copied")
        .isEmpty()
    )
    assert not read_file_tree(tmp_path)


def test_reports_files_published_before_storage_failure(spark, tmp_path, given):
    class FailingPublishClient(FileClient):
        def publish(self, staged, location):
            if location.endswith("/z"):
                raise OSError("gone")
            super().publish(staged, location)

    destinations = make_run_paths_df(spark, tmp_path / "new", "r", column="root")
    result = copy_trees(
        given({"r/a": b"1", "r/z": b"2"}),
        destinations,
        connect_target=FailingPublishClient,
    )
    expected = [("a", True, None, False), ("z", False, "unwritable: gone", False)]
    assert_rows_equal(result.select("path", "published", "error", "copied"), expected)


def test_stages_one_bundle_at_a_time_and_resumes_after_interruption(
    spark, tmp_path, given, monkeypatch
):
    monkeypatch.setattr(tree_copy, "BUNDLE_BYTES", 450)
    files = {f"r{index}/f": bytes(100) for index in range(12)}
    staged_counts = []
    publish = tree_copy._publish

    def interrupt_second_publish(*args):
        staged_counts.append(len(list((tmp_path / "staging").iterdir())))
        if len(staged_counts) == 2:
            raise InterruptedError
        return publish(*args)

    monkeypatch.setattr(tree_copy, "_publish", interrupt_second_publish)
    destinations = make_run_paths_df(
        spark, tmp_path / "new", *[f"r{index}" for index in range(12)], column="root"
    )
    with pytest.raises(InterruptedError):
        copy_trees(given(files), destinations, str(tmp_path / "staging"))
    published_count = len(read_file_tree(tmp_path / "new"))
    assert 0 < published_count <= 7
    result = copy_trees(given(files), destinations, str(tmp_path / "staging"))
    assert (
        result.where("copied").count() == 12
        and result.where("published").count() == 12 - published_count
    )
    assert (
        read_file_tree(tmp_path / "new") == files
        and set(staged_counts) == {1}
        and not read_file_tree(tmp_path / "staging")
    )


def test_retried_tasks_leave_no_partial_files(spark, tmp_path):
    class FailFirstAttemptClient(FileClient):
        def write(self, location, chunks):
            is_first_attempt = TaskContext.get().attemptNumber() == 0
            super().write(location, [b"half"] if is_first_attempt else chunks)
            assert not is_first_attempt

        def publish(self, staged, location):
            super().publish(staged, location)
            assert TaskContext.get().attemptNumber() > 0

    write_file_tree(tmp_path / "old" / "r", EDGE_CASE_FILES)
    listing = list_trees(make_run_paths_df(spark, tmp_path / "old", "r"))
    destinations = make_run_paths_df(spark, tmp_path / "new", "r", column="root")
    result = copy_trees(
        listing,
        destinations,
        str(tmp_path / "new"),
        connect_target=FailFirstAttemptClient,
    )
    assert_rows_equal(
        result.select("path", "copied"), [(path, True) for path in EDGE_CASE_FILES]
    )
    assert read_file_tree(tmp_path / "new") == read_file_tree(tmp_path / "old")


def test_publish_is_idempotent(tmp_path):
    write_file_tree(tmp_path, {"staged": b"x"})
    for _ in range(2):
        FileClient().publish(f"{tmp_path}/staged", f"{tmp_path}/a/b")
    assert read_file_tree(tmp_path) == {"a/b": b"x"}


@pytest.mark.parametrize(("policy", "arrives"), [(STRICT, False), (TOLERANT, True)])
def test_unreachable_storage_is_treated_as_file_fault(spark, tmp_path, policy, arrives):
    write_file_tree(tmp_path / "old", {"a": b"1"})
    roots = {"near": f"{tmp_path}/old", "far": "nowhere://x", "relative": "old"}
    runs = [
        (run_id, "1", "FINISHED", 1, 2, "active", root)
        for run_id, root in roots.items()
    ]
    source, target = [
        FolderStore(
            spark, f"{tmp_path}/{side}", create=True, artifact_root=f"{tmp_path}/files"
        )
        for side in ("s", "t")
    ]
    source.append(
        **make_tables(
            spark, experiments=[("1", "e", None, "active")], runs=runs
        ).records()
    )
    report = migrate_store(
        source, target, all_experiments=True, policy=policy, batch=Batch("b")
    )

    assert_rows_equal(
        report.outcomes.select("run_id", "ok", "files_lost"),
        [
            ("near", True, False),
            ("far", arrives, arrives),
            ("relative", arrives, arrives),
        ],
    )
    experiment_id = report.results.first().target_experiment_id
    assert read_file_tree(tmp_path / "files") == {
        f"{experiment_id}/{new_run_id(report.batch, 'near')}/artifacts/a": b"1"
    }
