"""Test migration between stores specified only by their URIs."""

import pytest

from runshift import StoreError, migrate_uris, open_store
from runshift.policy import STORE_TAGS, Policy, find_reserved_prefix
from runshift.sources.folder import FolderStore
from tests.support import assert_rows_equal, read_file_tree, make_tables


@pytest.mark.parametrize(
    ("tags", "prefix"),
    [
        ([], None),
        (
            [
                ("a", "runName"),
                ("a", "x.runName "),
                ("a", "x.RunName"),
                ("unknown", "x.runName"),
            ],
            None,
        ),
        (
            [("a", "sys.runName"), ("a", "sys.parentRunId")] * 3
            + [("b", "z.runName"), ("c", "z.parentRunId")],
            "z.",
        ),
        ([("a", "b.runName"), ("b", "B.runName")], "B."),
        ([("a", "my org.tool\n.runName")], "my org.tool\n."),
    ],
)
def test_finds_reserved_prefix_used_by_most_runs(spark, tags, prefix):
    assert (
        find_reserved_prefix(make_tables(spark, runs=zip("abc"), tags=tags)) == prefix
    )


@pytest.mark.parametrize("layouts", [("", "json:"), ("json:", "tree:"), ("tree:", "")])
def test_detects_layouts_and_reserved_prefix(spark, tmp_path, layouts):
    tags = [
        ("r", key, "x")
        for key in ("own.runName", "own.user", "own.parentRunId", "sys.user")
    ]
    tables = make_tables(
        spark,
        experiments=[("1", "name", None, "active")],
        runs=[("r", "1", "FINISHED")],
        tags=tags,
    )
    source_uri = (tmp_path / "old").as_uri()
    target_uri = (tmp_path / "new").as_uri()
    source, target = [
        open_store(spark, layout + uri, create=True)
        for layout, uri in zip(layouts, (source_uri, target_uri))
    ]
    source.append(**tables.records())
    target.append(experiments=tables.experiments)

    report = migrate_uris(
        spark, source_uri, target_uri, all_experiments=True, only_runs=True
    )
    assert report.policy.reserved_prefix == "own."
    assert_rows_equal(report.results.select("created", "successful_runs"), [(False, 1)])
    assert_rows_equal(
        target.read().tags.select("key"), [("own.runName",), ("sys.user",)]
    )


def test_single_experiment_migration_uses_store_wide_prefix(spark, tmp_path):
    tables = make_tables(
        spark,
        experiments=[("1", "named"), ("2", "unnamed")],
        runs=[("a", "1", "FINISHED"), ("b", "2", "FINISHED")],
        tags=[("a", "own.runName", "x"), ("b", "own.user", "x"), ("b", "note", "x")],
    )
    open_store(spark, f"{tmp_path}/old", create=True).append(**tables.records())
    (tmp_path / "new").mkdir()
    migrate_uris(
        spark, f"{tmp_path}/old", f"{tmp_path}/new", experiment_id="2", only_runs=True
    )
    assert_rows_equal(
        open_store(spark, f"{tmp_path}/new").read().tags.select("key"), [("note",)]
    )


def test_drops_only_caller_specified_tags_when_no_prefix_is_detected(spark, tmp_path):
    tags = [("r", key, "x") for key in ("sys.user", "note", "draft")]
    tables = make_tables(
        spark, experiments=[("1", "name")], runs=[("r", "1", "FINISHED")], tags=tags
    )
    open_store(spark, f"{tmp_path}/old", create=True).append(**tables.records())
    (tmp_path / "new").mkdir()
    policy = Policy(dropped_tags=(*STORE_TAGS, "draft"))
    migrate_uris(
        spark,
        f"{tmp_path}/old",
        f"{tmp_path}/new",
        all_experiments=True,
        only_runs=True,
        policy=policy,
    )
    assert_rows_equal(
        open_store(spark, f"{tmp_path}/new").read().tags.select("key"),
        [("sys.user",), ("note",)],
    )


def test_experiment_partition_directory_is_not_detected_as_document(spark, tmp_path):
    FolderStore(spark, str(tmp_path), file_by_experiment=True).append(
        runs=make_tables(spark, runs=[("r", "a.txt")]).runs
    )
    assert isinstance(open_store(spark, str(tmp_path)), FolderStore)


@pytest.mark.parametrize("unusable", ["", "ftp://host/store", "file://{}/missing"])
def test_invalid_uri_raises_before_any_write(spark, tmp_path, unusable):
    uris = [str(tmp_path), unusable.format(tmp_path)]
    for source_uri, target_uri in (uris, reversed(uris)):
        with pytest.raises(StoreError):
            migrate_uris(
                spark,
                source_uri,
                target_uri,
                all_experiments=True,
                report_dir=str(tmp_path),
            )
    assert not read_file_tree(tmp_path)
