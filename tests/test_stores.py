"""Tests that every store type round-trips its data and works as a migration source or target."""

import math
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from runshift import Batch, StoreError, migrate_store, open_store
from runshift.model import SCHEMAS
from runshift.operators.entries import to_long_entries
from runshift.sources.base import ReadOnlyStore
from runshift.sources.documents import DocumentStore
from runshift.sources.dump import Dump
from runshift.sources.folder import FolderStore
from tests.support import assert_rows_equal, make_tables, write_file_tree

STORE_TYPES = [
    "folder",
    "filed folder",
    "folder with real files",
    "tree",
    "documents",
    "database",
]


def make_in_memory_jdbc_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def create_store(spark, kind, folder):
    uri, options = {
        "folder": (folder, {}),
        "filed folder": (folder, {"file_by_experiment": True}),
        "folder with real files": (folder, {"artifact_root": f"{folder}/files"}),
        "tree": (f"tree:{folder}", {}),
        "documents": (f"json:file://{folder}", {}),
        "database": (
            make_in_memory_jdbc_url(),
            {"artifact_root": f"{folder}/files", "connections": 3},
        ),
    }[kind]
    return open_store(spark, str(uri), create=True, **options)


@pytest.mark.parametrize("kind", STORE_TYPES)
def test_edge_case_records_round_trip(spark, odd_dump, tmp_path, kind):
    source_tables = Dump(spark, odd_dump).source
    store = create_store(spark, kind, tmp_path)
    store.append(**source_tables.records())
    stored_tables = store.read()

    def filter_to_known_runs(df):
        return df.join(source_tables.runs, "run_id", "left_semi")

    if kind == "tree":
        source_tables = source_tables.replace(tags=source_tables.tags.fillna(""))
    assert_rows_equal(stored_tables.experiments, source_tables.experiments)
    assert_rows_equal(stored_tables.runs, source_tables.runs)
    assert_rows_equal(
        filter_to_known_runs(to_long_entries(stored_tables)),
        filter_to_known_runs(to_long_entries(source_tables)),
    )
    if store.keeps_history:
        value_as_string = {"value": F.col("value").cast("string")}
        actual_df, expected_df = [
            filter_to_known_runs(tables.metrics.withColumns(value_as_string))
            for tables in (stored_tables, source_tables)
        ]
        assert_rows_equal(actual_df, expected_df)


@pytest.mark.parametrize("kind", STORE_TYPES)
def test_run_with_artifacts_migrates_through_store_idempotently(spark, tmp_path, kind):
    source_tables = make_tables(
        spark,
        experiments=[("1", "name", None, "active")],
        runs=[("r", "1", "FAILED", 5, 6, "active")],
        tags=[("r", "a/b", "x")],
        params=[("r", "seed", "007")],
        metrics=[("r", "loss", -math.inf, 3, 4)],
        artifacts=[("r", "_m/.w.gz", b"\x00\xff"), ("r", "empty", b"")],
    )
    intermediate_store = create_store(spark, kind, tmp_path / "middle")
    final_store = create_store(spark, "folder", tmp_path / "end")
    for _ in range(2):
        migrate_store(
            ReadOnlyStore(spark, source_tables),
            intermediate_store,
            all_experiments=True,
            batch=Batch("once"),
        )
    migrate_store(intermediate_store, final_store, experiment_name="name")

    migrated_tables = final_store.read()
    assert_rows_equal(
        migrated_tables.runs.select("status", "start_time"), [("FAILED", 5)]
    )
    assert_rows_equal(
        to_long_entries(migrated_tables).drop("run_id"),
        to_long_entries(source_tables).drop("run_id"),
    )
    assert_rows_equal(
        migrated_tables.artifacts.drop("run_id"), source_tables.artifacts.drop("run_id")
    )


@pytest.mark.parametrize("kind", STORE_TYPES)
def test_new_store_has_empty_tables_with_declared_schemas(spark, tmp_path, kind):
    tables = create_store(spark, kind, tmp_path / "new").read_checked()
    for name, schema in SCHEMAS.items():
        assert tables[name].schema.simpleString() == schema.simpleString()
        assert tables[name].isEmpty()


@pytest.mark.parametrize("kind", ["filed folder", "tree", "database"])
def test_experiment_filter_is_pushed_down_to_store(spark, tmp_path, kind):
    source_tables = make_tables(
        spark,
        experiments=[("5", "wanted", None, "active"), ("05", "other", None, "active")],
        runs=[("a", "5", "FAILED"), ("b", "05", "FAILED")],
        params=[("a", "seed", "1"), ("b", "seed", "2")],
    )
    store = create_store(spark, kind, tmp_path)
    store.append(**source_tables.records())
    filtered_tables = store.narrow(
        store.read(), source_tables.experiments.where("name = 'wanted'")
    )
    assert_rows_equal(filtered_tables.experiments, source_tables.experiments)
    assert_rows_equal(filtered_tables.runs.select("run_id"), [("a",)])
    assert_rows_equal(
        filtered_tables.params,
        source_tables.params if kind == "filed folder" else [("a", "seed", "1")],
    )


def test_append_does_not_commit_temporary_files_from_killed_job(spark, tmp_path):
    params_df = make_tables(spark, params=[("r", "seed", "1")]).params
    params_df.write.parquet(
        f"{tmp_path}/params/_temporary/0/task_202501010000_0001_m_000000"
    )
    store = FolderStore(spark, str(tmp_path))
    assert store.already_written("params").isEmpty()
    store.append(params=params_df)
    assert_rows_equal(store.read().params, params_df)


def test_folder_store_rejects_unrecognized_contents(spark, tmp_path):
    write_file_tree(tmp_path, {"1/meta.yaml": b"{}"})
    with pytest.raises(StoreError, match="something else"):
        FolderStore(spark, str(tmp_path))


def test_open_store_rejects_format_mismatch_and_unrelated_files(spark, tmp_path):
    write_file_tree(tmp_path, {"tree/1/meta.yaml": b"{}", "unrelated/notes.txt": b""})
    with pytest.raises(StoreError, match="opens as tree:"):
        open_store(spark, f"json:{tmp_path}/tree", create=True)
    with pytest.raises(StoreError, match="something else"):
        open_store(spark, f"{tmp_path}/unrelated")


def test_partitioned_folder_store_preserves_layout_and_prunes_partitions(
    spark, tmp_path
):
    runs_df = make_tables(spark, runs=[("a", "05"), ("b", "5")]).runs
    FolderStore(spark, str(tmp_path), file_by_experiment=True).append(runs=runs_df)
    reopened_store = FolderStore(spark, str(tmp_path))
    reopened_store.append(runs=make_tables(spark, runs=[("c", "05")]).runs)

    for file in (tmp_path / "runs" / "experiment_id=5").glob("*.parquet"):
        # Corrupt the file so the read fails unless this partition is pruned.
        file.write_bytes(b"not parquet")
    assert_rows_equal(
        reopened_store.read().runs.where("experiment_id = '05'").select("run_id"),
        [("a",), ("c",)],
    )


def test_malformed_document_raises_instead_of_dropping_run(spark, tmp_path):
    # The second JSON document is intentionally truncated.
    write_file_tree(
        tmp_path,
        {"runs/part.txt": b'{"info": {"run_id": "a"}}\n\n{"info": {"run_id": "b"\n'},
    )
    with pytest.raises(PySparkException, match="Damaged document"):
        DocumentStore(spark, str(tmp_path)).read().runs.collect()


@pytest.mark.parametrize(
    "uri",
    [
        "",
        "tree:",
        "ftp://host/store",
        "json:gopher://host",
        "/not/here",
        "tree:/nor/here",
    ],
)
def test_open_store_rejects_unsupported_and_missing_stores(spark, uri):
    with pytest.raises(StoreError):
        open_store(spark, uri)
