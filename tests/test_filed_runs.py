"""Tests for runs partitioned by experiment: file handling runs in tasks and the layout stays Spark-compatible."""

import pytest

from runshift import Batch, migrate_store
from runshift.model import SCHEMAS
from runshift.sources.folder import FolderStore
from tests.support import assert_rows_equal, make_df, make_tables

EDGE_CASE_IDS = [
    "05",
    "",
    "a/b",
    "..",
    "50%",
    "%2F",
    "k=v",
    " x ",
    "a\nb",
    "[1]{*}?^#:\\'\"",
    "図",
]
IDS = [*map(str, range(210)), *EDGE_CASE_IDS]


def make_runs_df(spark, experiment_ids, prefix="r"):
    rows = [
        (f"{prefix}{i}", exp_id, "FINISHED", i, None, "active")
        for i, exp_id in enumerate(experiment_ids)
    ]
    return make_tables(spark, runs=rows).runs


def test_many_partitions_are_read_once_and_match_native_spark_read(spark, tmp_path):
    existing_runs = make_runs_df(spark, EDGE_CASE_IDS, "old")
    new_runs = make_runs_df(spark, [*IDS, *["5"] * 500])
    existing_runs.write.partitionBy("experiment_id").parquet(f"{tmp_path}/runs")
    store = FolderStore(spark, str(tmp_path))
    store.append(runs=new_runs)

    stored_df = store.read().runs
    assert_rows_equal(stored_df, existing_runs.union(new_runs))
    assert len(stored_df.inputFiles()) < len(IDS)
    assert sum(child.is_dir() for child in (tmp_path / "runs").iterdir()) == len(IDS)
    native_df = (
        spark.read.schema(SCHEMAS["runs"])
        .parquet(f"{tmp_path}/runs")
        .select(*stored_df.columns)
    )
    assert_rows_equal(native_df.fillna("", ["experiment_id"]), stored_df)


def test_reading_one_experiment_prunes_other_partitions(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path), file_by_experiment=True)
    store.append(runs=make_runs_df(spark, IDS))
    for file in (tmp_path / "runs" / "experiment_id=5").glob("*.parquet"):
        # Deliberately corrupt the file so that reading it would fail.
        file.write_bytes(b"not parquet")
    filtered_tables = store.narrow(
        store.read_checked(), make_df(spark, "experiment_id string", [("05",)])
    )
    assert_rows_equal(
        filtered_tables.runs.select("run_id", "experiment_id"), [("r210", "05")]
    )


def test_batch_migration_between_partitioned_stores_is_idempotent(spark, tmp_path):
    source, target = [
        FolderStore(spark, f"{tmp_path}/{side}", create=True, file_by_experiment=True)
        for side in "st"
    ]
    experiments = make_tables(
        spark,
        experiments=[(exp_id, f"name {exp_id}", None, "active") for exp_id in IDS],
    ).experiments
    source.append(experiments=experiments, runs=make_runs_df(spark, IDS))
    for _ in range(2):
        migrate_store(
            source, target, all_experiments=True, only_runs=True, batch=Batch("once")
        )
    assert_rows_equal(target.read().runs.select("start_time"), zip(range(len(IDS))))
