"""Shared storage for intermediate tables written by jobs.

Data is stored under the cluster's `spark.checkpoint.dir`, so it survives executor loss.
"""

from __future__ import annotations

import secrets
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_ROOT_LOCK = threading.Lock()
_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)
_STAGED_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _ROOT_LOCK:
        if sc.getCheckpointDir() is None:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="runshift-"))
        return sc.getCheckpointDir()


def generate_unique_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under `parent`, which defaults to the checkpoint root."""
    return qualify_path(
        spark, f"{parent or get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, so it resolves to the same location on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`, on any filesystem that Spark can access."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def iter_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in `folder` in arbitrary order, skipping those that Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    children = fs.listStatusIterator(hadoop_path)
    while children.hasNext():
        name = children.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_or_store_number(
    spark: SparkSession, folder: str, name: str, default: int
) -> int:
    """Return the number stored in `folder` under `name`, or store and return `default` if there is none.

    `name` must be a plain file name without glob characters.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(f"_{name}+*")
    if markers := fs.exists(hadoop_path) and fs.listStatus(hadoop_path, glob_filter):
        return int(markers[0].getPath().getName().rpartition("+")[2])
    touch(spark, f"{folder}/_{name}+{default}")
    return default


class ManagedFolder:
    """A removable folder. Its path comes from `generate_unique_path`, so it contains only data from this run."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self._spark = spark
        self.path = generate_unique_path(spark, prefix, parent)
        self._filesystem, self._location = _get_fs_and_path(spark, self.path)

    def create(self) -> None:
        self._filesystem.mkdirs(self._location)

    def move_to(self, path: str) -> None:
        """Move the folder to its final path, after which `remove` no longer affects it."""
        if not self._filesystem.rename(
            self._location, _get_fs_and_path(self._spark, path)[1]
        ):
            raise OSError(f"Cannot move {self.path} to {path}")

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)

    def remove_on_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)


@contextmanager
def staging_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Create a temporary folder under `parent` (default: the checkpoint root) and remove it when the block exits."""
    folder = ManagedFolder(spark, "_staging", parent)
    folder.create()
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store all tables staged within the block in one temporary folder, which is removed when the block exits."""
    with staging_folder(spark) as folder:
        token = _SCRATCH_DIR.set(folder)
        try:
            yield
        finally:
            _SCRATCH_DIR.reset(token)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail rather than overwrite if `path` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_buckets(rows: DataFrame, path: str, column: str, count: int) -> DataFrame:
    """Write a table like `write_table`, in `count` buckets by `column`, so joins on that column avoid shuffling it."""
    spark = rows.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    # Spark keeps bucketing metadata only in the catalog. The table is external, so dropping it preserves the files.
    try:
        rows.write.bucketBy(count, column).saveAsTable(table_name, "parquet", path=path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables concurrently with `write_table`, each to a subfolder of `folder` named after its key."""
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_tables_on_success(
    spark: SparkSession,
    action: Callable[[], None],
    tables: Mapping[str, DataFrame],
    folder: str,
) -> dict[str, DataFrame]:
    """Write tables concurrently with `action`, then commit them to `folder` in order only if the action succeeds."""
    temp_dirs = {name: ManagedFolder(spark, f"_{name}", folder) for name in tables}
    try:
        run_concurrently(
            spark,
            action,
            *[
                partial(df.write.parquet, temp_dirs[name].path)
                for name, df in tables.items()
            ],
        )
        for name, temp_dir in temp_dirs.items():
            temp_dir.move_to(f"{folder}/{name}")
    finally:
        for temp_dir in temp_dirs.values():
            temp_dir.remove()
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that appends `rows` to a folder of files.

    A random attempt ID gives the writer its own attempt folder. With the default folder, Hadoop's committer would also
    commit the completed tasks of a previously killed job, duplicating the rows that are rewritten after a restart.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31 - 1) + 1
    )


def stage(
    rows: DataFrame, write: Callable[[DataFrame, str], DataFrame] = write_table
) -> DataFrame:
    """Materialize `rows` to storage and truncate the lineage.

    Unlike a cached table, a written table has a known size, so Spark broadcasts it exactly when it is small enough.
    The table is retained until it is released, the enclosing `scratch_space` exits or the application ends.
    """
    scratch_dir = _SCRATCH_DIR.get()
    folder = ManagedFolder(rows.sparkSession, "stage", scratch_dir)
    staged_df = write(rows, folder.path)
    if scratch_dir is None:
        folder.remove_on_exit()
    _STAGED_FOLDERS[staged_df] = folder
    return staged_df


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `stage`. The DataFrames must not be read afterwards."""
    for df in staged_dfs:
        _STAGED_FOLDERS.pop(df).remove()


def stage_and_count(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Stage `rows` and count the rows matching each condition in the same pass."""
    observation = Observation()
    count_exprs = [
        F.count_if(condition).alias(f"count_{index}")
        for index, condition in enumerate(conditions)
    ]
    staged_df = stage(rows.observe(observation, *count_exprs))
    return staged_df, list(observation.get.values())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all of them to finish before returning or raising."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that adaptive execution cannot size, such as opening files or stateful operations.

    This is the larger of the shuffle partition count and the core count. Spark's default partition count is intended
    for clusters, so local mode uses the setting only if it was configured explicitly.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return num_cores
    return max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
