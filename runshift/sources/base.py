"""Backend-independent store interfaces used by migrations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.model import RECORD_TABLES, SCHEMAS, Tables, create_empty_df
from runshift.operators.artifacts import get_file_checksums
from runshift.policy import Batch
from runshift.sources.file_trees import checksum_files, list_trees
from runshift.sources.filesystem import FileClient
from runshift.workspace import run_concurrently

MAX_PUSHDOWN_IDS = 100


def collect_pushdown_ids(experiments: DataFrame) -> list[str] | None:
    """Collect experiment IDs for predicate pushdown, or return None if there are more than `MAX_PUSHDOWN_IDS`."""
    rows = experiments.select("experiment_id").take(MAX_PUSHDOWN_IDS + 1)
    return (
        [row.experiment_id for row in rows] if len(rows) <= MAX_PUSHDOWN_IDS else None
    )


class StoreError(Exception):
    """Raised when an entire store is unusable, as opposed to a fault in a single run."""


class Store(ABC):
    """A tracking store that supports full reads and appends. Assumes a single writer at a time.

    Attributes:
        path: The store's root directory, if it has one.
        artifact_root: The root location for the artifacts of new experiments. Only required for a target.
        keeps_file_trees: Whether a run's artifacts are stored as files under its `artifact_uri` instead of as table
            rows. The migration copies such files itself and passes only records to `append`.
        keeps_history: Whether the store supports more than one point per metric.
        keeps_null_tags: Whether the store distinguishes null tag values from empty strings.
        vets_experiments: Whether new experiments are created with `create_experiments` instead of `append`.
        connect_files: Factory for the client that a task uses to access the store's files.
    """

    path: str | None = None
    keeps_file_trees = False
    keeps_history = True
    keeps_null_tags = True
    vets_experiments = False
    connect_files: Callable[[], FileClient] = FileClient
    # Tables that can be opened without reading data. Excludes any that the store must first list, parse or fetch.
    _checked_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, artifact_root: str | None):
        self.spark = spark
        self.artifact_root = artifact_root

    @abstractmethod
    def read(self) -> Tables:
        """Return a fresh view of the store's tables."""

    @abstractmethod
    def append(self, **tables: DataFrame) -> None:
        """Append rows to the named tables. A run must become visible only after all of its data is written."""

    def create_experiments(self, experiments: DataFrame) -> DataFrame:
        """Create the given experiments and return each name with its assigned experiment_id or an error."""
        raise NotImplementedError

    def refusals(self, tables: Tables) -> list[DataFrame]:
        """Return fault tables for the runs in `tables` that the store would reject. One such row would fail a write."""
        return []

    def altered_points(self, metrics: DataFrame) -> DataFrame | None:
        """Return the points that the store coerces to a different `stored_value`, or None if it supports all values."""
        return None

    def list_files(self, tables: Tables) -> DataFrame:
        """Return each file's run_id, path, size and MD5 checksum. Size and checksum are null for unreadable files."""
        if self.keeps_file_trees:
            return checksum_files(
                list_trees(tables.runs, self.connect_files), self.connect_files
            )
        return get_file_checksums(tables.artifacts)

    def narrow(self, tables: Tables, experiments: DataFrame) -> Tables:
        """Push down a filter for the runs of `experiments` where possible, so the store can read less data."""
        ids = collect_pushdown_ids(experiments)
        return (
            tables
            if ids is None
            else tables.replace(
                runs=tables.runs.where(F.col("experiment_id").isin(ids))
            )
        )

    def with_history(self, tables: Tables) -> Tables:
        """Return `tables` with full metric history, for stores that read only the latest points by default."""
        return tables

    def usable_batch(self, batch: Batch, source: Tables) -> Batch:
        """Return the batch to use for copying `source`. Any batch works unless the store has rows it cannot resume."""
        return batch

    def already_written(self, name: str) -> DataFrame:
        """Return the rows of a table that a restarted batch must not write again.

        By default a store writes each run atomically, so only fully written runs need to be checked.
        """
        return (
            self.read().runs
            if name == "runs"
            else create_empty_df(self.spark, SCHEMAS[name])
        )

    def read_checked(self) -> Tables:
        """Read the store, verifying that the experiments are readable and the `_checked_tables` can be opened.

        Raises:
            StoreError: If either check fails.
        """
        try:
            tables = self.read()
            tables.experiments.isEmpty()
            tables.open(*self._checked_tables)
        except (PySparkException, Py4JJavaError, OSError) as error:
            raise StoreError(f"Cannot read {self}") from error
        return tables


class TableStore(Store):
    """A store backed by separate tables, without cross-table transactions."""

    _checked_tables = RECORD_TABLES

    @abstractmethod
    def read_table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""

    @abstractmethod
    def append_table(self, name: str, df: DataFrame) -> None:
        """Append `df`, whose columns must exactly match the table's."""

    def read(self) -> Tables:
        return Tables(self.read_table)

    def append(self, **tables: DataFrame) -> None:
        """Write all other tables concurrently, then `runs`. A run becomes visible only once its row is written."""
        writes = {
            name: partial(self.append_table, name, df.to(SCHEMAS[name]))
            for name, df in tables.items()
        }
        write_runs = writes.pop("runs", None)
        run_concurrently(self.spark, *writes.values())
        if write_runs:
            write_runs()

    def already_written(self, name: str) -> DataFrame:
        return self.read_table(name)


class ReadOnlyStore(Store):
    """A read-only store that wraps arbitrary DataFrames as a migration source."""

    _checked_tables = RECORD_TABLES

    def __init__(self, spark: SparkSession, tables: Tables):
        super().__init__(spark, artifact_root=None)
        self._tables = tables

    def read(self) -> Tables:
        return self._tables

    def append(self, **tables: DataFrame) -> None:
        raise StoreError(f"Cannot write to {self}")

    def __str__(self) -> str:
        return "a read-only store"
