"""A store backed by a directory of Parquet tables."""

from __future__ import annotations

from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession

from runshift.model import (
    ARTIFACTS_TABLE_ROOT,
    RECORD_TABLES,
    SCHEMAS,
    Tables,
    create_empty_df,
)
from runshift.operators.copies import unused_batch
from runshift.policy import Batch
from runshift.sources.base import StoreError, TableStore
from runshift.sources.file_trees import read_trees
from runshift.sources.filed_runs import (
    FOLDER_PREFIX,
    PARTITION_COLUMN,
    append_partitioned_runs,
    range_partition_by_experiment,
    read_partitioned_runs,
)
from runshift.workspace import (
    create_append_writer,
    iter_child_names,
    exists,
    qualify_path,
)

# With up to this many experiment partitions, the runs table is scanned in place on each use instead of being staged.
MAX_SCANNED_FOLDERS = 200


class FolderStore(TableStore):
    """A store with one subdirectory per table. A missing subdirectory is read as an empty table.

    Args:
        path: The store's root directory, on any filesystem that Spark supports.
        create: Whether the directory may be missing, e.g. for a new target.
        base: Additional tables to union with those in the directory. They are read in place and never copied.
        file_by_experiment: Whether to partition a new `runs` table by experiment. This enables partition pruning when
            migrating one experiment but costs a file per experiment and batch. An existing table keeps its layout.
        artifact_root: The root location for artifact files. If omitted, they are stored in the `artifacts` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        create: bool = False,
        base: Tables | None = None,
        file_by_experiment: bool = False,
        artifact_root: str | None = None,
    ):
        self.path = qualify_path(spark, path)
        if not create:
            self._require_store(spark)
        super().__init__(spark, artifact_root or ARTIFACTS_TABLE_ROOT)
        self.keeps_file_trees = artifact_root is not None
        self._base = base
        self._file_by_experiment = file_by_experiment

    def read(self) -> Tables:
        if self._base is None:
            return self.read_appended()
        return Tables(lambda name: self._base[name].unionByName(self.read_table(name)))

    def narrow(self, tables: Tables, experiments: DataFrame) -> Tables:
        if self._base is None and self._has_many_folders():
            return tables.replace(
                runs=read_partitioned_runs(self.spark, f"{self.path}/runs", experiments)
            )
        return super().narrow(tables, experiments)

    def usable_batch(self, batch: Batch, source: Tables) -> Batch:
        """Return `batch`, or a successor if its IDs would collide with copies in the base, which are immutable."""
        return batch if self._base is None else unused_batch(batch, source, self._base)

    def read_appended(self) -> Tables:
        """Read only the rows stored in the directory, excluding the base tables."""
        return Tables(self.read_table)

    def read_table(self, name: str) -> DataFrame:
        if name == "artifacts" and self.keeps_file_trees:
            return read_trees(self.read_table("runs"))
        table_path = f"{self.path}/{name}"
        schema = SCHEMAS[name]
        if not exists(self.spark, table_path):
            return create_empty_df(self.spark, schema)
        if name == "runs" and self._has_many_folders():
            return read_partitioned_runs(self.spark, table_path)
        # The explicit schema keeps partition values as strings. An empty partition value is still read as null.
        df = self.spark.read.schema(schema).parquet(table_path).select(*schema.names)
        return (
            df.fillna("", [PARTITION_COLUMN])
            if name == "runs" and self._is_filed_by_experiment()
            else df
        )

    def append_table(self, name: str, df: DataFrame) -> None:
        table_path = f"{self.path}/{name}"
        if name != "runs" or not self._is_filed_by_experiment():
            create_append_writer(df).parquet(table_path)
        elif self._is_mounted():
            append_partitioned_runs(df, table_path)
        else:
            create_append_writer(range_partition_by_experiment(df)).partitionBy(
                PARTITION_COLUMN
            ).parquet(table_path)

    @property
    def _checked_tables(self) -> tuple[str, ...]:
        return tuple(
            name
            for name in RECORD_TABLES
            if name != "runs" or not self._has_many_folders()
        )

    def _require_store(self, spark: SparkSession) -> None:
        if not exists(spark, self.path):
            raise StoreError(f"Cannot read {self}: the folder does not exist")
        if any(iter_child_names(spark, self.path)) and not any(
            exists(spark, f"{self.path}/{name}") for name in SCHEMAS
        ):
            raise StoreError(f"Cannot read {self}: the folder holds something else")

    def _is_filed_by_experiment(self) -> bool:
        first_child = next(iter_child_names(self.spark, f"{self.path}/runs"), None)
        return (
            self._file_by_experiment
            if first_child is None
            else first_child.startswith(FOLDER_PREFIX)
        )

    def _is_mounted(self) -> bool:
        """Return whether tasks can access the directory without Spark's connectors and credentials."""
        return self.path.startswith("file:")

    def _has_many_folders(self) -> bool:
        partition_dirs = takewhile(
            lambda name: name.startswith(FOLDER_PREFIX),
            iter_child_names(self.spark, f"{self.path}/runs"),
        )
        return self._is_mounted() and any(
            islice(partition_dirs, MAX_SCANNED_FOLDERS, None)
        )

    def __str__(self) -> str:
        return f"the folder store {self.path}"
