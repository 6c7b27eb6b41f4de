"""A migration dump: a directory containing snapshots of both stores and the logs of previous migrations.

Each table is stored as `<name>.parquet`, either a file or a directory:

* `src_experiments`, `src_runs`, `src_tags`, `src_params`, `src_metrics`, `src_artifacts`: the source store.
* `tgt_experiments`, `tgt_runs`: the target store, with its runs in nested form.
* `copy_ledger`: successful copies from previous migrations.
* `run_faults`, `experiment_faults`: errors encountered during a trial migration.
* `run_documents`: run snapshots that the source exported after the dump.

Use `take_dump` to create a dump from any two stores.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runshift import model
from runshift.model import SCHEMAS, Tables, create_empty_df
from runshift.operators.copies import unused_batch
from runshift.operators.entries import flatten_runs, nest_runs
from runshift.policy import (
    MARKER_TAGS,
    RESERVED_PREFIX,
    TOLERANT,
    Batch,
    Policy,
    find_reserved_prefix,
)
from runshift.sources.base import ReadOnlyStore, Store
from runshift.sources.folder import FolderStore
from runshift.workspace import generate_unique_path, scratch_space, write_tables

LOG_SCHEMAS = {
    "copy_ledger": model.LEDGER_SCHEMA,
    "run_faults": model.RUN_FAULTS_SCHEMA,
    "experiment_faults": model.EXPERIMENT_FAULTS_SCHEMA,
    "run_documents": model.DELIVERIES_SCHEMA,
}


class Dump:
    """An immutable dump whose tables are loaded lazily with their declared schemas.

    Args:
        reserved_prefix: The prefix of the stores' system tags. Defaults to the standard prefix, unless all of the
            source's parent and run name tags use other prefixes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, reserved_prefix: str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._given_prefix = reserved_prefix
        self.source = Tables(lambda name: self._read(f"src_{name}", SCHEMAS[name]))
        self.target = Tables(self._target_table)

    @cached_property
    def target_runs(self) -> DataFrame:
        """The target's runs in nested form."""
        return self._read("tgt_runs", model.NESTED_RUNS_SCHEMA)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._log("copy_ledger")

    @cached_property
    def run_faults(self) -> DataFrame:
        return self._log("run_faults")

    @cached_property
    def experiment_faults(self) -> DataFrame:
        return self._log("experiment_faults")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._log("run_documents")

    @cached_property
    def reserved_prefix(self) -> str:
        if self._given_prefix:
            return self._given_prefix
        lacks_marker_tags = self.source.tags.where(
            self.source.tags.key.isin(*MARKER_TAGS)
        ).isEmpty()
        return (
            lacks_marker_tags and find_reserved_prefix(self.source)
        ) or RESERVED_PREFIX

    def policy(self, base_policy: Policy = TOLERANT) -> Policy:
        """Return `base_policy` with the reserved tag prefix that these stores use."""
        return base_policy.with_reserved_prefix(self.reserved_prefix)

    def unused_batch(self, batch: Batch) -> Batch:
        """Return the first batch, starting from `batch`, whose generated IDs do not collide with the target's."""
        return unused_batch(batch, self.source, self.target)

    def source_store(self) -> ReadOnlyStore:
        return ReadOnlyStore(self.spark, self.source)

    def target_store(self, output_dir: str | None = None) -> FolderStore:
        """Return the target as an appendable store. New rows go to `output_dir`, by default a new shared directory."""
        return FolderStore(
            self.spark,
            output_dir or generate_unique_path(self.spark, "target"),
            create=True,
            base=self.target,
        )

    @cached_property
    def _flat_target(self) -> dict[str, DataFrame]:
        return flatten_runs(self.target_runs)

    def _target_table(self, name: str) -> DataFrame:
        if name == "experiments":
            return self._read("tgt_experiments", SCHEMAS[name])
        if name == "artifacts":
            # The snapshot lists the target's artifacts but does not include their content.
            return create_empty_df(self.spark, SCHEMAS[name])
        return self._flat_target[name]

    def _log(self, name: str) -> DataFrame:
        return self._read(name, LOG_SCHEMAS[name])

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def take_dump(
    source: Store,
    target: Store,
    folder: str,
    *,
    only_runs: bool = False,
    **logs: DataFrame,
) -> Dump:
    """Write a new dump of two stores. Each store is read once, so later jobs put no further load on it.

    If the source is a server, the dump contains only the latest point of each metric.

    Args:
        only_runs: Whether to exclude artifacts. Otherwise the dump includes the content of each source file, one row
            per file, and the size and checksum of each target file.
        logs: Any of the tables in `LOG_SCHEMAS`; omitted tables are written empty.
    """
    spark = source.spark
    if unknown_logs := logs.keys() - LOG_SCHEMAS.keys():
        raise ValueError(f"A dump has no log named {', '.join(sorted(unknown_logs))}")
    tables = {
        name: logs.get(name, create_empty_df(spark, schema)).to(schema)
        for name, schema in LOG_SCHEMAS.items()
    }
    with scratch_space(spark):
        source_tables, target_tables = source.read_checked(), target.read_checked()
        if only_runs:
            source_tables = source_tables.replace(
                artifacts=create_empty_df(spark, SCHEMAS["artifacts"])
            )
        listing = (
            create_empty_df(spark, model.FILE_LISTING_SCHEMA)
            if only_runs
            else target.list_files(target_tables)
        )
        tables |= {f"src_{name}": source_tables[name] for name in SCHEMAS}
        tables |= {
            "tgt_experiments": target_tables.experiments,
            "tgt_runs": nest_runs(target_tables, listing),
        }
        write_tables(
            spark, {f"{name}.parquet": df for name, df in tables.items()}, folder
        )
    return Dump(spark, folder)
