"""Shared helpers for jobs that run on a dump."""

from __future__ import annotations

from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from runshift.operators.outcomes import find_file_faults, with_outcomes
from runshift.operators.selection import (
    filter_runs_by_experiments,
    exclude_failed_experiments,
)
from runshift.plans.migration import Migration
from runshift.policy import TOLERANT, Batch
from runshift.sources.documents import DocumentStore
from runshift.sources.dump import Dump
from runshift.sources.folder import FolderStore
from runshift.workspace import generate_unique_path

# Default batch for migrating a dump, fixed so that reports are reproducible.
# If the target has already used this batch name, jobs fall back to the next available name; see `unused_batch`.
CUTOVER_BATCH = Batch("cutover", time_ms=1_760_000_000_000)

_SQL_PACKAGE = f"{__package__}.sql"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Returns `output_dir` if provided, otherwise a new unique path in shared storage."""
    return output_dir or generate_unique_path(spark, "output")


def get_fault_settings(dump: Dump) -> dict[str, DataFrame]:
    """Returns the dump's run and experiment fault logs as migration settings."""
    return {"run_faults": dump.run_faults, "experiment_faults": dump.experiment_faults}


def build_migration_settings(
    dump: Dump,
    target: FolderStore | DocumentStore,
    batch: Batch = CUTOVER_BATCH,
    policy: Policy = TOLERANT,
) -> dict[str, Any]:
    """Builds migration settings that replay the dump's dry-run faults and write reports next to the target's tables."""
    return dict(
        get_fault_settings(dump),
        batch=batch,
        policy=dump.policy(policy),
        report_dir=get_report_dir(target),
    )


def get_report_dir(target: FolderStore | DocumentStore) -> str:
    """Returns the report directory for migrations into `target`."""
    return f"{target.path}/reports"


def build_migration(
    dump: Dump,
    target: FolderStore | DocumentStore,
    batch: Batch = CUTOVER_BATCH,
    policy: Policy = TOLERANT,
    **overrides: Any,
) -> Migration:
    """Builds a migration of the dump's source, applying `overrides` on top of `build_migration_settings`."""
    return Migration(
        dump.source_store(),
        target,
        **{**build_migration_settings(dump, target, batch, policy), **overrides},
    )


def get_migrated_experiments(dump: Dump) -> DataFrame:
    """Returns the source experiments without faults, regardless of lifecycle stage."""
    return exclude_failed_experiments(dump.source.experiments, dump.experiment_faults)


def get_attempted_runs(dump: Dump) -> DataFrame:
    """Returns the source runs that belong to the experiments from `get_migrated_experiments`."""
    return filter_runs_by_experiments(dump.source.runs, get_migrated_experiments(dump))


def get_all_faults(dump: Dump) -> DataFrame:
    """Returns the run faults recorded in the dry run, plus one fault per invalid file."""
    return dump.run_faults.unionByName(find_file_faults(dump.source.artifacts))


def copied_runs(dump: Dump) -> DataFrame:
    """Returns the runs that a migration of the whole dump copies successfully under the tolerant policy."""
    return with_outcomes(get_attempted_runs(dump), dump.run_faults, TOLERANT).where(
        "ok"
    )


def load_result_sql(job_name: str, package: str = _SQL_PACKAGE) -> str:
    """Loads a job's reference DuckDB query, which reads from views named after the dump's tables."""
    return prepend_shared_ctes(
        files(package).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepends the CTEs in `sql/shared_definitions.sql` so that `query` can reference them."""
    shared_ctes = (
        files(_SQL_PACKAGE)
        .joinpath("shared_definitions.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"
