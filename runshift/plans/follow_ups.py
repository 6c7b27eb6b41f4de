"""Follow-up migrations: incremental copies, retries of failed runs, and full overwrites."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.model import Tables
from runshift.operators.entries import flatten_runs
from runshift.operators.inventory import sum_per_experiment
from runshift.operators.ledger import get_latest_live_copies
from runshift.operators.selection import (
    filter_runs_by_experiments,
    exclude_failed_experiments,
)
from runshift.operators.skew import salted_join
from runshift.plans.migration import Migration, MigrationReport, RunSelector
from runshift.sources.base import Store
from runshift.sources.folder import FolderStore
from runshift.sources.ledger import Ledger
from runshift.workspace import run_concurrently, stage, write_table


def find_existing_copies(target: Store, ledger: Ledger) -> DataFrame:
    """Return the run_id of each source run that has a live copy, with the latest copy's ID as `existing_run_id`."""
    return stage(
        get_latest_live_copies(ledger.read(), target.read_checked().runs).toDF(
            "run_id", "existing_run_id"
        )
    )


def select_all_except(excluded_runs: DataFrame) -> RunSelector:
    """Return a selector for all source runs not in `excluded_runs`."""
    return lambda source: source.runs.join(excluded_runs, "run_id", "left_anti")


def copy_new_runs(migration: Migration, ledger: Ledger) -> DataFrame:
    """Copy runs that have no live copy yet, across all experiments, and record the new copies in the ledger.

    Returns:
        One row per run in the migrated experiments: source_run_id, action ('skipped', 'failed' or 'copied'),
        existing_run_id (the latest live copy, if skipped) and new_run_id (if copied).
    """
    existing = find_existing_copies(migration.target, ledger)
    report = replace(migration, ledger=ledger).copy_experiments(
        all_experiments=True, choose_runs=select_all_except(existing)
    )

    migrated_experiments = report.experiment_map.select(
        F.col("source_experiment_id").alias("experiment_id")
    )
    skipped = filter_runs_by_experiments(
        migration.source.read().runs, migrated_experiments
    ).join(existing, "run_id")
    attempted = report.outcomes.select(
        "run_id",
        F.when(F.col("ok"), "copied").otherwise("failed").alias("action"),
        F.col("target_run_id").alias("new_run_id"),
    )
    actions = skipped.select(
        "run_id", F.lit("skipped").alias("action"), "existing_run_id"
    )
    return actions.unionByName(attempted, allowMissingColumns=True).withColumnRenamed(
        "run_id", "source_run_id"
    )


def retry_runs(migration: Migration, failed_runs: DataFrame) -> MigrationReport:
    """Retry only a previous report's `failed_runs`. Outcomes include the original failure stage as `first_stage`."""
    runs_to_retry = failed_runs.select(
        F.col("failed_run_id").alias("run_id"), F.col("stage").alias("first_stage")
    )
    return migration.copy_experiments(
        all_experiments=True,
        choose_runs=lambda source: source.runs.join(runs_to_retry, "run_id"),
    )


def replace_runs(
    source: Store,
    target_experiments: DataFrame,
    target_runs: DataFrame,
    output_dir: str,
    **settings: Any,
) -> tuple[FolderStore, DataFrame]:
    """Overwrite the runs of each target experiment that matches a source experiment by name.

    A new version of the target is written under `output_dir`, with the retained nested runs in `kept` and the copies
    in `copied`. The previous version is not modified.

    Args:
        settings: Additional keyword arguments passed to `Migration`.

    Returns:
        The new target store, and a summary with one row per experiment: name, action ('replaced', 'created' or
        'untouched'), runs_removed, runs_added and runs_after.
    """
    spark = source.spark
    source_experiments = source.read_checked().experiments
    if (faults := settings.get("experiment_faults")) is not None:
        source_experiments = exclude_failed_experiments(source_experiments, faults)
    replaced_ids = target_experiments.join(
        source_experiments.select("name"), "name", "left_semi"
    ).select("experiment_id")
    retained_runs = salted_join(
        target_runs, replaced_ids, "experiment_id", "left_anti", spread_by="run_id"
    )
    base_experiments, base_runs = run_concurrently(
        spark,
        lambda: write_table(target_experiments, f"{output_dir}/kept/experiments"),
        lambda: write_table(
            retained_runs.select(*target_runs.columns), f"{output_dir}/kept/runs"
        ),
    )
    base_tables = Tables.of(
        spark, experiments=base_experiments, **flatten_runs(base_runs)
    )
    target = FolderStore(spark, f"{output_dir}/copied", create=True, base=base_tables)
    settings.setdefault("report_dir", f"{output_dir}/reports")
    report = Migration(source, target, **settings).copy_experiments(
        all_experiments=True
    )

    updated_tables = target.read()
    run_counts = sum_per_experiment(
        updated_tables.experiments, updated_tables.runs, runs_after=F.lit(1)
    )
    run_counts = sum_per_experiment(run_counts, target_runs, runs_before=F.lit(1))
    migrated = report.experiment_map.select(
        F.col("target_experiment_id").alias("experiment_id"), "created"
    ).distinct()
    removed_count = F.when(F.isnull("created"), 0).otherwise(F.col("runs_before"))
    action = (
        F.when(F.isnull("created"), "untouched")
        .when(F.col("created"), "created")
        .otherwise("replaced")
    )
    return target, run_counts.join(migrated, "experiment_id", "left").select(
        "name",
        action.alias("action"),
        removed_count.alias("runs_removed"),
        (F.col("runs_after") - F.col("runs_before") + removed_count).alias(
            "runs_added"
        ),
        "runs_after",
    )
