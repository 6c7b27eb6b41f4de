"""Post-migration repair jobs. Each job writes a new version of a store or the ledger and returns the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runshift.jobs.common import resolve_output_dir
from runshift.operators.ledger import build_ledger_entries
from runshift.operators.matching import find_unlogged_copies
from runshift.plans import repairs
from runshift.plans.retirement import retire_runs
from runshift.policy import RUN_NAME_TAG, Batch
from runshift.sources.dump import Dump
from runshift.workspace import stage, write_table

# Adopted copies have no known copy time, so use 0 to sort them before any copy that was logged when it was made.
ADOPTION_BATCH = Batch("adopted", time_ms=0)


def adopt_unlogged_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = ADOPTION_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Backfills the ledger with unlogged copies made by other tools, so that those runs are not copied again.

    A new version of the ledger is written to `ledger`, with the new entries assigned to `batch`.

    Returns:
        One row per adopted copy: target_run_id and source_run_id.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    name_tag = dump.policy().tag(RUN_NAME_TAG)
    adopted = stage(
        find_unlogged_copies(
            dump.source,
            dump.target.experiments,
            dump.target_runs,
            dump.ledger,
            name_tag,
        )
    )
    write_table(
        dump.ledger.unionByName(build_ledger_entries(adopted, batch)),
        f"{resolve_output_dir(spark, output_dir)}/ledger",
    )
    return adopted


def finish_partial_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_id: str = "finished",
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Completes partially written target runs that match exactly one source run and logs them as copies of that run.

    Writes the added file contents to `artifacts`, then the target's `runs`, then the `ledger` with batch `batch_id`.

    Returns:
        One row per completed run, as stored: target_run_id, source_run_id, status, tags_added, params_added,
        metrics_added, files_added and bytes_added.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    output_path = resolve_output_dir(spark, output_dir)
    target = dump.target.experiments, dump.target_runs, dump.ledger
    return repairs.finish_copies(
        dump.source, *target, output_path, Batch(batch_id), dump.policy().dropped_tags
    ).changes


def sync_changed_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Upserts the source's current status, tags, params and metrics into existing copies.

    Returns:
        One row for the latest live copy of each source run: source_run_id, target_run_id, status_changed, and counts
        of keys that were inserted, updated, unchanged, or kept despite being absent from the source.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    output_path = resolve_output_dir(spark, output_dir)
    return repairs.sync_copies(
        dump.source,
        dump.target_runs,
        dump.ledger,
        output_path,
        dump.policy().dropped_tags,
    ).changes


def set_run_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Syncs the status of every existing copy with its source run and returns the updated copies.

    Returns:
        target_run_id, source_run_id, old_status and status.
    """
    dump = Dump(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return repairs.sync_statuses(
        dump.source.runs, dump.target_runs, dump.ledger, output_path
    ).changes


def backfill_missing_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sends the files that earlier copies lack, after a migration without files or a tolerated file error.

    Returns:
        Per file sent to a run's newest live copy: target_run_id, path, source_run_id, action ('added' or 'replaced'),
        size and checksum.
    """
    dump = Dump(spark, data_dir)
    return repairs.backfill_files(
        dump.source,
        dump.target_runs,
        dump.ledger,
        resolve_output_dir(spark, output_dir),
    ).changes


def rewrite_run_references(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrites target params that still reference files of source runs.

    References have the form `runs:/ID/PATH`. The id is replaced with the id of the run's latest live copy.

    Returns:
        One row per reference: run_id, key, old_value, a `resolved` flag and new_value.
    """
    dump = Dump(spark, data_dir)
    return repairs.rewrite_references(
        dump.target_runs, dump.ledger, resolve_output_dir(spark, output_dir)
    ).changes


def prune_duplicate_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Deduplicates the copies of each run and returns the redundant copies that were removed.

    Only logged copies of the same source run count as duplicates. A duplicate is preserved if it has a tag or an end
    time that the retained copy lacks, or if any run references it.

    Returns:
        One row per removed copy: target_run_id, source_run_id and keep_run_id (the retained copy).
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    return repairs.prune_copies(
        dump.target_runs,
        dump.ledger,
        resolve_output_dir(spark, output_dir),
        dump.policy(),
    ).changes


def rollback_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_id: str = "b4",
    output_dir: str | None = None,
) -> DataFrame:
    """Rolls back a migration batch by removing only the runs it is known to have copied.

    Returns:
        One row per experiment that had runs before the rollback: experiment_id, runs_removed, runs_left,
        entries_removed and bytes_freed.
    """
    dump = Dump(spark, data_dir)
    return repairs.roll_back(
        dump.target_runs, dump.ledger, batch_id, resolve_output_dir(spark, output_dir)
    ).changes


def retire_source_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Finalizes a migration by archiving source runs that have a verified complete copy and no remaining dependents.

    Writes two folder stores: `archive` with all data of the retired runs, and `source` with everything else.

    Returns:
        One row per source run: run_id, action ('unfinished', 'uncopied', 'differs', 'needed' or 'retired') and, for
        retired runs, copy_run_id (the verified copy).
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    output_path = resolve_output_dir(spark, output_dir)
    return retire_runs(
        dump.source, dump.target_runs, dump.ledger, output_path, dump.policy()
    ).actions
