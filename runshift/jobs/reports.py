"""Reports on the expected results of migrating a whole dump, based on trial migration faults. No store is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.jobs.common import (
    CUTOVER_BATCH,
    get_all_faults,
    get_attempted_runs,
    get_migrated_experiments,
)
from runshift.operators import outcomes, reports
from runshift.operators.artifacts import get_file_sizes
from runshift.operators.experiments import resolve_experiments
from runshift.operators.run_filter import RunFilter
from runshift.policy import STRICT, TOLERANT, Batch
from runshift.sources.dump import Dump
from runshift.workspace import stage


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts total, successful and failed runs per experiment, plus successful runs copied without their files.

    Returns:
        One row per migrated experiment: source_experiment_id, experiment_name, total_runs, successful_runs,
        failed_runs and runs_without_their_files.
    """
    dump = Dump(spark, data_dir)
    run_results = outcomes.with_outcomes(
        dump.source.runs, get_all_faults(dump), TOLERANT
    )
    return reports.with_run_counts(
        _experiments(dump), run_results, runs_without_their_files="files_lost"
    )


def results_table(
    spark: SparkSession, data_dir: str, *, batch: Batch = CUTOVER_BATCH
) -> DataFrame:
    """Reports the target experiment and expected run counts for each migrated experiment.

    Returns:
        The rows that `migrate_store` would return.
    """
    dump = Dump(spark, data_dir)
    experiment_map = resolve_experiments(
        get_migrated_experiments(dump),
        dump.target.experiments,
        dump.unused_batch(batch),
    )
    return reports.results_table(experiment_map, _get_tolerant_outcomes(dump))


def summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns a one-line summary of each experiment's run outcomes under the strict policy."""
    dump = Dump(spark, data_dir)
    run_results = outcomes.with_outcomes(dump.source.runs, get_all_faults(dump), STRICT)
    experiment_counts = reports.with_run_counts(_experiments(dump), run_results)
    return experiment_counts.select(
        "source_experiment_id", "experiment_name", reports.summary_line()
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determines the stage, if any, at which each run fails to copy under the strict and tolerant policies.

    The stages are create, params, metrics, artifacts and status, and a run fails at the first stage with a fault.
    Faults in the artifacts stage are non-fatal under the tolerant policy.

    Returns:
        One row per attempted run: run_id, experiment_id, strict_stage and tolerant_stage (null on success), and
        files_lost.
    """
    dump = Dump(spark, data_dir)
    tolerant_fault = outcomes.fatal_fault(TOLERANT)
    return outcomes.with_first_faults(
        get_attempted_runs(dump), get_all_faults(dump)
    ).select(
        "run_id",
        "experiment_id",
        outcomes.fatal_fault(STRICT)["stage"].alias("strict_stage"),
        tolerant_fault["stage"].alias("tolerant_stage"),
        (tolerant_fault.isNull() & F.isnotnull("file_fault")).alias("files_lost"),
    )


def failed_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collects the ids of each experiment's failed runs.

    Each list is held in a single row. For experiments with many failures, use `failed_runs` to get one row per id.

    Returns:
        One row per migrated experiment: source_experiment_id, experiment_name, failed_runs and sorted failed_run_ids.
    """
    dump = Dump(spark, data_dir)
    experiment_failures = reports.with_failed_run_ids(
        _experiments(dump), _get_tolerant_outcomes(dump)
    )
    failed_count = F.size("failed_run_ids").cast("long").alias("failed_runs")
    return experiment_failures.select(
        "source_experiment_id", "experiment_name", failed_count, "failed_run_ids"
    )


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists failed runs with their failure stage and error.

    Returns:
        failed_run_id, experiment_name, source_experiment_id, the first failed `stage`, and its earliest `error`.
    """
    dump = Dump(spark, data_dir)
    return reports.failed_runs(_experiments(dump), _get_tolerant_outcomes(dump))


def failed_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the experiments that cannot be migrated, which are exactly those missing from the results table.

    Returns:
        source_experiment_id, experiment_name, a sorted list of distinct `errors`, and runs_left_behind.
    """
    dump = Dump(spark, data_dir)
    return reports.failed_experiments(
        dump.source.experiments, dump.source.runs, dump.experiment_faults
    )


def runs_with_lost_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists runs that succeed under the tolerant policy but whose files are not copied.

    Returns:
        source_run_id, source_experiment_id, experiment_name, cause ('unsafe', 'unreadable' or 'fault'), the minimum
        `path` with that cause, the `error` of the earliest file fault, and the run's total files_lost and bytes_lost.
    """
    dump = Dump(spark, data_dir)
    affected_runs = stage(
        outcomes.with_outcomes(
            get_attempted_runs(dump), get_all_faults(dump), TOLERANT
        ).where("files_lost")
    )
    file_sizes = get_file_sizes(RunFilter(affected_runs).passing(dump.source.artifacts))
    return reports.runs_with_lost_files(
        _experiments(dump), affected_runs, file_sizes, dump.run_faults
    )


def job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates the migration results into a single row of totals with an overall verdict.

    Returns:
        experiments_selected, experiments_migrated, total_runs, successful_runs, failed_runs, and a verdict of
        'no_results', 'some_failed' or 'all_succeeded'.
    """
    dump = Dump(spark, data_dir)
    results = reports.with_run_counts(_experiments(dump), _get_tolerant_outcomes(dump))
    return reports.compute_job_totals(dump.source.experiments, results)


def fault_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolls up faults by stage and error class, with subtotals, to help prioritize fixes before a retry.

    Returns:
        level ('class', 'stage' or 'total'), stage, error_class, and distinct counts of faults and runs. Subtotal rows
        have '*' in the rolled-up columns.
    """
    return outcomes.summarize_faults(Dump(spark, data_dir).run_faults)


def migration_dry_run(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Reports the planned migration action and data volume for each experiment.

    Returns:
        One row per source experiment: source_experiment_id, experiment_name, action ('skip', 'reuse' or 'create'), and
        counts of the runs, tags, params, metrics, files and bytes that the migration would attempt to copy.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    return reports.dry_run(
        dump.source, dump.target.experiments, dump.experiment_faults, dump.policy()
    )


def migration_loss_report(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Reports data lost even in successful copies: metric history, end times, system tags, soft-delete flags and files.

    Returns:
        One row per experiment with a copied run: source_experiment_id, copied_runs, points_lost, end_times_lost,
        tags_lost, runs_undeleted and files_lost.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    run_results = outcomes.with_outcomes(
        get_attempted_runs(dump), get_all_faults(dump), TOLERANT
    )
    return reports.build_loss_report(dump.source, run_results, dump.policy())


def _experiments(dump: Dump) -> DataFrame:
    return reports.as_source_experiments(
        get_migrated_experiments(dump).select("experiment_id", "name")
    )


def _get_tolerant_outcomes(dump: Dump) -> DataFrame:
    return outcomes.with_outcomes(dump.source.runs, dump.run_faults, TOLERANT)
