"""End-to-end migration jobs for a dump. Reported results for copied runs are read back from the target."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.jobs.common import (
    CUTOVER_BATCH,
    get_attempted_runs,
    build_migration_settings,
    build_migration,
    resolve_output_dir,
    get_fault_settings,
    get_report_dir,
)
from runshift.model import ACTIVE, Tables
from runshift.operators import lineage, reports, selection, sizing
from runshift.operators.entries import latest_point, get_tag_values, union_all
from runshift.operators.inventory import with_counts
from runshift.operators.outcomes import filter_permanent_faults, with_outcomes
from runshift.operators.readback import with_stored_counts
from runshift.plans import checks, follow_ups, migration
from runshift.policy import FULL_HISTORY, NESTED, STRICT, TOLERANT, USER_TAG, Batch
from runshift.sources.documents import DocumentStore
from runshift.sources.dump import Dump
from runshift.sources.ledger import Ledger
from runshift.workspace import stage


def migrate_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates all experiments, runs and files, tolerating file errors, and returns run counts per experiment.

    Nothing is written for a run with a fault in its records. A run with a file fault or an invalid file is copied
    without any files. Experiments with a fault are skipped.

    Returns:
        One row per migrated experiment: source_experiment_id, experiment_name, a `created` flag, target_experiment_id,
        total_runs, successful_runs and failed_runs.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    source = dump.source_store()
    target = dump.target_store(output_dir)
    report = migration.migrate_store(
        source,
        target,
        all_experiments=True,
        **build_migration_settings(dump, target, batch),
    )
    return report.results


def migrate_store_strict(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates the entire store under the strict policy and summarizes the results per experiment.

    A file error fails the whole run, only the parent tag is dropped, and copies use the batch time as their start time.

    Returns:
        One row per migrated experiment: its source and target ids, its name, total, successful and failed run counts,
        a `summary` such as '9/10 successful', and counts of the `tags` and `files` written to the target.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    report = migration.migrate_store(
        dump.source_store(),
        target,
        all_experiments=True,
        **build_migration_settings(dump, target, batch, STRICT),
    )
    outcomes = with_stored_counts(
        report.outcomes, target.read_appended(), "tags", "files"
    )
    return reports.with_run_counts(
        report.experiment_map, outcomes, tags="tags", files="files"
    ).select(
        "source_experiment_id",
        "experiment_name",
        "target_experiment_id",
        *reports.RUN_COUNTS,
        reports.summary_line(),
        "tags",
        "files",
    )


def migrate_experiment_by_id(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = "1",
    experiment_name: str = "Default",
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates one experiment and reports what was written for each run. The id takes precedence over the name.

    Returns:
        One row per source run: source_run_id, ok, target_run_id, and counts of the copied tags, params, metrics, files
        and bytes. Failed runs have a null target id and zero counts.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    report = build_migration(dump, target, batch=batch).copy_experiments(
        experiment_id=experiment_id, experiment_name=experiment_name
    )
    count_columns = ["tags", "params", "metrics", "files"]
    outcomes = with_stored_counts(
        report.outcomes, target.read_appended(), *count_columns
    )
    return outcomes.select(
        F.col("run_id").alias("source_run_id"),
        "ok",
        "target_run_id",
        *count_columns,
        "bytes",
    )


def migrate_experiment_by_name(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_name: str = "/Shared/forecast/demand",
    experiment_id: str = "",
    overwrite: bool = True,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates one experiment and lists its runs in the target. Existing runs are preserved, even with `overwrite`.

    Returns:
        One row per run in the target experiment: origin ('existing' or 'copied'), origin_run_id (the id in its
        original store), target_run_id, status, start_time, lifecycle_stage and the count of params.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    selectors = {"experiment_id": experiment_id, "experiment_name": experiment_name}
    report = migration.migrate_store(
        dump.source_store(),
        target,
        **selectors,
        overwrite=overwrite,
        **build_migration_settings(dump, target, batch),
    )
    target_tables = target.read()
    selected = selection.select_experiments(dump.source.experiments, **selectors)
    target_experiments = target_tables.experiments.join(
        selected.select("name"), "name", "left_semi"
    )
    runs = selection.filter_runs_by_experiments(
        target_tables.runs, target_experiments
    ).withColumnRenamed("run_id", "target_run_id")
    return with_stored_counts(
        runs.join(report.run_map(), "target_run_id", "left"), target_tables, "params"
    ).select(
        F.when(F.isnull("source_run_id"), "existing")
        .otherwise("copied")
        .alias("origin"),
        F.coalesce("source_run_id", "target_run_id").alias("origin_run_id"),
        "target_run_id",
        "status",
        "start_time",
        "lifecycle_stage",
        "params",
    )


def migrate_metadata_only(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates all run metadata under the strict policy, skipping files, and returns counts per experiment.

    Returns:
        One row per migrated experiment: source_experiment_id, experiment_name, successful_runs, failed_runs, and
        counts of the tags, params and metrics written to the target.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    job = build_migration(dump, target, policy=STRICT, only_runs=True, batch=batch)
    report = job.copy_experiments(all_experiments=True)
    outcomes = with_stored_counts(
        report.outcomes, target.read_appended(), "tags", "params", "metrics"
    )
    experiments = report.experiment_map.select(
        "source_experiment_id", "experiment_name"
    )
    experiment_counts = reports.with_run_counts(
        experiments, outcomes, tags="tags", params="params", metrics="metrics"
    )
    return experiment_counts.drop("total_runs")


def write_run_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates all run metadata to JSON Lines for upload to a remote server and returns key counts per document.

    Returns:
        One row per copy: source_run_id, target_run_id, experiment_name, and counts of tags, params and metrics.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = DocumentStore(spark, resolve_output_dir(spark, output_dir), create=True)
    report = build_migration(
        dump, target, only_runs=True, batch=batch
    ).copy_experiments(all_experiments=True)
    return with_stored_counts(
        report.run_map("experiment_name"), target.read(), "tags", "params", "metrics"
    )


def migrate_runs_into_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    target_experiment_id: str = "3",
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates all runs into one existing target experiment under the strict policy and returns the run id mapping.

    Runs of unknown experiments are included, and no experiment is created. An unknown target experiment is an error.

    Returns:
        One row per copy: source_run_id, target_run_id, target_experiment_id, status, start_time, `owner` (from the
        user tag) and the count of files.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    report = build_migration(dump, target, policy=STRICT, batch=batch).copy_runs(
        target_experiment_id
    )
    written = target.read_appended()
    runs = written.runs.join(
        get_tag_values(written.tags, dump.policy().tag(USER_TAG), "owner"),
        "run_id",
        "left",
    )
    copies = report.run_map().join(
        runs.withColumnRenamed("run_id", "target_run_id"), "target_run_id"
    )
    return with_stored_counts(copies, written, "files").select(
        "source_run_id",
        "target_run_id",
        F.col("experiment_id").alias("target_experiment_id"),
        "status",
        "start_time",
        "owner",
        "files",
    )


def migrate_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    target_experiment_id: str = "3",
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates the runs of unknown or faulted experiments, which other migrations skip, into one target experiment.

    Returns:
        One row per selected run: source_run_id, source_experiment_id, ok, files_lost and, on success, target_run_id.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    job = build_migration(dump, dump.target_store(output_dir), batch=batch)
    report = job.copy_runs(
        target_experiment_id,
        choose_runs=follow_ups.select_all_except(get_attempted_runs(dump)),
    )
    return report.outcomes.select(
        F.col("run_id").alias("source_run_id"),
        F.col("experiment_id").alias("source_experiment_id"),
        "ok",
        "files_lost",
        "target_run_id",
    )


def verify_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates the entire store, then reads back the target and reconciles each copy against its source.

    Returns:
        One row per copy: target_run_id, source_run_id, verdict ('faithful' or 'different'), and counts of mismatched
        entries, files, fields and points. The detailed differences are written alongside the migration report.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    job = build_migration(dump, target, batch=batch)
    run_map = job.copy_experiments(all_experiments=True).run_map()
    return checks.verify_copies(
        job.source,
        target,
        run_map,
        policy=job.policy,
        report_dir=get_report_dir(target),
    ).copies


def migrate_second_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Runs the migration twice as separate batches and counts runs per target experiment before and after each.

    The second batch reuses the experiments from the first and copies every run again under a new id.

    Returns:
        One row per target experiment: experiment_name, created_by (the batch number, or 0 if it already existed),
        runs_before, runs_after_first and runs_after_second.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    batch = dump.unused_batch(batch)
    second_batch = dump.unused_batch(replace(batch, id=f"{batch.id}-2"))

    def count_target_runs(count_column: str) -> DataFrame:
        # Materialize eagerly, because Spark treats two reads of the same directory within a plan as identical.
        return stage(
            target.read()
            .runs.groupBy("experiment_id")
            .agg(F.count_distinct("run_id").alias(count_column))
        )

    counts_before = count_target_runs("runs_before")
    build_migration(dump, target, batch=batch).copy_experiments(all_experiments=True)
    counts_after_first = count_target_runs("runs_after_first")
    build_migration(dump, target, batch=second_batch).copy_experiments(
        all_experiments=True
    )
    experiments = target.read().experiments
    for counts in (
        counts_before,
        counts_after_first,
        count_target_runs("runs_after_second"),
    ):
        experiments = with_counts(experiments, counts, "experiment_id")
    created_by = (
        F.when(F.col("experiment_id") == batch.experiment_id("name"), 1)
        .when(F.col("experiment_id") == second_batch.experiment_id("name"), 2)
        .otherwise(0)
    )
    return experiments.select(
        F.col("name").alias("experiment_name"),
        created_by.alias("created_by"),
        "runs_before",
        "runs_after_first",
        "runs_after_second",
    )


def migrate_experiments(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = 2,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates all experiments in waves of roughly equal workload, fully writing each wave before the next starts.

    Returns:
        The output of `migrate_store`, with the `wave` number added to each row.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    job = build_migration(dump, dump.target_store(output_dir), batch=batch)
    schedule = stage(
        sizing.assign_waves(sizing.estimate_experiment_work(dump.source), waves)
    )
    results = []
    for wave in range(1, waves + 1):
        report = job.copy_experiments(
            all_experiments=True, among=schedule.where(F.col("wave") == wave)
        )
        results.append(report.results.withColumn("wave", F.lit(wave)))
    return union_all(results)


def migrate_matching_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    optimizer: str = "adam",
    max_val_loss: float = 0.5,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates the metadata of finished runs that use `optimizer` and have a validation loss below `max_val_loss`.

    A run's loss is the latest value of its 'val_loss' metric. Runs whose 'review' tag is 'drop' are excluded.

    Returns:
        One row per selected run: source_run_id, experiment_name, val_loss, ok and, on success, target_run_id.
    """

    def select_matching_runs(source: Tables) -> DataFrame:
        runs = selection.filter_runs_with_entry(
            source.runs.where("status = 'FINISHED'"),
            source.params,
            "optimizer",
            optimizer,
        )
        runs = selection.filter_runs_without_entry(runs, source.tags, "review", "drop")
        runs = selection.with_latest_metric(
            runs, source.metrics, "val_loss", "val_loss"
        )
        return runs.where(F.col("val_loss") < max_val_loss)

    dump = Dump(spark, data_dir, reserved_prefix)
    job = build_migration(
        dump, dump.target_store(output_dir), only_runs=True, batch=batch
    )
    outcomes = job.copy_experiments(
        all_experiments=True, choose_runs=select_matching_runs
    ).outcomes
    return outcomes.select(
        F.col("run_id").alias("source_run_id"),
        "experiment_name",
        "val_loss",
        "ok",
        "target_run_id",
    )


def migrate_best_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates the metadata of the `count` finished, active runs with the lowest finite validation loss per experiment.

    Ties are broken by ascending run id. A run that fails to copy keeps its rank and is not replaced by the next best.

    Returns:
        One row per selected run: source_experiment_id, `place` (one-based rank), source_run_id, val_loss, ok and
        target_run_id.
    """

    def select_best_runs(source: Tables) -> DataFrame:
        runs = source.runs.where(
            (F.col("status") == "FINISHED") & (F.col("lifecycle_stage") == ACTIVE)
        )
        runs = selection.with_latest_metric(
            runs, source.metrics, "val_loss", "val_loss"
        )
        return selection.get_top_runs(
            runs.where(F.abs("val_loss") < float("inf")), "val_loss", count
        )

    dump = Dump(spark, data_dir, reserved_prefix)
    job = build_migration(
        dump, dump.target_store(output_dir), only_runs=True, batch=batch
    )
    return job.copy_experiments(
        all_experiments=True, choose_runs=select_best_runs
    ).outcomes.select(
        F.col("experiment_id").alias("source_experiment_id"),
        "place",
        F.col("run_id").alias("source_run_id"),
        "val_loss",
        "ok",
        "target_run_id",
    )


def migrate_full_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates run metadata with full metric history, end time and lifecycle stage, and summarizes each copied series.

    Returns:
        One row per copy and metric: source_run_id, key, target_run_id, end_time, lifecycle_stage, the number of
        distinct `points`, first_step, last_step and last_value.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    job = build_migration(
        dump, target, policy=FULL_HISTORY, only_runs=True, batch=batch
    )
    report = job.copy_experiments(all_experiments=True)
    written = target.read_appended()
    aggregations = {
        "points": F.count("*"),
        "first_step": F.min("step"),
        "last_step": F.max("step"),
        "last_value": latest_point()["value"],
    }
    series = written.metrics.groupBy("run_id", "key").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return (
        series.join(written.runs, "run_id")
        .withColumnRenamed("run_id", "target_run_id")
        .join(report.run_map(), "target_run_id")
        .select(
            "source_run_id",
            "key",
            "target_run_id",
            "end_time",
            "lifecycle_stage",
            *aggregations,
        )
    )


def migrate_run_hierarchy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Migrates run metadata, preserving the parent-child hierarchy, and reports the status of each parent link.

    Returns:
        One row per copy: source_run_id, target_run_id, source_parent_id, link ('none', 'self', 'unknown', 'not_copied'
        or 'kept') and, if the link was kept, target_parent_id.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    job = build_migration(dump, target, policy=NESTED, only_runs=True, batch=batch)
    report = job.copy_experiments(all_experiments=True)
    parents = get_tag_values(
        target.read_appended().tags, job.policy.parent_tag, "target_parent_id"
    )
    return (
        lineage.with_parent_link(report.run_map(), dump.source, job.policy.parent_tag)
        .join(
            parents.withColumnRenamed("run_id", "target_run_id"),
            "target_run_id",
            "left",
        )
        .select(
            "source_run_id",
            "target_run_id",
            "source_parent_id",
            "link",
            "target_parent_id",
        )
    )


def migrate_new_runs_only(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Incrementally migrates runs that have no live copy and records them in the ledger.

    Rerunning with the same `output_dir` copies nothing. A run whose logged copies have all been purged is copied again.

    Returns:
        One row per run in a migrated experiment: source_run_id, action ('skipped', 'failed' or 'copied'),
        existing_run_id if skipped, and new_run_id if copied.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    target = dump.target_store(output_dir)
    ledger = Ledger(spark, f"{target.path}/ledger", earlier=dump.ledger)
    return follow_ups.copy_new_runs(build_migration(dump, target, batch=batch), ledger)


def retry_failed_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Retries only the failed runs, assuming transient faults (timeouts and throttling) have cleared.

    Returns:
        One row per initially failed run: source_run_id, first_stage, retry_stage (where the retry failed), a
        `recovered` flag and, if recovered, target_run_id.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    initial_failures = with_outcomes(dump.source.runs, dump.run_faults, TOLERANT).where(
        "NOT ok"
    )
    failed_runs = initial_failures.select(
        F.col("run_id").alias("failed_run_id"), F.col("failed_stage").alias("stage")
    )
    job = build_migration(
        dump,
        dump.target_store(output_dir),
        run_faults=filter_permanent_faults(dump.run_faults),
        batch=batch,
    )
    return follow_ups.retry_runs(job, failed_runs).outcomes.select(
        F.col("run_id").alias("source_run_id"),
        "first_stage",
        F.col("failed_stage").alias("retry_stage"),
        F.col("ok").alias("recovered"),
        "target_run_id",
    )


def replace_experiment_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Replaces the runs of each matched target experiment with source run metadata. Other experiments are unchanged.

    A new version of the target is written to `output_dir`; the previous version is not modified.

    Returns:
        One row per target experiment: name, action ('replaced', 'created' or 'untouched'), runs_removed, runs_added
        and runs_after.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    _, changes = follow_ups.replace_runs(
        dump.source_store(),
        dump.target.experiments,
        dump.target_runs,
        resolve_output_dir(spark, output_dir),
        only_runs=True,
        batch=dump.unused_batch(batch),
        policy=dump.policy(),
        **get_fault_settings(dump),
    )
    return changes
