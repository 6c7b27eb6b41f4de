"""Individual migration steps that can be run or inspected independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.jobs.common import (
    CUTOVER_BATCH,
    get_all_faults,
    get_attempted_runs,
    copied_runs,
    get_migrated_experiments,
)
from runshift.operators import copies, entries, experiments
from runshift.operators.artifacts import content_checksum, content_size
from runshift.operators.outcomes import with_outcomes
from runshift.policy import STRICT, TOLERANT, Batch
from runshift.sources.dump import Dump
from runshift.sources.folder import FolderStore
from runshift.workspace import stage


def resolve_experiments(
    spark: SparkSession, data_dir: str, *, batch: Batch = CUTOVER_BATCH
) -> DataFrame:
    """Maps each source experiment to the target experiment of the same name, or to a new id.

    Returns:
        One row per migrated experiment: source_experiment_id, experiment_name, matched_id and matched_stage (from an
        exact name match in the target), `created` (whether a new experiment is needed) and target_experiment_id.
    """
    dump = Dump(spark, data_dir)
    return _build_experiment_map(dump, dump.unused_batch(batch)).drop("target_location")


def create_experiments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
) -> DataFrame:
    """Appends experiments whose names are missing from the target and returns the written rows."""
    dump = Dump(spark, data_dir)
    return (
        _prepare_target_experiments(dump, output_dir, dump.unused_batch(batch))
        .read_appended()
        .experiments
    )


def target_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
) -> DataFrame:
    """Creates the missing experiments, then rereads the target and lists its active experiments.

    A deleted target experiment stays deleted even if a source experiment matches it, so it is not listed.

    Returns:
        name, `created` (whether this batch created it), experiment_id, artifact_location and lifecycle_stage.
    """
    dump = Dump(spark, data_dir)
    batch = dump.unused_batch(batch)
    target = _prepare_target_experiments(dump, output_dir, batch)
    created = (F.col("experiment_id") == batch.experiment_id("name")).alias("created")
    active_experiments = experiments.catalog(target.read().experiments)
    return active_experiments.select(
        "name", created, "experiment_id", "artifact_location", "lifecycle_stage"
    )


def reassign_runs(
    spark: SparkSession, data_dir: str, *, batch: Batch = CUTOVER_BATCH
) -> DataFrame:
    """Assigns each run of a migrated experiment to its target experiment."""
    dump = Dump(spark, data_dir)
    assigned_runs = experiments.assign_runs(
        dump.source.runs, _build_experiment_map(dump, dump.unused_batch(batch))
    )
    return assigned_runs.select(
        "run_id", "experiment_id", "experiment_name", "target_experiment_id"
    )


def run_id_map(
    spark: SparkSession, data_dir: str, *, batch: Batch = CUTOVER_BATCH
) -> DataFrame:
    """Maps source run ids to target run ids for the runs that will be copied."""
    dump = Dump(spark, data_dir)
    return copies.run_map(copied_runs(dump), dump.unused_batch(batch))


def run_start_time(
    spark: SparkSession, data_dir: str, *, batch: Batch = CUTOVER_BATCH
) -> DataFrame:
    """Returns each run's source start time and its target start times under the tolerant and strict policies."""
    return Dump(spark, data_dir).source.runs.select(
        "run_id",
        "start_time",
        copies.target_start_time(TOLERANT, batch).alias("tolerant_start_time"),
        copies.target_start_time(STRICT, batch).alias("strict_start_time"),
    )


def strip_parent_tag(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Returns the distinct tags retained by the strict policy, which drops only the parent tag."""
    dump = Dump(spark, data_dir, reserved_prefix)
    return entries.strip_tags(
        dump.source.tags, dump.policy(STRICT).dropped_tags
    ).distinct()


def strip_special_tags(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Returns the distinct tags retained by the tolerant policy, which drops three reserved tags."""
    dump = Dump(spark, data_dir, reserved_prefix)
    return entries.strip_tags(
        dump.source.tags, dump.policy(TOLERANT).dropped_tags
    ).distinct()


def removed_tags(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Audits the reserved tags dropped by the tolerant policy, flagging those the strict policy also drops.

    Returns:
        run_id, key, value and strict_too for each dropped tag whose run exists in the source.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    removed = entries.get_removed_tags(
        dump.source.tags, dump.policy(TOLERANT).dropped_tags
    )
    dropped_by_strict = F.col("key").isin(*dump.policy(STRICT).dropped_tags)
    return removed.join(dump.source.runs, "run_id", "left_semi").withColumn(
        "strict_too", dropped_by_strict
    )


def write_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
) -> DataFrame:
    """Appends the copied runs to the target's runs table and returns the written rows with their source run ids.

    Returns:
        source_run_id, target_run_id, experiment_name, target_experiment_id, status, start_time, lifecycle_stage and
        artifact_uri. Copied runs are active, and a missing start time defaults to the batch timestamp.
    """
    dump = Dump(spark, data_dir)
    batch = dump.unused_batch(batch)
    target, source_runs = _prepare_target_runs(dump, output_dir, batch)
    return _join_source_run_ids(
        target.read_appended().runs,
        copies.run_map(source_runs, batch, "experiment_name"),
        "experiment_name",
        F.col("experiment_id").alias("target_experiment_id"),
        "status",
        "start_time",
        "lifecycle_stage",
        "artifact_uri",
    )


def append_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
) -> DataFrame:
    """Appends the copied runs to the target's runs table and returns the full table, without deduplication."""
    dump = Dump(spark, data_dir)
    target, _ = _prepare_target_runs(dump, output_dir, dump.unused_batch(batch))
    return target.read().runs


def write_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Appends the tags retained by the migration policy under the new run ids.

    Returns:
        One row per stored tag: source_run_id, target_run_id, key and value.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    batch = dump.unused_batch(batch)
    run_ids = stage(copied_runs(dump).select("run_id"))
    stored = _append(
        dump,
        output_dir,
        "tags",
        copies.copy_tags(dump.source.tags, run_ids, dump.policy(), batch),
    )
    return _join_source_run_ids(stored, copies.run_map(run_ids, batch), "key", "value")


def write_params(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
) -> DataFrame:
    """Appends every param of the copied runs, unchanged, under the new run ids.

    Returns:
        One row per stored param: source_run_id, target_run_id, key and value.
    """
    dump = Dump(spark, data_dir)
    batch = dump.unused_batch(batch)
    run_ids = stage(copied_runs(dump).select("run_id"))
    stored = _append(
        dump,
        output_dir,
        "params",
        copies.copy_params(dump.source.params, run_ids, batch),
    )
    return _join_source_run_ids(stored, copies.run_map(run_ids, batch), "key", "value")


def write_latest_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
) -> DataFrame:
    """Appends the latest value of each metric under the new run id.

    The latest point is the maximum by step, then timestamp, then value. NaN sorts above all other values.

    Returns:
        One row per stored metric: source_run_id, target_run_id, key and value.
    """
    dump = Dump(spark, data_dir)
    batch = dump.unused_batch(batch)
    run_ids = stage(copied_runs(dump).select("run_id"))
    stored = _append(
        dump,
        output_dir,
        "metrics",
        copies.copy_metrics(dump.source.metrics, run_ids, TOLERANT, batch),
    )
    return _join_source_run_ids(stored, copies.run_map(run_ids, batch), "key", "value")


def artifact_paths(
    spark: SparkSession, data_dir: str, *, batch: Batch = CUTOVER_BATCH
) -> DataFrame:
    """Maps each safe artifact path in a migrated experiment to its target URI, for updating external links.

    Returns:
        run_id, path, source_uri, target_uri and `arrives`. The flag is false if the run fails or is copied without
        its files, in which case links to the file should be left unchanged.
    """
    dump = Dump(spark, data_dir)
    batch = dump.unused_batch(batch)
    assigned_runs = experiments.assign_runs(
        dump.source.runs, _build_experiment_map(dump, batch)
    )
    run_outcomes = with_outcomes(assigned_runs, get_all_faults(dump), STRICT)
    return copies.resolve_file_locations(
        dump.source.artifacts, run_outcomes, batch, F.col("ok").alias("arrives")
    )


def write_artifacts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch: Batch = CUTOVER_BATCH,
) -> DataFrame:
    """Appends the artifacts of the copied runs, all or nothing per run, and returns their sizes and MD5 checksums.

    Returns:
        One row per stored file: source_run_id, target_run_id, path, size and checksum.
    """
    dump = Dump(spark, data_dir)
    batch = dump.unused_batch(batch)
    ok_run_ids = stage(
        with_outcomes(get_attempted_runs(dump), get_all_faults(dump), STRICT)
        .where("ok")
        .select("run_id")
    )
    stored = _append(
        dump,
        output_dir,
        "artifacts",
        *copies.copy_artifacts(dump.source.artifacts, ok_run_ids, batch),
    )
    manifest = stored.select("run_id", "path", content_size(), content_checksum())
    return _join_source_run_ids(
        manifest, copies.run_map(ok_run_ids, batch), "path", "size", "checksum"
    )


def _build_experiment_map(dump: Dump, batch: Batch) -> DataFrame:
    return experiments.resolve_experiments(
        get_migrated_experiments(dump), dump.target.experiments, batch
    )


def _prepare_target_experiments(
    dump: Dump, output_dir: str | None, batch: Batch
) -> FolderStore:
    target = dump.target_store(output_dir)
    source_experiments = get_migrated_experiments(dump)
    target_experiments = target.read().experiments
    experiment_map = experiments.resolve_experiments(
        source_experiments, target_experiments, batch
    )
    target.append(experiments=experiments.get_missing_experiments(experiment_map))
    return target


def _prepare_target_runs(
    dump: Dump, output_dir: str | None, batch: Batch
) -> tuple[FolderStore, DataFrame]:
    target = dump.target_store(output_dir)
    assigned_runs = experiments.assign_runs(
        dump.source.runs, _build_experiment_map(dump, batch)
    )
    runs_to_copy = stage(
        with_outcomes(assigned_runs, dump.run_faults, TOLERANT).where("ok")
    )
    target.append(runs=copies.copy_runs(runs_to_copy, TOLERANT, batch))
    return target, runs_to_copy


def _append(
    dump: Dump, output_dir: str | None, table_name: str, *dfs: DataFrame
) -> DataFrame:
    target = dump.target_store(output_dir)
    for df in dfs:
        target.append(**{table_name: df})
    return target.read_table(table_name)


def _join_source_run_ids(
    target_df: DataFrame, run_map: DataFrame, *columns: Column | str
) -> DataFrame:
    joined = target_df.withColumnRenamed("run_id", "target_run_id").join(
        run_map, "target_run_id"
    )
    return joined.select("source_run_id", "target_run_id", *columns)
