"""Read-only jobs for browsing the experiments, runs and artifacts in a dump's source store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.jobs.common import get_attempted_runs, get_migrated_experiments
from runshift.model import DELETED, ENTRY_KINDS
from runshift.operators import artifacts, selection
from runshift.operators.entries import nest_runs
from runshift.operators.experiments import catalog
from runshift.operators.inventory import sum_per_experiment
from runshift.sources.dump import Dump


def scan_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads all source experiments, regardless of lifecycle stage."""
    return Dump(spark, data_dir).source.experiments


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the source's active experiments."""
    return catalog(Dump(spark, data_dir).source.experiments)


def experiment_by_id(
    spark: SparkSession, data_dir: str, *, experiment_id: str = "1"
) -> DataFrame:
    """Looks up a source experiment by its string id. Raises an error if it is not found."""
    return selection.experiment_by_id(
        Dump(spark, data_dir).source.experiments, experiment_id
    )


def experiment_by_name(
    spark: SparkSession, data_dir: str, *, name: str = "/Shared/forecast/demand"
) -> DataFrame:
    """Looks up a source experiment by its exact name. Raises an error if it is not found."""
    return selection.experiment_by_name(Dump(spark, data_dir).source.experiments, name)


def select_experiments(
    spark: SparkSession,
    data_dir: str,
    *,
    all_experiments: bool = True,
    experiment_id: str = "",
    experiment_name: str = "",
) -> DataFrame:
    """Lists the ids and names of the experiments that a migration would select with these options."""
    return selection.select_experiments(
        Dump(spark, data_dir).source.experiments,
        all_experiments=all_experiments,
        experiment_id=experiment_id,
        experiment_name=experiment_name,
    ).select("experiment_id", "name")


def completed_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the experiments that a migration completes, i.e. those without faults."""
    return get_migrated_experiments(Dump(spark, data_dir))


def scan_runs(
    spark: SparkSession, data_dir: str, *, experiment_ids: Sequence[str] = ()
) -> DataFrame:
    """Reads the runs of the given source experiments (all by default), regardless of lifecycle stage."""
    source = Dump(spark, data_dir).source
    runs = (
        source.runs.where(F.col("experiment_id").isin(*experiment_ids))
        if experiment_ids
        else source.runs
    )
    return selection.filter_runs_by_experiments(runs, source.experiments)


def runs_of_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the runs that a migration attempts, i.e. those in experiments without faults."""
    return get_attempted_runs(Dump(spark, data_dir)).select("run_id", "experiment_id")


def run_artifact_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists each run's artifact root URI."""
    return Dump(spark, data_dir).source.runs.select("run_id", "artifact_uri")


def runs_with_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the runs that have artifacts to upload."""
    source = Dump(spark, data_dir).source
    return artifacts.filter_runs_with_files(source.runs, source.artifacts).select(
        "run_id", "experiment_id", "artifact_uri"
    )


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts total runs, deleted runs and runs with artifacts per experiment.

    Returns:
        One row per source experiment: experiment_id, name, total_runs, deleted_runs and runs_with_files (0 if no runs).
    """
    source = Dump(spark, data_dir).source
    runs_with_files = source.artifacts.select(
        "run_id", F.lit(True).alias("has_files")
    ).distinct()
    return sum_per_experiment(
        source.experiments.select("experiment_id", "name"),
        source.runs.join(runs_with_files, "run_id", "left"),
        total_runs=F.lit(1),
        deleted_runs=F.col("lifecycle_stage") == DELETED,
        runs_with_files=F.isnotnull("has_files"),
    )


def run_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates each run's tags, params and latest metric values into one nested record.

    Returns:
        One row per source run: run_id, experiment_id, and tags, params and metrics as key-value arrays sorted by key.
    """
    return nest_runs(Dump(spark, data_dir).source).select(
        "run_id", "experiment_id", *ENTRY_KINDS
    )


def list_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the top-level files and directories of every run.

    Returns:
        run_id, path, is_dir and size (for readable files). Unsafe paths are excluded; hidden paths are included.
    """
    return artifacts.list_paths_at_depth(
        Dump(spark, data_dir).source.artifacts, depth=1
    ).drop("directory")


def list_artifact_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the direct children of every top-level directory.

    Returns:
        run_id, directory, path (relative to the run's artifact root), is_dir and size (for readable files).
    """
    return artifacts.list_paths_at_depth(
        Dump(spark, data_dir).source.artifacts, depth=2
    )


def artifact_manifest(
    spark: SparkSession, data_dir: str, *, destination_root: str = "staging"
) -> DataFrame:
    """Builds the transfer manifest with each file's source, destination and size.

    Returns:
        One row per safe file of a known run: run_id, path, source_uri, destination, directory (run-relative) and size.
    """
    source = Dump(spark, data_dir).source
    return artifacts.build_transfer_manifest(
        source.runs, source.artifacts, destination_root
    )


def artifact_directory_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates artifact sizes by experiment and directory to show where the transfer volume comes from.

    Returns:
        experiment_id, directory ('' for the root), depth, and recursive totals of runs, files and bytes.
    """
    source = Dump(spark, data_dir).source
    return artifacts.compute_directory_sizes(source.runs, source.artifacts)


def duplicate_artifact_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds duplicate artifact content that only needs to be transferred once.

    Returns:
        One row per group of identical non-empty files: sha256, size, files, runs, bytes_saved, and the first_run_id and
        first_path that locate the content.
    """
    return artifacts.find_duplicate_content(Dump(spark, data_dir).source.artifacts)
