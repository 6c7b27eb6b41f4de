"""Jobs that profile a dump before migration and split the workload into waves and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runshift.operators import sizing, sketches
from runshift.sources.dump import Dump


def plan_migration_waves(
    spark: SparkSession, data_dir: str, *, waves: int = 8
) -> DataFrame:
    """Assigns experiments to waves with balanced workloads, for separate maintenance windows.

    Each experiment belongs to one wave. Any two waves differ by at most the workload of the largest experiment.

    Returns:
        One row per source experiment: experiment_id, estimated `work` and 1-based `wave`.
    """
    return sizing.assign_waves(
        sizing.estimate_experiment_work(Dump(spark, data_dir).source), waves
    )


def plan_staging_bundles(
    spark: SparkSession, data_dir: str, *, bundle_bytes: int = 1_000_000
) -> DataFrame:
    """Splits the file transfer into bundles, newest runs first, to limit staging storage.

    Returns:
        One row per run with files: run_id, `bytes`, bytes_before (total of the preceding runs) and 0-based `bundle`.
    """
    source = Dump(spark, data_dir).source
    return sizing.assign_staging_bundles(source.runs, source.artifacts, bundle_bytes)


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles tag and param keys to identify keys to drop and values that exceed a target's length limits.

    Returns:
        One row per kind and key: approx_runs and approx_values (distinct counts accurate to a few percent) and
        longest_value (the exact maximum value length).
    """
    source = Dump(spark, data_dir).source
    return sketches.profile_keys(source.tags, source.params)


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates file size quantiles for each experiment.

    Returns:
        One row per experiment with readable files: experiment_id, files, p50, p90, p99 and the exact `largest` size.
    """
    source = Dump(spark, data_dir).source
    return sketches.estimate_file_size_quantiles(source.runs, source.artifacts)


def approx_heavy_runs(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Finds heavy-hitter runs, whose large metric histories dominate the cost of a full-history copy.

    Returns:
        run_id and approx_points. Includes every run with at least `share` of all metric points, and excludes every
        run below half that threshold.
    """
    return sketches.find_heavy_hitter_runs(Dump(spark, data_dir).source.metrics, share)


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates the overlap between source and target runs from a sketch of each store.

    Runs are keyed by experiment name and start time.

    Returns:
        One row of estimated distinct key counts: in_source, in_target, in_either and in_both.
    """
    dump = Dump(spark, data_dir)
    source, target = [
        sketches.build_store_sketch(store.experiments, store.runs)
        for store in (dump.source, dump.target)
    ]
    return sketches.estimate_store_overlap(source, target)
