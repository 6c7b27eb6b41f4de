"""Select the experiments and runs to migrate. Soft-deleted records are treated like any other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runshift.operators.entries import latest_points
from runshift.operators.skew import salted_join


def select_experiments(
    experiments: DataFrame,
    *,
    all_experiments: bool = False,
    experiment_id: str | None = None,
    experiment_name: str | None = None,
) -> DataFrame:
    """Filter experiments by the first selector provided: all, then id, then name. Empty strings count as unset.

    Raises:
        ValueError: If no selector is provided, or no experiment matches the id or name.
    """
    if all_experiments:
        return experiments
    if experiment_id:
        return experiment_by_id(experiments, experiment_id)
    if experiment_name:
        return experiment_by_name(experiments, experiment_name)
    raise ValueError(
        "Choose what to migrate: all experiments, an experiment id or an experiment name"
    )


def experiment_by_id(experiments: DataFrame, experiment_id: str) -> DataFrame:
    """Return the experiment with this id, compared as a string. Raise ValueError if not found."""
    return _require_experiments(experiments, "experiment_id", experiment_id)


def experiment_by_name(experiments: DataFrame, name: str) -> DataFrame:
    """Return the experiment with exactly this name, even if soft-deleted. Raise ValueError if not found."""
    return _require_experiments(experiments, "name", name)


def exclude_failed_experiments(
    experiments: DataFrame, experiment_faults: DataFrame
) -> DataFrame:
    """Drop experiments that have faults so the rest can still be migrated."""
    return experiments.join(
        experiment_faults.select("experiment_id").distinct(),
        "experiment_id",
        "left_anti",
    )


def filter_runs_by_experiments(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the runs that belong to any of `experiments`."""
    matched = salted_join(
        runs,
        experiments.select("experiment_id"),
        "experiment_id",
        "left_semi",
        spread_by="run_id",
    )
    return matched.select(*runs.columns)


def filter_runs_with_entry(
    runs: DataFrame, entries: DataFrame, key: str, value: str
) -> DataFrame:
    """Return the runs whose tag or param `key` equals `value`."""
    return runs.join(
        _get_run_ids_with_entry(entries, key, value), "run_id", "left_semi"
    )


def filter_runs_without_entry(
    runs: DataFrame, entries: DataFrame, key: str, value: str
) -> DataFrame:
    """Return the runs whose tag or param `key` is missing, null or not equal to `value`."""
    return runs.join(
        _get_run_ids_with_entry(entries, key, value), "run_id", "left_anti"
    )


def with_latest_metric(
    runs: DataFrame, metrics: DataFrame, key: str, column: str
) -> DataFrame:
    """Return the runs that logged the metric `key`, with its latest value as `column`."""
    latest = latest_points(metrics.where(F.col("key") == key))
    return runs.join(latest.select("run_id", F.col("value").alias(column)), "run_id")


def get_top_runs(runs: DataFrame, order: Column | str, count: int) -> DataFrame:
    """Return the top `count` runs per experiment by `order`, then run_id, with their 1-based rank as `place`.

    Spark applies the limit before the shuffle, so a large experiment shuffles only `count` rows per input task.
    """
    rank = F.row_number().over(
        Window.partitionBy("experiment_id").orderBy(order, "run_id")
    )
    return runs.withColumn("place", rank).where(F.col("place") <= count)


def _require_experiments(experiments: DataFrame, column: str, value: str) -> DataFrame:
    matched = experiments.where(F.col(column) == str(value))
    if matched.isEmpty():
        raise ValueError(f"The store has no experiment whose {column} is {value!r}")
    return matched


def _get_run_ids_with_entry(entries: DataFrame, key: str, value: str) -> DataFrame:
    return (
        entries.where((F.col("key") == key) & (F.col("value") == value))
        .select("run_id")
        .distinct()
    )
