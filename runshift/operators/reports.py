"""Report tables for completed migrations and dry runs.

`experiments` have source_experiment_id and experiment_name, as in an experiment map. `outcomes` are source runs with
the columns added by `with_outcomes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.paths import is_unsafe_path
from runshift.model import DELETED, Tables
from runshift.operators.entries import get_removed_tags, strip_tags
from runshift.operators.inventory import count_keys, sum_per_experiment, with_counts
from runshift.operators.outcomes import with_first_faults
from runshift.operators.skew import salted_join
from runshift.policy import Policy

RUN_COUNTS = ("total_runs", "successful_runs", "failed_runs")


def as_source_experiments(experiments: DataFrame) -> DataFrame:
    """Rename the columns of a store's experiments table to match the report schema."""
    return experiments.withColumnsRenamed(
        {"experiment_id": "source_experiment_id", "name": "experiment_name"}
    )


def with_run_counts(
    experiments: DataFrame, outcomes: DataFrame, **measures: Column | str
) -> DataFrame:
    """Add total_runs, successful_runs, failed_runs and the sum of each extra measure, or zeros if there are no runs."""
    return sum_per_experiment(
        experiments.withColumn("experiment_id", F.col("source_experiment_id")),
        outcomes,
        total_runs=F.lit(1),
        successful_runs="ok",
        failed_runs=~F.col("ok"),
        **measures,
    ).drop("experiment_id")


def results_table(experiment_map: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per migrated experiment, with its target experiment and run counts."""
    migrated = experiment_map.select(
        "source_experiment_id", "experiment_name", "created", "target_experiment_id"
    )
    return with_run_counts(migrated, outcomes)


def summary_line() -> Column:
    """Format an experiment's run counts as a human-readable summary."""
    return F.concat(
        "successful_runs", F.lit("/"), "total_runs", F.lit(" successful")
    ).alias("summary")


def failed_runs(experiments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per failed run in `experiments`, with the failed stage and its error."""
    failed = outcomes.where("NOT ok").select(
        F.col("run_id").alias("failed_run_id"),
        F.col("experiment_id").alias("source_experiment_id"),
        F.col("failed_stage").alias("stage"),
        "error",
    )
    name_lookup = experiments.select("source_experiment_id", "experiment_name")
    joined = salted_join(
        failed, name_lookup, "source_experiment_id", spread_by="failed_run_id"
    )
    return joined.select(
        "failed_run_id", "experiment_name", "source_experiment_id", "stage", "error"
    )


def with_failed_run_ids(experiments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `failed_run_ids`, a sorted array of each experiment's failed run ids.

    Each array must fit in one row, so this is meant for human-readable reports. Migrations output `failed_runs`, which
    has no such limit.
    """
    failed_ids = (
        outcomes.where("NOT ok")
        .groupBy(F.col("experiment_id").alias("source_experiment_id"))
        .agg(F.sort_array(F.collect_list("run_id")).alias("failed_run_ids"))
    )
    joined = experiments.join(failed_ids, "source_experiment_id", "left")
    return joined.withColumn(
        "failed_run_ids", F.coalesce("failed_run_ids", F.array().cast("array<string>"))
    )


def failed_experiments(
    selected: DataFrame,
    runs: DataFrame,
    faults: DataFrame | None,
    target_errors: DataFrame | None = None,
) -> DataFrame:
    """Return one row per failed experiment in `selected`, with its sorted, distinct `errors` and runs_left_behind.

    A fault with a null error still fails its experiment, but is omitted from `errors`.

    Args:
        faults: Errors known before the migration, keyed by experiment_id.
        target_errors: Errors returned by the target, keyed by experiment_name.
    """
    experiments = selected.select(
        "experiment_id", F.col("name").alias("experiment_name")
    )
    failed = experiments.limit(0).withColumn("error", F.lit(None).cast("string"))
    for errors, join_key in (
        (faults, "experiment_id"),
        (target_errors, "experiment_name"),
    ):
        if errors is not None:
            failed = failed.unionByName(
                experiments.join(errors.select(join_key, "error").distinct(), join_key)
            )
    aggregated = failed.groupBy(*experiments.columns).agg(
        F.sort_array(F.collect_set("error")).alias("errors")
    )
    return as_source_experiments(
        sum_per_experiment(aggregated, runs, runs_left_behind=F.lit(1))
    )


def runs_with_lost_files(
    experiments: DataFrame, outcomes: DataFrame, files: DataFrame, faults: DataFrame
) -> DataFrame:
    """Return one row per run migrated without its files, with the cause and the number of files and bytes lost.

    The `cause` is the first that applies of 'unsafe', 'unreadable' and 'fault'. For the first two, `path` is the
    smallest offending path. The `error` comes from the run's first logged file fault. If there is no such fault and no
    offending path, it falls back to the error raised during the copy.

    Args:
        outcomes: Only the outcomes where files_lost is true.
        files: Distinct run_id, path and size rows covering at least those runs. Unreadable files have a null size.
        faults: Faults logged before the migration.
    """
    file_stats = files.groupBy("run_id").agg(
        F.min(F.when(is_unsafe_path("path"), F.col("path"))).alias("unsafe"),
        F.min(F.when(F.isnull("size"), F.col("path"))).alias("unreadable"),
        F.count("*").alias("files"),
        F.sum("size").alias("bytes"),
    )
    runs = outcomes.select(
        "run_id", F.col("experiment_id").alias("source_experiment_id"), "file_error"
    )
    name_lookup = experiments.select("source_experiment_id", "experiment_name")
    joined = salted_join(
        runs, name_lookup, "source_experiment_id", "left", spread_by="run_id"
    )
    cause = (
        F.when(F.isnotnull("unsafe"), "unsafe")
        .when(F.isnotnull("unreadable"), "unreadable")
        .otherwise("fault")
    )
    path = F.coalesce("unsafe", "unreadable")
    error = F.when(F.isnotnull("file_fault"), F.col("file_fault.error")).when(
        path.isNull(), F.col("file_error")
    )
    enriched = with_first_faults(joined, faults).join(file_stats, "run_id", "left")
    return enriched.select(
        F.col("run_id").alias("source_run_id"),
        *name_lookup.columns,
        cause.alias("cause"),
        path.alias("path"),
        error.alias("error"),
        *[
            F.coalesce(name, F.lit(0)).alias(f"{name}_lost")
            for name in ("files", "bytes")
        ],
    )


def compute_job_totals(selected: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate the selected experiments and the migrated experiments' run counts into one summary row."""
    counts = selected.select(F.lit(1).alias("experiments_selected")).unionByName(
        results.select(F.lit(1).alias("experiments_migrated"), *RUN_COUNTS),
        allowMissingColumns=True,
    )
    totals = counts.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns]
    )
    job_status = (
        F.when(F.col("experiments_migrated") == 0, "no_results")
        .when(F.col("failed_runs") > 0, "some_failed")
        .otherwise("all_succeeded")
    )
    return totals.withColumn("verdict", job_status)


def dry_run(
    source: Tables,
    target_experiments: DataFrame,
    experiment_faults: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Return the planned action (skip, reuse or create) and the data volume to copy for each source experiment."""
    faulted = experiment_faults.select(
        "experiment_id", F.lit(True).alias("faulted")
    ).distinct()
    matched = target_experiments.select("name", F.lit(True).alias("matched")).distinct()
    action = (
        F.when(F.col("faulted"), "skip")
        .when(F.col("matched"), "reuse")
        .otherwise("create")
    )
    planned = source.experiments.join(faulted, "experiment_id", "left").join(
        matched, "name", "left"
    )

    tags = strip_tags(source.tags, policy.dropped_tags)
    counts = count_keys(
        tags=tags, params=source.params, metrics=source.metrics, files=source.artifacts
    )
    measures = {
        "runs": F.lit(1),
        **{name: name for name in ("tags", "params", "metrics", "files", "bytes")},
    }
    totals = sum_per_experiment(planned, with_counts(source.runs, counts), **measures)
    return as_source_experiments(totals).select(
        "source_experiment_id",
        "experiment_name",
        action.alias("action"),
        *[
            F.when(F.col("faulted"), 0).otherwise(F.col(name)).alias(name)
            for name in measures
        ],
    )


def build_loss_report(source: Tables, outcomes: DataFrame, policy: Policy) -> DataFrame:
    """Summarize, per experiment, the data that successfully copied runs lose when history is not preserved."""
    older_points = (
        source.metrics.distinct()
        .groupBy("run_id", "key")
        .count()
        .groupBy("run_id")
        .agg(F.sum(F.col("count") - 1).alias("older_points"))
    )
    counts = count_keys(
        tags=get_removed_tags(source.tags, policy.dropped_tags), files=source.artifacts
    )
    return (
        with_counts(with_counts(outcomes.where("ok"), older_points), counts)
        .groupBy(F.col("experiment_id").alias("source_experiment_id"))
        .agg(
            F.count("*").alias("copied_runs"),
            F.sum("older_points").alias("points_lost"),
            F.count("end_time").alias("end_times_lost"),
            F.sum("tags").alias("tags_lost"),
            F.count_if(F.col("lifecycle_stage") == DELETED).alias("runs_undeleted"),
            F.sum(F.when(F.col("files_lost"), F.col("files")).otherwise(0)).alias(
                "files_lost"
            ),
        )
    )
