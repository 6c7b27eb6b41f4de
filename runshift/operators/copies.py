"""Build the rows to write to a target store for a set of runs.

`source_runs` always refers to the runs being copied. Target run ids are derived from source ids, so child tables only
need to be filtered to those runs, usually at scan time. Deduplication and metric aggregation use keys that distribute
a large run across all tasks. If a join on run_id follows, adaptive query execution splits the skewed run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.paths import join_path
from runshift.model import ACTIVE, Tables
from runshift.operators.artifacts import FILE_KEY, iter_file_batches, filter_safe_paths
from runshift.operators.entries import latest_points, strip_tags, get_tag_values
from runshift.operators.run_filter import RunFilter
from runshift.operators.skew import salted_join
from runshift.policy import Batch, Policy


def unused_batch(batch: Batch, source: Tables, target: Tables) -> Batch:
    """Return the first of `batch`, `ID.2`, `ID.3`, ... whose generated ids do not collide with any in `target`."""
    existing_ids = target.runs.select("run_id").union(
        target.experiments.select("experiment_id")
    )
    candidate, suffix = batch, 1
    while True:
        run_ids = source.runs.select(candidate.run_id("run_id").alias("run_id"))
        generated_ids = run_ids.union(
            source.experiments.select(candidate.experiment_id("name"))
        )
        if not generated_ids.join(existing_ids, "run_id", "left_semi").count():
            return candidate
        suffix += 1
        candidate = replace(batch, id=f"{batch.id}.{suffix}")


def run_map(source_runs: DataFrame, batch: Batch, *carry: Column | str) -> DataFrame:
    """Return the source_run_id to target_run_id mapping, plus the `carry` columns."""
    return source_runs.select(
        F.col("run_id").alias("source_run_id"),
        batch.run_id("run_id").alias("target_run_id"),
        *carry,
    )


def target_start_time(policy: Policy, batch: Batch) -> Column:
    """Return the target run's start time. Unless history is kept, a null or dropped one becomes the migration time."""
    if policy.keep_history:
        return F.col("start_time")
    migration_time = F.lit(batch.time_ms).cast("long")
    return (
        F.coalesce("start_time", migration_time)
        if policy.keep_start_time
        else migration_time
    )


def target_artifact_uri(batch: Batch) -> Column:
    """Return the target artifact root URI for a run assigned to a target experiment."""
    return join_path("target_location", batch.run_id("run_id"), F.lit("artifacts"))


def copy_runs(
    source_runs: DataFrame, policy: Policy, batch: Batch, *carry: Column | str
) -> DataFrame:
    """Build target rows for assigned runs, plus the `carry` columns. Status is preserved even for unfinished runs."""
    return source_runs.select(
        batch.run_id("run_id").alias("run_id"),
        F.col("target_experiment_id").alias("experiment_id"),
        "status",
        target_start_time(policy, batch).alias("start_time"),
        (F.col("end_time") if policy.keep_history else F.lit(None).cast("long")).alias(
            "end_time"
        ),
        (F.col("lifecycle_stage") if policy.keep_history else F.lit(ACTIVE)).alias(
            "lifecycle_stage"
        ),
        target_artifact_uri(batch).alias("artifact_uri"),
        *carry,
    )


def copy_tags(
    tags: DataFrame,
    source_runs: DataFrame,
    policy: Policy,
    batch: Batch,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Return the deduplicated tags that `policy` keeps, with target run ids.

    A relinked parent tag points to the parent's target run. It is kept only if the parent is a different run in
    `parents`, which defaults to `source_runs`. Pass `parents` if the batch has already copied other runs.
    """
    run_filter = RunFilter(source_runs)
    copied_tags = run_filter.distinct_entries(strip_tags(tags, policy.uncopied_tags))
    if policy.relink_parents:
        links = get_tag_values(tags, policy.parent_tag, "parent_id").where(
            "parent_id NOT IN (run_id, '')"
        )
        parent_ids = (source_runs if parents is None else parents).select(
            F.col("run_id").alias("parent_id")
        )
        relinked = salted_join(
            run_filter.members(links),
            parent_ids,
            "parent_id",
            "left_semi",
            spread_by="run_id",
        )
        tag_columns = [
            F.lit(policy.parent_tag).alias("key"),
            batch.run_id("parent_id").alias("value"),
        ]
        copied_tags = copied_tags.unionByName(relinked.select("run_id", *tag_columns))
    return _with_target_run_ids(copied_tags, batch)


def copy_params(params: DataFrame, source_runs: DataFrame, batch: Batch) -> DataFrame:
    """Return the deduplicated params with target run ids. Keys and values are unchanged."""
    return _with_target_run_ids(RunFilter(source_runs).distinct_entries(params), batch)


def copy_metrics(
    metrics: DataFrame, source_runs: DataFrame, policy: Policy, batch: Batch
) -> DataFrame:
    """Return all distinct points if history is kept, otherwise each key's latest value at step 0 and the batch time."""
    if policy.keep_history:
        return _with_target_run_ids(
            RunFilter(source_runs).members(metrics, _deduplicate), batch
        )
    overrides = {
        "step": F.lit(0).cast("long"),
        "logged_time": F.lit(batch.time_ms).cast("long"),
    }
    return _with_target_run_ids(
        RunFilter(source_runs).members(metrics, latest_points).withColumns(overrides),
        batch,
    )


def copy_artifacts(
    artifacts: DataFrame, source_runs: DataFrame, batch: Batch
) -> Iterator[DataFrame]:
    """Yield the deduplicated files with content and target run ids, batched by `iter_file_batches`."""
    return (
        _with_target_run_ids(files, batch)
        for files in iter_file_batches(artifacts, source_runs)
    )


def resolve_file_locations(
    artifacts: DataFrame, assigned: DataFrame, batch: Batch, *carry: Column | str
) -> DataFrame:
    """Return run_id, path, source_uri, target_uri and `carry` per safe path of the assigned runs. Reads no content."""
    files = (
        filter_safe_paths(artifacts)
        .select(*FILE_KEY)
        .distinct()
        .join(assigned, "run_id")
    )
    source_uri, target_uri = [
        join_path(root, "path") for root in ("artifact_uri", target_artifact_uri(batch))
    ]
    return files.select(
        *FILE_KEY,
        source_uri.alias("source_uri"),
        target_uri.alias("target_uri"),
        *carry,
    )


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _with_target_run_ids(rows: DataFrame, batch: Batch) -> DataFrame:
    return rows.withColumn("run_id", batch.run_id("run_id"))
