"""Repair runs copied by earlier migrations.

Each repair reads the target's nested runs and writes a new version to `runs` under `output_dir`. The previous version
is not modified, so the result can be reviewed before it is promoted. Repairs are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.references import replace_reference_run_id, referenced_run
from runshift.model import ENTRY_KINDS, NESTED_RUNS_SCHEMA, Tables
from runshift.operators.artifacts import (
    FILE_KEY,
    find_invalid_files,
    get_file_checksums,
    filter_valid_files,
)
from runshift.operators.entries import (
    collect_entry_lists,
    list_or_empty,
    unnest_entries,
    unnest_files,
)
from runshift.operators.inventory import count_rows, with_counts
from runshift.operators.ledger import (
    select_run_ids_as,
    build_ledger_entries,
    get_latest_live_copies,
)
from runshift.operators.matching import find_resumable_copies, find_redundant_copies
from runshift.operators.run_filter import RunFilter
from runshift.operators.skew import salted_join
from runshift.operators.verification import PAIR_KEY, align_entries, align_files
from runshift.policy import STORE_TAGS, TOLERANT, Batch, Policy
from runshift.workspace import stage, write_table, write_tables

_LIST_COLUMNS = (*ENTRY_KINDS, "files")


@dataclass(frozen=True)
class RepairResult:
    """The repaired target `runs`, a report of the `changes`, and the new `ledger` if the repair updates it."""

    runs: DataFrame
    changes: DataFrame
    ledger: DataFrame | None = None


def sync_copies(
    source: Tables,
    target_runs: DataFrame,
    ledger: DataFrame,
    output_dir: str,
    dropped_tags: Sequence[str] = STORE_TAGS,
) -> RepairResult:
    """Upsert each source run's status, tags, params and latest metric values into its latest live copy.

    For each copy, `changes` reports whether the status changed and how many keys were inserted, updated, unchanged or
    kept (present only in the target).
    """
    pairs = stage(
        get_latest_live_copies(ledger, target_runs)
        .join(
            source.runs.select(F.col("run_id").alias("source_run_id"), "status"),
            "source_run_id",
        )
        .join(
            target_runs.select(
                F.col("run_id").alias("target_run_id"), F.col("status").alias("was")
            ),
            "target_run_id",
        )
    )
    change_type = (
        F.when(F.isnull("target"), "inserted")
        .when(F.isnull("source"), "kept")
        .when(F.col("source") == F.col("target"), "unchanged")
        .otherwise("updated")
    )
    change_types = ["inserted", "updated", "unchanged", "kept"]
    merged_entries = (
        align_entries(source, unnest_entries(target_runs), pairs, dropped_tags)
        .withColumns({"effect": change_type, "value": F.coalesce("source", "target")})
        .select("target_run_id", "effect", "kind", "key", "value.*")
        .groupBy("target_run_id")
        .agg(
            *collect_entry_lists(),
            *[F.count_if(F.col("effect") == name).alias(name) for name in change_types],
        )
    )
    merged = stage(
        pairs.join(merged_entries, "target_run_id", "left").fillna(0, change_types)
    )
    updates = {
        name: F.coalesce(f"update.{name}", name) for name in ("status", *ENTRY_KINDS)
    }
    runs = _apply_updates(
        target_runs,
        merged.select("target_run_id", F.struct(*updates).alias("update")),
        updates,
    )
    status_changed = (~F.col("status").eqNullSafe(F.col("was"))).alias("status_changed")
    changes = merged.select(
        "source_run_id", "target_run_id", status_changed, *change_types
    )
    return RepairResult(write_table(runs, f"{output_dir}/runs"), changes)


def sync_statuses(
    source_runs: DataFrame, target_runs: DataFrame, ledger: DataFrame, output_dir: str
) -> RepairResult:
    """Update every live copy to its source run's current status, e.g. when a run finished after it was copied.

    No entries are read. `changes` lists the updated copies with their `old_status` and new `status`.
    """
    source_statuses = source_runs.select(
        F.col("run_id").alias("source_run_id"), "status"
    )
    target_statuses = target_runs.select(
        F.col("run_id").alias("target_run_id"), F.col("status").alias("old_status")
    )
    changes = stage(
        salted_join(
            ledger.select(*PAIR_KEY).distinct(),
            source_statuses,
            "source_run_id",
            spread_by="target_run_id",
        )
        .join(target_statuses, "target_run_id")
        .where(~F.col("status").eqNullSafe(F.col("old_status")))
        .select(*PAIR_KEY, "old_status", "status")
    )
    updates = changes.select("target_run_id", F.struct("status").alias("update"))
    runs = _apply_updates(target_runs, updates, {"status": F.col("update.status")})
    return RepairResult(write_table(runs, f"{output_dir}/runs"), changes)


def backfill_files(
    source: Tables, target_runs: DataFrame, ledger: DataFrame, output_dir: str
) -> RepairResult:
    """Backfill each latest live copy with valid source files that are missing ('added') or differ ('replaced').

    File contents are written to `artifacts` before the listings that reference them. An invalid file does not block
    the others.
    """
    source_ids = select_run_ids_as(source.runs, "source_run_id")
    pairs = stage(
        get_latest_live_copies(ledger, target_runs).join(
            source_ids, "source_run_id", "left_semi"
        )
    )
    files = RunFilter(pairs, "source_run_id").passing(
        filter_valid_files(source.artifacts)
    )
    action = F.when(F.isnull("target"), "added").otherwise("replaced").alias("action")
    changes = stage(
        align_files(get_file_checksums(files), unnest_files(target_runs), pairs)
        .where(F.isnotnull("source") & ~F.col("source").eqNullSafe(F.col("target")))
        .select("target_run_id", "path", "source_run_id", action, "source.*")
    )
    _write_artifacts(source.artifacts, changes, output_dir)
    runs = _upsert_list_elements(
        target_runs, "files", changes.withColumnRenamed("target_run_id", "run_id")
    )
    return RepairResult(write_table(runs, f"{output_dir}/runs"), changes)


def finish_copies(
    source: Tables,
    target_experiments: DataFrame,
    target_runs: DataFrame,
    ledger: DataFrame,
    output_dir: str,
    batch: Batch,
    dropped_tags: Sequence[str] = STORE_TAGS,
) -> RepairResult:
    """Complete the copies from `find_resumable_copies` and write a new `ledger` that records them under `batch`.

    Missing keys and paths are added; run IDs and existing values are preserved. No files are added to a copy if any of
    its source files is invalid. File contents are written first, to `artifacts`, then the runs with their arrays and
    source status, and finally the ledger. This order ensures that a partial copy is never considered complete.

    `changes` reports each copy's stored status and the number of tags, params, metrics, files and bytes added.
    """
    pairs = stage(
        find_resumable_copies(source, target_experiments, target_runs, ledger)
    )
    artifacts = RunFilter(pairs, "source_run_id").passing(source.artifacts)
    invalid_file_runs = select_run_ids_as(
        find_invalid_files(artifacts), "source_run_id"
    ).distinct()
    valid_pairs = stage(
        salted_join(
            pairs,
            invalid_file_runs,
            "source_run_id",
            "left_anti",
            spread_by="target_run_id",
        )
    )
    missing_files = align_files(
        get_file_checksums(artifacts), unnest_files(target_runs), valid_pairs
    ).where("target IS NULL")
    files = stage(missing_files.select(*PAIR_KEY, "path", "source.*"))
    stored_files = _write_artifacts(source.artifacts, files, output_dir)

    entries = align_entries(
        source, unnest_entries(target_runs), pairs, dropped_tags
    ).where("target IS NULL")
    entry_lists = (
        entries.select("target_run_id", "kind", "key", "source.*")
        .groupBy("target_run_id")
        .agg(*collect_entry_lists())
    )
    file_list = F.sort_array(
        F.collect_list(F.struct("path", "size", "checksum"))
    ).alias("files")
    statuses = source.runs.select(F.col("run_id").alias("source_run_id"), "status")
    additions = stage(
        salted_join(pairs, statuses, "source_run_id", spread_by="target_run_id")
        .join(entry_lists, "target_run_id", "left")
        .join(files.groupBy("target_run_id").agg(file_list), "target_run_id", "left")
        .select("target_run_id", F.struct("status", *_LIST_COLUMNS).alias("update"))
    )
    merged_lists = {
        name: F.coalesce(F.concat(list_or_empty(name), f"update.{name}"), name)
        for name in _LIST_COLUMNS
    }
    runs = _apply_updates(
        target_runs, additions, {**merged_lists, "status": F.col("update.status")}
    )
    runs = write_table(runs, f"{output_dir}/runs")
    updated_ledger = write_table(
        ledger.unionByName(build_ledger_entries(pairs, batch)), f"{output_dir}/ledger"
    )
    return RepairResult(
        runs,
        _summarize_additions(pairs, target_runs, runs, stored_files),
        updated_ledger,
    )


def rewrite_references(
    target_runs: DataFrame, ledger: DataFrame, output_dir: str
) -> RepairResult:
    """Rewrite params that reference a source run to reference its latest live copy, if one exists.

    `changes` lists every reference, whether `resolved` or not, with its old and new value.
    """
    params = target_runs.select("run_id", F.inline("params"))
    references = params.withColumn(
        "source_run_id", referenced_run(F.col("value"))
    ).where("source_run_id IS NOT NULL")
    copies = get_latest_live_copies(ledger, target_runs)
    changes = stage(
        salted_join(
            references, copies, "source_run_id", "left", spread_by="run_id"
        ).select(
            "run_id",
            "key",
            F.col("value").alias("old_value"),
            F.isnotnull("target_run_id").alias("resolved"),
            F.coalesce(
                replace_reference_run_id(F.col("value"), F.col("target_run_id")),
                "value",
            ).alias("new_value"),
        )
    )
    runs = _upsert_list_elements(
        target_runs,
        "params",
        changes.where("resolved").withColumnRenamed("new_value", "value"),
    )
    return RepairResult(write_table(runs, f"{output_dir}/runs"), changes)


def roll_back(
    target_runs: DataFrame, ledger: DataFrame, batch_id: str, output_dir: str
) -> RepairResult:
    """Remove the runs recorded in the ledger for a batch and write a new `ledger` without that batch.

    For each experiment, `changes` reports the runs, entries and listed bytes removed, and the remaining run count.
    """
    in_batch = F.col("batch_id") == batch_id
    rollback_ids = (
        ledger.where(in_batch).select(F.col("target_run_id").alias("run_id")).distinct()
    )
    remaining = {
        "runs": RunFilter(rollback_ids).others(target_runs),
        "ledger": ledger.where(~in_batch),
    }
    is_removed = F.isnotnull("undone")
    entry_count = sum(F.size(list_or_empty(name)) for name in ENTRY_KINDS)
    file_sizes = F.array_compact(list_or_empty("files")["size"])
    listed_bytes = F.aggregate(
        file_sizes, F.lit(0).cast("long"), lambda total, size: total + size
    )
    changes = (
        target_runs.select(
            "run_id",
            "experiment_id",
            entry_count.alias("entries"),
            listed_bytes.alias("bytes"),
        )
        .join(rollback_ids.withColumn("undone", F.lit(True)), "run_id", "left")
        .groupBy("experiment_id")
        .agg(
            F.count_if(is_removed).alias("runs_removed"),
            F.count_if(~is_removed).alias("runs_left"),
            F.sum(F.when(is_removed, F.col("entries")).otherwise(0)).alias(
                "entries_removed"
            ),
            F.sum(F.when(is_removed, F.col("bytes")).otherwise(0)).alias("bytes_freed"),
        )
    )
    return RepairResult(
        changes=changes, **write_tables(ledger.sparkSession, remaining, output_dir)
    )


def prune_copies(
    target_runs: DataFrame,
    ledger: DataFrame,
    output_dir: str,
    policy: Policy = TOLERANT,
) -> RepairResult:
    """Remove the copies found by `find_redundant_copies` from the runs and `ledger`, and report them as `changes`."""
    redundant = stage(find_redundant_copies(target_runs, ledger, policy))
    remaining = {
        "runs": RunFilter(redundant, "target_run_id").others(target_runs),
        "ledger": ledger.join(redundant, "target_run_id", "left_anti"),
    }
    return RepairResult(
        changes=redundant, **write_tables(ledger.sparkSession, remaining, output_dir)
    )


def _write_artifacts(
    artifacts: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Look up each file's content by source_run_id and path, and write it to `artifacts` under its target_run_id."""
    files_to_copy = files.select(
        F.col("source_run_id").alias("run_id"), "path", "target_run_id"
    )
    contents = RunFilter(files_to_copy).passing(artifacts).dropDuplicates(FILE_KEY)
    uploads = salted_join(files_to_copy, contents, FILE_KEY, spread_by="target_run_id")
    uploads = uploads.select(F.col("target_run_id").alias("run_id"), "path", "content")
    return write_table(uploads, f"{output_dir}/artifacts")


def _summarize_additions(
    pairs: DataFrame, before: DataFrame, after: DataFrame, stored_files: DataFrame
) -> DataFrame:
    """Return each pair with its copy's status `after` a repair and the counts added, based on the persisted tables."""
    target_filter = RunFilter(pairs, "target_run_id")

    def get_list_sizes(runs: DataFrame, alias: str, *extra_cols: str) -> DataFrame:
        sizes = F.struct(
            *[
                F.size(list_or_empty(name)).cast("long").alias(name)
                for name in _LIST_COLUMNS
            ]
        )
        return target_filter.passing(
            runs.select("run_id", sizes.alias(alias), *extra_cols)
        )

    joined = pairs.withColumn("run_id", F.col("target_run_id")).join(
        get_list_sizes(before, "before"), "run_id"
    )
    joined = joined.join(get_list_sizes(after, "after", "status"), "run_id")
    added_counts = [
        (F.col("after")[name] - F.col("before")[name]).alias(f"{name}_added")
        for name in _LIST_COLUMNS
    ]
    summary = with_counts(joined, count_rows(files=stored_files))
    return summary.select(
        *PAIR_KEY, "status", *added_counts, F.col("bytes").alias("bytes_added")
    )


def _apply_updates(
    target_runs: DataFrame, updates: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Apply the `columns` expressions to target runs that have an `update`, leaving other runs unchanged."""
    joined = target_runs.join(
        updates.withColumnRenamed("target_run_id", "run_id"), "run_id", "left"
    )
    updated_cols = {
        name: F.when(F.isnull("update"), F.col(name)).otherwise(value)
        for name, value in columns.items()
    }
    return joined.withColumns(updated_cols).select(*target_runs.columns)


def _upsert_list_elements(
    target_runs: DataFrame, col_name: str, elements: DataFrame
) -> DataFrame:
    """Upsert `elements` into the array column `col_name` of `target_runs`, matching on key or path."""
    fields = NESTED_RUNS_SCHEMA[col_name].dataType.elementType.names
    existing = (
        RunFilter(elements)
        .members(target_runs.select("run_id", col_name))
        .select("run_id", F.inline(col_name))
    )
    updates = (
        existing.join(elements, ["run_id", fields[0]], "left_anti")
        .unionByName(elements.select("run_id", *fields))
        .groupBy(F.col("run_id").alias("target_run_id"))
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("update"))
    )
    return _apply_updates(target_runs, updates, {col_name: F.col("update")})
