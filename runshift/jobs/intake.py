"""Jobs that validate, update and export the source store of a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.functions.documents import parse_document
from runshift.jobs.common import resolve_output_dir
from runshift.model import ENTRY_KINDS, SCHEMAS
from runshift.operators.documents import classify_deliveries
from runshift.operators.experiments import find_name_conflicts
from runshift.operators.inventory import count_keys, count_rows, with_counts
from runshift.operators.readback import stored_rows
from runshift.plans import intake
from runshift.sources.documents import DocumentStore
from runshift.sources.dump import Dump
from runshift.sources.folder import FolderStore


def validate_source_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validates the source before a migration, quarantines invalid records and returns the validation errors.

    Returns:
        One row per record and problem: table_name, run_id, item (the record's key, path or experiment), problem, and
        the number of stored `occurrences`. See `find_problems` for the problem types.
    """
    errors = intake.quarantine_records(
        Dump(spark, data_dir).source, resolve_output_dir(spark, output_dir)
    )
    return errors.withColumn("table_name", F.concat(F.lit("src_"), "table_name"))


def experiment_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds conflicting names that would cause a migration to create near-duplicate experiments.

    Names conflict if they differ only in case, leading or trailing spaces, or Unicode normalization form.

    Returns:
        source_experiment_id, source_name, other_store ('source' or 'target'), other_experiment_id and other_name.
    """
    dump = Dump(spark, data_dir)
    return find_name_conflicts(dump.source.experiments, dump.target.experiments)


def quarantine_run_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantines exported documents that cannot be loaded and records the rejection reason for each.

    Returns:
        delivery_id, reason ('empty', 'malformed', 'no_run_id' or 'unknown_experiment') and the raw body.
    """
    dump = Dump(spark, data_dir)
    classified = classify_deliveries(
        dump.deliveries, dump.source.experiments, dump.source.runs
    )
    return intake.quarantine_deliveries(
        classified, resolve_output_dir(spark, output_dir)
    )


def import_run_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Loads the latest valid snapshot of each exported run into store tables and returns row counts per run.

    The latest snapshot is determined by exported_at, then delivery_id, regardless of arrival order.

    Returns:
        One row per loaded run: run_id, delivery_id, experiment_id, status, start_time, end_time, and counts of tags,
        params and metrics.
    """
    dump = Dump(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    tables, loaded = intake.import_documents(
        dump.deliveries, dump.source.experiments, output_path, dump.source.runs
    )
    runs = loaded.join(
        tables.runs.select(
            "run_id", "experiment_id", "status", "start_time", "end_time"
        ),
        "run_id",
    )
    return with_counts(
        runs, count_rows(tags=tables.tags, params=tables.params, metrics=tables.metrics)
    )


def merge_run_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upserts snapshots exported since the dump into the source and returns the change type of each run.

    A run's latest valid snapshot fully replaces its row, tags and params. Metric histories and files are preserved.

    Returns:
        One row per run after the merge: run_id, change ('inserted', 'replaced' or 'untouched'), experiment_id, status,
        end_time, and counts of tags and params.
    """
    dump = Dump(spark, data_dir)
    tables, changes = intake.merge_documents(
        dump.source, dump.deliveries, resolve_output_dir(spark, output_dir)
    )
    runs = tables.runs.join(changes, "run_id", "left").fillna("untouched", ["change"])
    run_summary = runs.select("run_id", "change", "experiment_id", "status", "end_time")
    return with_counts(run_summary, count_keys(tags=tables.tags, params=tables.params))


def write_file_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Restores the source as a folder store that migrations can read and returns row counts per experiment.

    Returns:
        One row per experiment: experiment_id, name, and row counts for runs, tags, params, metrics and files,
        including duplicates.
    """
    store = FolderStore(spark, resolve_output_dir(spark, output_dir), create=True)
    store.append(**Dump(spark, data_dir).source.open(*SCHEMAS))
    stored = store.read()
    return stored_rows(stored.experiments.select("experiment_id", "name"), stored)


def export_run_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Exports the source as JSON Lines, one document per run, and returns each stored document with its key counts.

    Returns:
        One row per source run: run_id, experiment_id, `document`, and the document's counts of tags, params and
        metrics.
    """
    store = DocumentStore(spark, resolve_output_dir(spark, output_dir), create=True)
    store.append(**Dump(spark, data_dir).source.records())
    parsed = store.read_documents().withColumn(
        "parsed", parse_document(F.col("document"))
    )
    counts = [
        F.size(f"parsed.data.{name}").cast("long").alias(name) for name in ENTRY_KINDS
    ]
    return parsed.select(
        "parsed.info.run_id", "parsed.info.experiment_id", "document", *counts
    )
