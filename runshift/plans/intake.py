"""Prepare a source by ingesting exported run documents and quarantining invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.model import Tables
from runshift.operators.documents import (
    classify_deliveries,
    get_latest_snapshots,
    get_rejected_deliveries,
    get_valid_snapshots,
)
from runshift.operators.entries import flatten_runs
from runshift.operators.run_filter import RunFilter
from runshift.operators.validation import ITEM_COLUMNS, find_problems, get_invalid_rows
from runshift.workspace import run_concurrently, stage, write_table, write_tables


def quarantine_deliveries(classified: DataFrame, output_dir: str) -> DataFrame:
    """Write invalid deliveries, with their rejection reason and raw text, to `quarantine` under `output_dir`."""
    return write_table(get_rejected_deliveries(classified), f"{output_dir}/quarantine")


def load_snapshots(
    deliveries: DataFrame,
    experiments: DataFrame,
    output_dir: str,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Return the latest valid snapshot of each run in nested format, and quarantine invalid deliveries."""
    classified = stage(classify_deliveries(deliveries, experiments, runs))
    snapshots, _ = run_concurrently(
        deliveries.sparkSession,
        lambda: stage(get_latest_snapshots(get_valid_snapshots(classified))),
        lambda: quarantine_deliveries(classified, output_dir),
    )
    return snapshots


def import_documents(
    deliveries: DataFrame,
    experiments: DataFrame,
    output_dir: str,
    runs: DataFrame | None = None,
) -> tuple[Tables, DataFrame]:
    """Create a folder store in `output_dir` from the latest valid snapshot of each delivered run.

    Returns:
        The store's tables, and the run_id and delivery_id of each loaded snapshot.
    """
    spark = deliveries.sparkSession
    snapshots = load_snapshots(deliveries, experiments, output_dir, runs)
    stored = write_tables(
        spark, {"experiments": experiments, **flatten_runs(snapshots)}, output_dir
    )
    return Tables.of(spark, **stored), snapshots.select("run_id", "delivery_id")


def merge_documents(
    source: Tables, deliveries: DataFrame, output_dir: str
) -> tuple[Tables, DataFrame]:
    """Upsert each delivered run's latest valid snapshot, and write the merged runs, tags and params to `output_dir`.

    Matching runs are fully replaced. Metric histories and files are unchanged, since snapshots contain neither.

    Returns:
        The merged store's tables, and the run_id and `change` ('inserted' or 'replaced') of each delivered run.
    """
    snapshots = load_snapshots(deliveries, source.experiments, output_dir, source.runs)
    incoming_ids = snapshots.select("run_id")
    updates = flatten_runs(snapshots)
    run_filter = RunFilter(incoming_ids)
    merged = {
        name: run_filter.others(source[name]).unionByName(updates[name])
        for name in ("runs", "tags", "params")
    }
    existing_runs = source.runs.select("run_id", F.lit("replaced").alias("change"))
    changes = incoming_ids.join(existing_runs, "run_id", "left").fillna(
        "inserted", ["change"]
    )
    return (
        source.replace(**write_tables(deliveries.sparkSession, merged, output_dir)),
        changes,
    )


def quarantine_records(source: Tables, output_dir: str) -> DataFrame:
    """Write and return a store's validation `findings`, and write each table's invalid rows under `quarantine`."""
    findings = write_table(find_problems(source), f"{output_dir}/findings")
    invalid_rows = {
        name: get_invalid_rows(source, findings, name) for name in ITEM_COLUMNS
    }
    write_tables(findings.sparkSession, invalid_rows, f"{output_dir}/quarantine")
    return findings
