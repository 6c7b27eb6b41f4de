"""The copy ledger, which maps each copy to its source run because copies do not store their source run ID.

Rows with the same target_run_id are exact duplicates. A "live copy" is a logged copy that still exists in the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.operators.skew import salted_join, with_position
from runshift.policy import Batch


def build_ledger_entries(run_map: DataFrame, batch: Batch) -> DataFrame:
    """Build the ledger rows for a batch's copies. Runs are copied in bulk, so the per-run duration is null."""
    return run_map.select(
        "target_run_id",
        "source_run_id",
        F.lit(batch.id).alias("batch_id"),
        F.timestamp_millis(F.lit(batch.time_ms)).alias("copied_at"),
        F.lit(None).cast("long").alias("duration_ms"),
    )


def select_run_ids_as(runs: DataFrame, column_name: str) -> DataFrame:
    """Select run_id from `runs`, aliased to the given ledger column name."""
    return runs.select(F.col("run_id").alias(column_name))


def live_copies(ledger: DataFrame, target_runs: DataFrame) -> DataFrame:
    """Return the distinct ledger entries whose target run exists, in any lifecycle stage."""
    return ledger.distinct().join(
        select_run_ids_as(target_runs, "target_run_id"), "target_run_id", "left_semi"
    )


def get_live_pairs(
    ledger: DataFrame, source_runs: DataFrame, target_runs: DataFrame
) -> DataFrame:
    """Return the distinct ledger entries whose source and target runs both exist."""
    source_ids = select_run_ids_as(source_runs, "source_run_id")
    copies = live_copies(ledger, target_runs)
    return salted_join(
        copies, source_ids, "source_run_id", "left_semi", spread_by="target_run_id"
    )


def get_latest_live_copies(ledger: DataFrame, target_runs: DataFrame) -> DataFrame:
    """Map each source_run_id to the target_run_id of its latest live copy by copied_at. Ties go to the highest ID."""
    latest_id = F.max(F.struct("copied_at", "target_run_id"))["target_run_id"]
    return (
        live_copies(ledger, target_runs)
        .groupBy("source_run_id")
        .agg(latest_id.alias("target_run_id"))
    )


def with_pair_state(
    entries: DataFrame, source_runs: DataFrame, target_runs: DataFrame
) -> DataFrame:
    """Add a `state` column showing which runs exist: both_present, source_gone, target_gone or both_gone."""
    source_ids = select_run_ids_as(source_runs, "source_run_id").withColumn(
        "has_source", F.lit(True)
    )
    target_ids = select_run_ids_as(target_runs, "target_run_id").withColumn(
        "has_target", F.lit(True)
    )
    state = (
        F.when(F.col("has_source") & F.col("has_target"), "both_present")
        .when(F.col("has_target"), "source_gone")
        .when(F.col("has_source"), "target_gone")
        .otherwise("both_gone")
    )
    return (
        salted_join(
            entries, source_ids, "source_run_id", "left", spread_by="target_run_id"
        )
        .join(target_ids, "target_run_id", "left")
        .select(*entries.columns, state.alias("state"))
    )


def audit_ledger(
    ledger: DataFrame, source_runs: DataFrame, target_runs: DataFrame
) -> DataFrame:
    """Return each distinct entry with its copy number per source run, the previous copy's batch, and its pair state."""
    entries = ledger.drop("duration_ms").distinct()
    numbered = with_position(
        entries, group=["source_run_id"], order=["copied_at", "target_run_id"]
    )
    previous_batches = numbered.where("position + 1 < group_size").select(
        "source_run_id",
        (F.col("position") + 1).alias("position"),
        F.col("batch_id").alias("previous_batch_id"),
    )
    states = with_pair_state(entries, source_runs, target_runs).select(
        "target_run_id", "state"
    )
    return (
        numbered.join(previous_batches, ["source_run_id", "position"], "left")
        .join(states, "target_run_id")
        .withColumn("copy_number", (F.col("position") + 1).cast("int"))
        .select(
            "target_run_id",
            "source_run_id",
            "batch_id",
            "copy_number",
            "previous_batch_id",
            "state",
        )
    )


def sample_copies(
    ledger: DataFrame, target_runs: DataFrame, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly one in `one_in` live copies (rounded up), stratified by batch and target experiment.

    Copies are ranked by a seeded hash of their ID, so the sample does not depend on row order.
    """
    experiments = target_runs.select(
        F.col("run_id").alias("target_run_id"), "experiment_id"
    )
    entries = ledger.select("target_run_id", "source_run_id", "batch_id").distinct()
    id_hash = F.xxhash64(F.lit(seed), "target_run_id")
    ranked = with_position(
        entries.join(experiments, "target_run_id"),
        group=["batch_id", "experiment_id"],
        order=[id_hash, "target_run_id"],
    )
    return ranked.where(F.col("position") * one_in < F.col("group_size")).select(
        "target_run_id",
        "source_run_id",
        "batch_id",
        "experiment_id",
        F.col("group_size").alias("stratum_size"),
    )
