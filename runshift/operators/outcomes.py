"""Determine which runs fail. Errors are recorded as rows ("faults"), so a bad run never fails the job or other runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.names import lower_case
from runshift.operators.artifacts import find_invalid_files
from runshift.policy import Batch, Policy

# The stages of copying a run, in execution order. The copy stops at the first stage that fails.
STAGES = ("create", "params", "metrics", "artifacts", "status")
FILE_STAGE = "artifacts"
# The stage that writes each table of a run's records.
TABLE_STAGES = {
    "runs": "create",
    "tags": "create",
    "params": "params",
    "metrics": "metrics",
}

# Message prefixes that identify transient errors.
TRANSIENT_ERRORS = ("timeout", "throttled")


def to_faults(df: DataFrame, stage: Column | str, error: Column) -> DataFrame:
    """Create one fault at `stage` for each row of `df`, which must have a run_id column."""
    null_logged_at = F.lit(None).cast("timestamp").alias("logged_at")
    return df.select(
        "run_id", F.lit(stage).alias("stage"), error.alias("error"), null_logged_at
    )


def find_file_faults(artifacts: DataFrame) -> DataFrame:
    """Return one fault for each unsafe or unreadable file."""
    return to_faults(
        find_invalid_files(artifacts), FILE_STAGE, F.concat_ws(": ", "problem", "path")
    )


def filter_permanent_faults(
    faults: DataFrame, transient_prefixes: Sequence[str] = TRANSIENT_ERRORS
) -> DataFrame:
    """Return the non-retryable faults: those whose error has no transient prefix, ignoring ASCII case."""
    pattern = (
        "(?i)^(?:" + "|".join(rf"\Q{prefix}\E" for prefix in transient_prefixes) + ")"
    )
    return (
        faults.where(F.col("error").isNull() | ~F.col("error").rlike(pattern))
        if transient_prefixes
        else faults
    )


def with_first_faults(runs: DataFrame, faults: DataFrame) -> DataFrame:
    """Add each run's first `file_fault` and first non-file fault, `record_fault`, as structs with stage and error.

    Faults are ordered by stage, then time, then error with nulls last. Unknown stages are ignored.
    """
    rank = F.array_position(F.lit(list(STAGES)), F.col("stage"))
    fault = F.struct(
        rank.alias("rank"),
        "logged_at",
        F.isnull("error").alias("unexplained"),
        "error",
        "stage",
    )
    is_file = F.col("stage") == FILE_STAGE
    first_faults = (
        faults.where(F.col("stage").isin(*STAGES))
        .groupBy("run_id")
        .agg(
            F.min(F.when(~is_file, fault)).alias("record_fault"),
            F.min(F.when(is_file, fault)).alias("file_fault"),
        )
    )
    return runs.join(first_faults, "run_id", "left")


def fatal_fault(policy: Policy) -> Column:
    """Return the fault from `with_first_faults` that fails the run under `policy`, or null if there is none."""
    return (
        F.col("record_fault")
        if policy.tolerate_file_errors
        else F.least("record_fault", "file_fault")
    )


def with_outcomes(runs: DataFrame, faults: DataFrame, policy: Policy) -> DataFrame:
    """Add an `ok` flag, plus `failed_stage` and `error` for failed runs.

    A run that is copied despite a file fault has `files_lost` set, with the reason in `file_error`.
    """
    failure = fatal_fault(policy)
    outcome_cols = {
        "ok": failure.isNull(),
        "failed_stage": failure["stage"],
        "error": failure["error"],
        "files_lost": failure.isNull() & F.col("file_fault").isNotNull(),
        "file_error": F.when(failure.isNull(), F.col("file_fault.error")),
    }
    return (
        with_first_faults(runs, faults)
        .withColumns(outcome_cols)
        .drop("record_fault", "file_fault")
    )


def get_encountered_faults(outcomes: DataFrame, batch: Batch) -> DataFrame:
    """Return the fault for each run in `with_outcomes` that failed or lost files, timestamped with the batch time."""
    return outcomes.where("files_lost OR NOT ok").select(
        "run_id",
        F.coalesce("failed_stage", F.lit(FILE_STAGE)).alias("stage"),
        F.coalesce("error", "file_error").alias("error"),
        F.timestamp_millis(F.lit(batch.time_ms)).alias("logged_at"),
    )


def summarize_faults(faults: DataFrame) -> DataFrame:
    """Count distinct faults and runs by stage and error class, with stage subtotals and a grand total marked '*'.

    The error class is the text before the first colon. The grand total row is present even if there are no faults.
    """
    error_prefix = lower_case(F.trim(F.substring_index("error", ":", 1)))
    error_class = F.coalesce(F.nullif(error_prefix, F.lit("")), F.lit("unknown")).alias(
        "error_class"
    )
    per_run = faults.distinct().groupBy("stage", error_class, "run_id").count()
    counts = [
        F.coalesce(F.sum("count"), F.lit(0)).alias("faults"),
        F.count_distinct("run_id").alias("runs"),
    ]
    subtotals = per_run.groupingSets(
        [["stage", "error_class"], ["stage"]], "stage", "error_class"
    ).agg(*counts)
    level = (
        F.when(F.isnull("stage"), "total")
        .when(F.isnull("error_class"), "stage")
        .otherwise("class")
    )
    return (
        subtotals.unionByName(per_run.agg(*counts), allowMissingColumns=True)
        .select(level.alias("level"), "stage", "error_class", "faults", "runs")
        .fillna("*")
    )
