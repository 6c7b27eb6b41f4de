"""Jobs that audit the runs copied to a dump's target store by earlier migrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runshift.operators import ledger, matching, verification
from runshift.operators.artifacts import get_file_checksums
from runshift.operators.entries import unnest_entries, unnest_files
from runshift.operators.run_filter import RunFilter
from runshift.policy import RUN_NAME_TAG
from runshift.sources.dump import Dump
from runshift.workspace import stage


def verify_copied_values(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Compares the tags, params and metrics of each copy in the ledger with its source and lists every difference.

    Store-managed tags are ignored, and metrics are compared by their latest value. Matching copies produce no rows.

    Returns:
        target_run_id, source_run_id, kind ('tag', 'param' or 'metric'), key, and problem ('missing', 'extra' or
        'changed').
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    entries = unnest_entries(dump.target_runs)
    return verification.value_differences(
        dump.source, entries, _get_live_pairs(dump), dump.policy().dropped_tags
    )


def verify_copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verifies the file listing of each copy in the ledger against the source file checksums.

    Returns:
        One row per mismatched file: target_run_id, source_run_id, path, problem ('missing', 'extra', 'unverifiable'
        or 'changed'), source_size and target_size.
    """
    dump = Dump(spark, data_dir)
    run_pairs = _get_live_pairs(dump)
    source_files = get_file_checksums(
        RunFilter(run_pairs, "source_run_id").passing(dump.source.artifacts)
    )
    return verification.diff_files(
        source_files, unnest_files(dump.target_runs), run_pairs
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciles run counts per experiment, reporting uncopied source runs and target runs missing from the ledger.

    Returns:
        One row per experiment name in either store: name, both experiment ids, source_runs, target_runs, uncopied_runs
        (without a live copy) and unlogged_runs (in the target, but not in the ledger).
    """
    dump = Dump(spark, data_dir)
    return verification.reconcile(dump.source, dump.target, dump.ledger)


def compare_store_fingerprints(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Computes an id-independent digest per experiment, so the stores can be compared without transferring runs.

    A run's content consists of its params, latest metric values and tags, excluding store-managed tags.

    Returns:
        One row per experiment name in both stores: name, source_contents and target_contents (distinct counts), `same`
        (whether the two content sets are equal), source_digest and target_digest.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    ignored_tags = dump.policy().dropped_tags
    source_runs = verification.with_content_digest(dump.source, ignored_tags)
    target_runs = dump.target_runs.withColumn(
        "content", verification.nested_content_digest(ignored_tags)
    )
    return verification.compare_fingerprints(
        verification.compute_experiment_fingerprints(
            dump.source.experiments, source_runs
        ),
        verification.compute_experiment_fingerprints(
            dump.target.experiments, target_runs
        ),
    )


def audit_copy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks each ledger entry against both stores and assigns a sequence number to each copy of a run.

    Returns:
        One row per ledger entry: target_run_id, source_run_id, batch_id, copy_number, previous_batch_id, and state
        ('both_present', 'source_gone', 'target_gone' or 'both_gone').
    """
    dump = Dump(spark, data_dir)
    return ledger.audit_ledger(dump.ledger, dump.source.runs, dump.target_runs)


def sample_copies_for_audit(
    spark: SparkSession, data_dir: str, *, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draws a reproducible random sample of copies for spot checks, stratified by batch and experiment.

    Returns:
        One in every `one_in` live copies per stratum, rounded up: target_run_id, source_run_id, batch_id,
        experiment_id and stratum_size.
    """
    dump = Dump(spark, data_dir)
    return ledger.sample_copies(dump.ledger, dump.target_runs, one_in, seed)


def find_duplicate_copies(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Finds duplicate runs created by repeated migrations and selects the run to keep in each group.

    Duplicates have the same experiment and the same non-empty content; timestamps, status and files may differ.

    Returns:
        One row per duplicate: run_id, experiment_id, group_size and keep_run_id (the first run to start in the group).
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    return matching.find_duplicate_runs(dump.target_runs, dump.policy().dropped_tags)


def find_partial_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds partially written runs left by failed copies, along with their candidate source runs.

    A partial copy is not in the ledger, is still 'RUNNING', and has a source run's start time but only some of its keys.

    Returns:
        One row per partial copy and candidate source: target_run_id, source_run_id, missing_params and missing_metrics.
    """
    dump = Dump(spark, data_dir)
    return matching.partial_copies(
        dump.source, dump.target.experiments, dump.target_runs, dump.ledger
    )


def recover_run_map(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Rebuilds the target-to-source run mapping by matching on run names and params.

    Returns:
        One row per target run: target_run_id, `candidates` (match count), and source_run_id if the match is unique.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    name_tag = dump.policy().tag(RUN_NAME_TAG)
    return matching.recover_run_map(
        dump.source, dump.target.experiments, dump.target_runs, name_tag
    )


def _get_live_pairs(dump: Dump) -> DataFrame:
    return stage(
        ledger.get_live_pairs(
            dump.ledger.select(*verification.PAIR_KEY),
            dump.source.runs,
            dump.target_runs,
        )
    )
