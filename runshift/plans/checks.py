"""Verify a migration between stores of any type by comparing each copied run with its source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.model import FILE_LISTING_SCHEMA, Tables, create_empty_df
from runshift.operators.entries import to_long_entries
from runshift.operators.inventory import with_counts
from runshift.operators.ledger import with_pair_state
from runshift.operators.run_filter import RunFilter
from runshift.operators.verification import (
    PAIR_KEY,
    find_digest_mismatches,
    diff_run_fields,
    diff_files,
    diff_metric_points,
    value_differences,
)
from runshift.policy import TOLERANT, Policy
from runshift.sources.base import Store
from runshift.sources.server import COPY_TAGS
from runshift.workspace import (
    generate_unique_path,
    scratch_space,
    stage,
    write_table,
    write_tables,
)


@dataclass(frozen=True)
class Verification:
    """Results of comparing copies with their sources. Each table is stored in `folder` under its attribute name.

    Attributes:
        copies: One row per run pair with a `verdict`: 'faithful' or 'different', or 'source_gone', 'target_gone' or
            'both_gone' if a run is missing. The `differing_*` columns count the pair's rows in the other tables.
        entries: Tags, params and latest metric values that are missing, extra or changed.
        files: Files that are missing, extra, changed or unverifiable.
        fields: Statuses, timestamps, lifecycle stages and experiments that differ from those expected under the policy.
        points: Metric points that are missing or extra, if the policy preserves metric history.
    """

    folder: str
    copies: DataFrame
    entries: DataFrame
    files: DataFrame
    fields: DataFrame
    points: DataFrame


def verify_copies(
    source: Store,
    target: Store,
    pairs: DataFrame,
    *,
    policy: Policy = TOLERANT,
    only_runs: bool = False,
    target_experiment_id: str | None = None,
    report_dir: str | None = None,
) -> Verification:
    """Compare the fields, entries and file checksums of copied runs with their sources.

    If the target does not support null tag values, null and empty tag values are treated as equal.

    Args:
        pairs: target_run_id and source_run_id pairs, such as a ledger, a report's `run_map` or a sample of either.
        policy: The policy used for the migration. Tags that it drops or rewrites are not compared.
        only_runs: Whether to skip file verification.
        target_experiment_id: The experiment that the runs were consolidated into, if any.
        report_dir: Parent directory for the new results folder. Defaults to shared storage.
    """
    spark = source.spark
    folder = generate_unique_path(spark, "verification", report_dir)

    def list_files(store: Store, tables: Tables) -> DataFrame:
        return (
            create_empty_df(spark, FILE_LISTING_SCHEMA)
            if only_runs
            else stage(store.list_files(tables))
        )

    with scratch_space(spark):
        src, tgt = source.read_checked(), target.read_checked()
        policy = policy.fitted_to(src)
        if policy.keep_history:
            src, tgt = source.with_history(src), target.with_history(tgt)
        if not target.keeps_null_tags:
            src, tgt = [
                tables.replace(tags=tables.tags.fillna("", ["value"]))
                for tables in (src, tgt)
            ]
        pair_states = stage(
            with_pair_state(pairs.select(*PAIR_KEY).distinct(), src.runs, tgt.runs)
        )
        live_pairs = pair_states.where("state = 'both_present'")
        src, tgt = RunFilter(live_pairs, "source_run_id").narrow(src), RunFilter(
            live_pairs, "target_run_id"
        ).narrow(tgt)
        histories = [
            tables.metrics if policy.keep_history else tables.metrics.limit(0)
            for tables in (src, tgt)
        ]
        ignored_tags = (*policy.uncopied_tags, *COPY_TAGS)
        mismatched_pairs = stage(
            find_digest_mismatches(src, tgt, live_pairs, ignored_tags)
        )
        candidate_entries = to_long_entries(
            RunFilter(mismatched_pairs, "target_run_id").narrow(tgt)
        )
        differences = {
            "entries": value_differences(
                src, candidate_entries, mismatched_pairs, ignored_tags
            ),
            "files": diff_files(
                list_files(source, src), list_files(target, tgt), live_pairs
            ),
            "fields": diff_run_fields(
                src, tgt, live_pairs, policy, target_experiment_id
            ),
            "points": diff_metric_points(*histories, live_pairs),
        }
        stored = write_tables(spark, differences, folder)
        return Verification(
            folder,
            write_table(_build_verdicts(pair_states, stored), f"{folder}/copies"),
            **stored,
        )


def _build_verdicts(
    pair_states: DataFrame, differences: dict[str, DataFrame]
) -> DataFrame:
    for name, df in differences.items():
        counts = df.groupBy("target_run_id").agg(
            F.count("*").alias(f"differing_{name}")
        )
        pair_states = with_counts(pair_states, counts, "target_run_id")
    count_cols = [F.col(f"differing_{name}") for name in differences]
    verdict = (
        F.when(F.col("state") != "both_present", F.col("state"))
        .when(F.greatest(*count_cols) > 0, "different")
        .otherwise("faithful")
    )
    return pair_states.select(*PAIR_KEY, verdict.alias("verdict"), *count_cols)
