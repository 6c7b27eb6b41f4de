"""Finalize a migration by splitting the source into an archive of safely migrated runs and the remaining data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from runshift.model import SCHEMAS, Tables
from runshift.operators.retirement import RETIRED, plan_retirement_actions
from runshift.operators.run_filter import RunFilter
from runshift.policy import TOLERANT, Policy
from runshift.sizes import is_broadcastable
from runshift.sources.folder import FolderStore
from runshift.workspace import scratch_space, stage, write_table, write_tables


@dataclass(frozen=True)
class RetirementResult:
    """The action taken for each run, the `archive` of retired runs, and the new version of the `source`."""

    actions: DataFrame
    archive: FolderStore
    source: FolderStore


def retire_runs(
    source: Tables,
    target_runs: DataFrame,
    ledger: DataFrame,
    output_dir: str,
    policy: Policy = TOLERANT,
) -> RetirementResult:
    """Write `actions` from `plan_retirement_actions`, then the `archive` and `source` folder stores, in that order.

    Each row of a run goes to exactly one of the two stores, including duplicates and full metric histories. Orphaned
    rows stay in the source. The source keeps all its experiments, and those with archived runs are also copied to the
    archive. The input tables are not modified, so nothing is lost until the caller replaces the old source.
    """
    spark = ledger.sparkSession
    with scratch_space(spark):
        actions = write_table(
            plan_retirement_actions(source, target_runs, ledger, policy),
            f"{output_dir}/actions",
        )
        retired_ids = stage(actions.where(actions.action == RETIRED).select("run_id"))
        archived = {}
        remaining = {"experiments": source.experiments}
        for name in SCHEMAS.keys() - remaining.keys():
            archived[name], remaining[name] = split_by_runs(source[name], retired_ids)
        archived_experiment_ids = archived["runs"].select("experiment_id").distinct()
        archived["experiments"] = source.experiments.join(
            archived_experiment_ids, "experiment_id", "left_semi"
        )
        write_tables(spark, archived, f"{output_dir}/archive")
        write_tables(spark, remaining, f"{output_dir}/source")
    return RetirementResult(
        actions,
        FolderStore(spark, f"{output_dir}/archive"),
        FolderStore(spark, f"{output_dir}/source"),
    )


def split_by_runs(df: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that belong to `runs` and all other rows, with minimal shuffling.

    The filter is approximate for a large set of runs. Its few false positives are identified from the run IDs alone
    and used to build a second filter, so only rows that pass both filters need a join.
    """
    run_filter = RunFilter(runs)
    candidates = run_filter.passing(df)
    rejected = run_filter.rejected(df)
    if is_broadcastable(runs.select("run_id")):
        return candidates, rejected
    false_positives = RunFilter(
        stage(candidates.select("run_id").distinct().join(runs, "run_id", "left_anti"))
    )
    return false_positives.others(candidates), rejected.unionByName(
        false_positives.members(candidates)
    )
