"""Determine which runs can be safely retired from the source after migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.model import ACTIVE, Tables
from runshift.operators import graph
from runshift.operators.artifacts import get_file_checksums
from runshift.operators.entries import unnest_entries, unnest_files
from runshift.operators.lineage import dependencies
from runshift.operators.run_filter import RunFilter
from runshift.operators.skew import salted_join
from runshift.operators.verification import PAIR_KEY, diff_files, value_differences
from runshift.policy import TOLERANT, Policy
from runshift.workspace import stage

UNFINISHED_STATUSES = ("RUNNING", "SCHEDULED")
RETIRED = "retired"


def plan_retirement_actions(
    source: Tables, target_runs: DataFrame, ledger: DataFrame, policy: Policy = TOLERANT
) -> DataFrame:
    """Return each source run's run_id and `action`, plus the smallest id of a complete copy for retired runs.

    The action is the first of these that applies:

    * 'unfinished': the run may still change.
    * 'uncopied': the ledger does not map it to any active target run.
    * 'differs': every active copy has a different status, or a missing, mismatched or unverifiable entry or file.
    * 'needed': a run retained for one of the reasons above depends on it, directly or transitively.
    * 'retired'.
    """
    is_finished = ~F.col("status").isin(*UNFINISHED_STATUSES)
    copies = _check_copy_completeness(
        source.replace(runs=source.runs.where(is_finished)), target_runs, ledger, policy
    )
    min_copy_id = F.min(F.when(F.col("complete"), F.col("target_run_id"))).alias(
        "copy_run_id"
    )
    copied = copies.groupBy(F.col("source_run_id").alias("run_id")).agg(
        min_copy_id, F.count("*").alias("copies")
    )
    blocker = F.when(~is_finished, "unfinished").when(F.isnull("copies"), "uncopied")
    blocker = blocker.when(F.isnull("copy_run_id"), "differs")
    runs = stage(
        source.runs.join(copied, "run_id", "left").select(
            "run_id", blocker.alias("obstacle"), "copy_run_id"
        )
    )

    action = F.coalesce(
        "obstacle", F.when(F.isnull("node"), RETIRED).otherwise("needed")
    )
    joined = runs.join(
        _find_blocked_dependencies(source, runs, policy.parent_tag),
        F.col("run_id") == F.col("node"),
        "left",
    )
    copy_run_id = F.when(action == RETIRED, F.col("copy_run_id")).alias("copy_run_id")
    return joined.select("run_id", action.alias("action"), copy_run_id)


def _check_copy_completeness(
    source: Tables, target_runs: DataFrame, ledger: DataFrame, policy: Policy
) -> DataFrame:
    """Return the source runs' active copies in the ledger with a `complete` flag, ignoring extra data in a copy."""
    active_runs = target_runs.where(F.col("lifecycle_stage") == ACTIVE)
    target_statuses = active_runs.select(
        F.col("run_id").alias("target_run_id"), F.col("status").alias("copy_status")
    )
    source_statuses = source.runs.select(
        F.col("run_id").alias("source_run_id"), "status"
    )
    copies = stage(
        salted_join(
            ledger.select(*PAIR_KEY).distinct(),
            source_statuses,
            "source_run_id",
            spread_by="target_run_id",
        )
        .join(target_statuses, "target_run_id")
        .select(
            *PAIR_KEY,
            F.col("status").eqNullSafe(F.col("copy_status")).alias("same_status"),
        )
    )
    candidates = copies.where("same_status")
    checksums = get_file_checksums(
        RunFilter(candidates, "source_run_id").passing(source.artifacts)
    )
    differences = value_differences(
        source, unnest_entries(active_runs), candidates, policy.uncopied_tags
    ).unionByName(
        diff_files(checksums, unnest_files(active_runs), candidates),
        allowMissingColumns=True,
    )
    mismatched = (
        differences.where("problem != 'extra'")
        .select("target_run_id", F.lit(True).alias("flawed"))
        .distinct()
    )
    is_complete = F.col("same_status") & F.isnull("flawed")
    return copies.join(mismatched, "target_run_id", "left").select(
        *PAIR_KEY, is_complete.alias("complete")
    )


def _find_blocked_dependencies(
    source: Tables, runs: DataFrame, parent_tag: str
) -> DataFrame:
    """Return each `node` on a dependency path from a blocked run (non-null `obstacle`) to an unblocked run.

    Blocked runs are retained regardless, so edges pointing to them are excluded from the traversal.
    """
    unblocked = runs.where("obstacle IS NULL").select(F.col("run_id").alias("next"))
    edges = stage(dependencies(source, parent_tag).select("node", "next", "rank"))
    edges = stage(salted_join(edges, unblocked, "next", "left_semi", spread_by="node"))
    blocked = runs.where("obstacle IS NOT NULL").select(F.col("run_id").alias("node"))
    return graph.find_nearest_seeds(
        edges, stage(blocked.join(edges, "node", "left_semi"))
    ).select("node")
