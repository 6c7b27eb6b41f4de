"""Lineage jobs that traverse parent links and model references between the source runs of a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.jobs.common import copied_runs
from runshift.operators import lineage
from runshift.sources.dump import Dump


def run_hierarchy_roots(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Finds the root ancestor and depth of each run, recording the hierarchy that a migration flattens.

    Returns:
        One row per source run: run_id, root_run_id, depth, and state: 'rooted', 'broken' if the root references an
        unknown parent, or 'cycle' if there is no root.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    return lineage.find_hierarchy_roots(dump.source, dump.policy().parent_tag)


def run_dependency_closure(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str = "2",
    reserved_prefix: str | None = None,
) -> DataFrame:
    """Finds all runs that must be migrated with an experiment for its links and references to resolve.

    Returns:
        run_id and experiment_id of the experiment's runs and their transitive dependencies, with the shortest distance
        to each in `hops`.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    runs = dump.source.runs.where(F.col("experiment_id") == experiment_id)
    return lineage.compute_dependency_closure(
        dump.source, runs, dump.policy().parent_tag
    )


def experiment_move_groups(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Groups experiments linked by run references into connected components that should be migrated together.

    Returns:
        One row per source experiment: experiment_id, group_id (the minimum id in the group), group_experiments and
        group_runs.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    return lineage.group_connected_experiments(dump.source, dump.policy().parent_tag)


def failed_run_fallout(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Finds successfully copied runs whose lineage is broken because a dependency is not migrated.

    Returns:
        One row per affected source run: run_id, `hops` to the nearest unmigrated dependency, and that dependency's id
        as cause_run_id.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    return lineage.find_runs_with_missing_dependencies(
        dump.source, copied_runs(dump), dump.policy().parent_tag
    )


def run_copy_order(
    spark: SparkSession, data_dir: str, *, reserved_prefix: str | None = None
) -> DataFrame:
    """Orders runs topologically so that dependencies are created first, for targets that assign their own ids.

    Returns:
        One row per source run: run_id, the number of direct `dependencies`, and a zero-based copy_round greater than
        that of every dependency. copy_round is null for runs in or downstream of a cycle.
    """
    dump = Dump(spark, data_dir, reserved_prefix)
    return lineage.compute_copy_order(dump.source, dump.policy().parent_tag)
