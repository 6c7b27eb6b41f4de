"""Run lineage: the dependencies between runs, which a plain migration breaks.

A run depends on the run named in its parent tag and on every run referenced by its params.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.functions.references import RUN_SCHEME, referenced_run
from runshift.model import Tables
from runshift.operators import graph
from runshift.operators.entries import get_tag_values
from runshift.operators.inventory import sum_per_experiment
from runshift.operators.skew import salted_join
from runshift.policy import PARENT_TAG
from runshift.sizes import is_broadcastable
from runshift.workspace import stage


def get_parent_links(tables: Tables, parent_tag: str = PARENT_TAG) -> DataFrame:
    """Return run_id and parent_id for each non-empty parent tag, with `known` true if the parent is in the store."""
    runs = tables.runs.select(
        F.col("run_id").alias("parent_id"), F.lit(True).alias("known")
    )
    return _join_parents(tables.tags, parent_tag, runs).fillna(False, ["known"])


def dependencies(tables: Tables, parent_tag: str = PARENT_TAG) -> DataFrame:
    """Return the distinct edges from a run (`node`) to another run it depends on (`next`), with both experiment IDs.

    Edges to unknown runs are dropped. Parent links get the lower `rank` because they form the long chains.
    """
    parents = tables.tags.where(F.col("key") == parent_tag).select(
        "run_id", "value", F.lit(0)
    )
    references = tables.params.where(F.col("value").startswith(RUN_SCHEME)).select(
        "run_id", referenced_run(F.col("value")), F.lit(1)
    )
    edges = (
        parents.union(references)
        .toDF("node", "next", "rank")
        .where("next NOT IN (node, '')")
        .groupBy("node", "next")
        .agg(F.min("rank").alias("rank"))
    )
    runs = tables.runs.select("run_id", "experiment_id")
    resolved_edges = salted_join(
        edges, runs.toDF("next", "next_experiment_id"), "next", spread_by="node"
    )
    return resolved_edges.join(runs.toDF("node", "experiment_id"), "node")


def find_hierarchy_roots(tables: Tables, parent_tag: str = PARENT_TAG) -> DataFrame:
    """Return each run's root ancestor, depth and hierarchy state.

    The state is 'broken' if the root references an unknown parent, 'cycle' if there is no root, and 'rooted' otherwise.
    """
    links = stage(get_parent_links(tables, parent_tag))
    paths = graph.find_longest_paths(
        links.where("known").select("run_id", "parent_id").toDF("node", "next")
    )
    is_root = F.isnull("node")
    hierarchy = tables.runs.join(
        paths, F.col("run_id") == F.col("node"), "left"
    ).select(
        "run_id",
        F.when(is_root, F.col("run_id")).otherwise(F.col("end")).alias("root_run_id"),
        F.when(is_root, 0).otherwise(F.col("length")).alias("depth"),
    )
    orphans = links.where("NOT known").select(
        F.col("run_id").alias("root_run_id"), F.lit(True).alias("broken")
    )
    flagged = salted_join(hierarchy, orphans, "root_run_id", "left", spread_by="run_id")
    state = (
        F.when(F.isnull("root_run_id"), "cycle")
        .when(F.col("broken"), "broken")
        .otherwise("rooted")
    )
    return flagged.select("run_id", "root_run_id", "depth", state.alias("state"))


def compute_dependency_closure(
    tables: Tables, runs: DataFrame, parent_tag: str = PARENT_TAG
) -> DataFrame:
    """Return `runs` and their transitive dependencies, with the minimum number of `hops` to each."""
    reached = graph.find_nearest_seeds(
        stage(dependencies(tables, parent_tag)),
        runs.select(F.col("run_id").alias("node")),
    )
    hops = reached.select(F.col("node").alias("run_id"), "hops")
    return tables.runs.select("run_id", "experiment_id").join(hops, "run_id")


def find_runs_with_missing_dependencies(
    tables: Tables, copied: DataFrame, parent_tag: str = PARENT_TAG
) -> DataFrame:
    """Return the `copied` runs that transitively depend on an uncopied run, with the `hops` to the nearest one."""
    uncopied = tables.runs.join(copied, "run_id", "left_anti").select(
        F.col("run_id").alias("node")
    )
    reached = graph.find_nearest_seeds(
        stage(dependencies(tables, parent_tag)), stage(uncopied), backwards=True
    )
    return reached.where("hops > 0").select(
        F.col("node").alias("run_id"), "hops", F.col("seed").alias("cause_run_id")
    )


def compute_copy_order(tables: Tables, parent_tag: str = PARENT_TAG) -> DataFrame:
    """Return each run's number of `dependencies` and its topological level as `copy_round`.

    A run's round is later than those of all its dependencies, or null if it is on a cycle or depends on one.
    """
    edges = stage(dependencies(tables, parent_tag))
    counts = edges.groupBy("node").count().join(graph.find_longest_paths(edges), "node")
    return tables.runs.join(counts, F.col("run_id") == F.col("node"), "left").select(
        "run_id",
        F.coalesce("count", F.lit(0)).alias("dependencies"),
        F.when(F.isnull("node"), 0).otherwise(F.col("length")).alias("copy_round"),
    )


def group_connected_experiments(
    tables: Tables, parent_tag: str = PARENT_TAG
) -> DataFrame:
    """Group experiments into connected components by their run dependencies.

    Each experiment gets its group's ID (the smallest experiment ID), experiment count and run count.
    """
    experiment_ids = tables.experiments.select("experiment_id")
    experiment_edges = (
        dependencies(tables, parent_tag)
        .select(
            F.col("experiment_id").alias("node"),
            F.col("next_experiment_id").alias("next"),
        )
        .where("node != next")
        .distinct()
        .join(experiment_ids.toDF("node"), "node", "left_semi")
        .join(experiment_ids.toDF("next"), "next", "left_semi")
    )
    components = graph.connected_components(experiment_edges).withColumnRenamed(
        "node", "experiment_id"
    )
    members = (
        sum_per_experiment(experiment_ids, tables.runs, runs=F.lit(1))
        .join(components, "experiment_id", "left")
        .select(
            "experiment_id",
            F.coalesce("component", "experiment_id").alias("group_id"),
            "runs",
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_experiments"), F.sum("runs").alias("group_runs")
    )
    grouped = salted_join(members, groups, "group_id", spread_by="experiment_id")
    return grouped.select(
        "experiment_id", "group_id", "group_experiments", "group_runs"
    )


def with_parent_link(
    run_map: DataFrame, tables: Tables, parent_tag: str = PARENT_TAG
) -> DataFrame:
    """Add each copy's source_parent_id and parent `link` status: none, self, unknown, not_copied or kept."""
    copied = run_map.select(
        F.col("source_run_id").alias("parent_id"), F.lit(True).alias("copied")
    )
    runs = tables.runs.select(
        F.col("run_id").alias("parent_id"), F.lit(True).alias("known")
    )
    links = _join_parents(
        tables.tags, parent_tag, runs.join(copied, "parent_id", "left")
    )
    link_status = (
        F.when(F.isnull("parent_id"), "none")
        .when(F.col("parent_id") == F.col("source_run_id"), "self")
        .when(F.isnull("known"), "unknown")
        .when(F.isnull("copied"), "not_copied")
        .otherwise("kept")
    )
    joined = run_map.join(
        links.withColumnRenamed("run_id", "source_run_id"), "source_run_id", "left"
    )
    return joined.select(
        *run_map.columns,
        F.col("parent_id").alias("source_parent_id"),
        link_status.alias("link"),
    )


def _join_parents(tags: DataFrame, parent_tag: str, parents: DataFrame) -> DataFrame:
    """Left join the non-empty parent tags to `parents`, scanning the tags only once."""
    links = get_tag_values(tags, parent_tag, "parent_id").where("parent_id != ''")
    if not is_broadcastable(parents):
        links = stage(links)
    return salted_join(links, parents, "parent_id", "left", spread_by="run_id")
