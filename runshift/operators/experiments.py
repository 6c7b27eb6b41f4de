"""Match experiments across stores by exact name, since experiment IDs are store-specific."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.names import normalize_name
from runshift.functions.paths import join_path
from runshift.model import ACTIVE, ARTIFACTS_TABLE_ROOT
from runshift.operators.skew import salted_join
from runshift.policy import Batch
from runshift.workspace import stage


def catalog(experiments: DataFrame) -> DataFrame:
    """Return the active experiments, which are the ones visible to users."""
    return experiments.where(F.col("lifecycle_stage") == ACTIVE)


def experiment_location(
    experiment_id: Column, artifact_location: Column, artifact_root: str
) -> Column:
    """Return a target experiment's artifact location, defaulting to a directory under `artifact_root`."""
    return F.when(artifact_location != "", artifact_location).otherwise(
        join_path(F.lit(artifact_root), experiment_id)
    )


def resolve_experiments(
    selected: DataFrame,
    existing: DataFrame,
    batch: Batch,
    artifact_root: str = ARTIFACTS_TABLE_ROOT,
) -> DataFrame:
    """Map each selected source experiment to a new or `existing` target experiment.

    A target experiment with the same name is reused, even if it is deleted. Otherwise the batch generates a new ID.

    Returns:
        source_experiment_id, experiment_name, matched_id, matched_stage, created, target_experiment_id and
        target_location, the artifact root for copied runs. `created` stays true when the batch is restarted.
    """
    matches = existing.groupBy("name").agg(
        F.min(F.struct("experiment_id", "lifecycle_stage", "artifact_location")).alias(
            "match"
        )
    )
    new_id = batch.experiment_id("name")
    target_id = F.coalesce("match.experiment_id", new_id)
    return selected.join(matches, "name", "left").select(
        F.col("experiment_id").alias("source_experiment_id"),
        F.col("name").alias("experiment_name"),
        F.col("match.experiment_id").alias("matched_id"),
        F.col("match.lifecycle_stage").alias("matched_stage"),
        (target_id == new_id).alias("created"),
        target_id.alias("target_experiment_id"),
        experiment_location(
            target_id, F.col("match.artifact_location"), artifact_root
        ).alias("target_location"),
    )


def get_missing_experiments(experiment_map: DataFrame) -> DataFrame:
    """Return the experiment rows to append to the target. Only the name comes from the source."""
    return (
        experiment_map.where(F.col("matched_id").isNull())
        .select(
            F.col("target_experiment_id").alias("experiment_id"),
            F.col("experiment_name").alias("name"),
            F.col("target_location").alias("artifact_location"),
            F.lit(ACTIVE).alias("lifecycle_stage"),
        )
        .distinct()
    )


def assign_runs(runs: DataFrame, experiment_map: DataFrame) -> DataFrame:
    """Return the runs of mapped experiments, adding experiment_name, target_experiment_id and target_location."""
    destinations = experiment_map.select(
        F.col("source_experiment_id").alias("experiment_id"),
        "experiment_name",
        "target_experiment_id",
        "target_location",
    )
    return salted_join(runs, destinations, "experiment_id", spread_by="run_id")


def with_experiment_name(
    runs: DataFrame, experiments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `experiment_name` to runs. An inner join drops runs whose experiment is unknown."""
    names = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    return salted_join(runs, names, "experiment_id", how, spread_by="run_id")


def find_name_conflicts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Pair each source experiment with every experiment in either store whose name matches only after normalization.

    Normalization ignores case, surrounding spaces and Unicode form. The report requires every pair.
    """

    def label_with_store(experiments: DataFrame, store: str) -> DataFrame:
        return experiments.select(
            F.lit(store).alias("other_store"),
            F.col("experiment_id").alias("other_experiment_id"),
            F.col("name").alias("other_name"),
        )

    all_experiments = label_with_store(source, "source").unionByName(
        label_with_store(target, "target")
    )
    normalized = stage(
        all_experiments.withColumn("plain", normalize_name("other_name"))
    )
    sources = normalized.where("other_store = 'source'").select(
        "plain",
        F.col("other_experiment_id").alias("source_experiment_id"),
        F.col("other_name").alias("source_name"),
    )
    matches = salted_join(
        sources, normalized, "plain", spread_by="source_experiment_id"
    )
    return matches.where(F.col("source_name") != F.col("other_name")).drop("plain")
