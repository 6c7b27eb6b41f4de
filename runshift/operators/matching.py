"""Match runs by content to find duplicates and copies that are missing from the ledger.

Runs are grouped by digests of the compared fields and only the groups are joined, which avoids pairwise comparison of
identical runs. `target_runs` always uses the nested run schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.digests import array_digest, set_digest, coalesce_digest
from runshift.functions.references import referenced_run
from runshift.model import Tables
from runshift.operators.entries import (
    list_or_empty,
    nested_entries,
    nested_tag,
    get_tag_values,
    union_all,
)
from runshift.operators.experiments import with_experiment_name
from runshift.operators.run_filter import RunFilter
from runshift.operators.skew import salted_join
from runshift.operators.verification import nested_content_digest
from runshift.policy import RUN_NAME_TAG, STORE_TAGS, TOLERANT, Policy
from runshift.workspace import stage

# Tables populated after a copy is created, so they may be incomplete for a partial copy.
_KEYED_TABLES = ("params", "metrics")


def find_duplicate_runs(
    target_runs: DataFrame, ignored_tags: Sequence[str] = STORE_TAGS
) -> DataFrame:
    """Return the runs that have the same experiment and non-empty content as another run.

    Each row includes `group_size` and `keep_run_id`, the group's earliest-started run. Ties go to the smallest ID.
    """
    group_cols = ["experiment_id", "content"]
    runs = stage(
        target_runs.where(F.size(nested_entries(ignored_tags)) > 0).select(
            "run_id",
            "experiment_id",
            "start_time",
            nested_content_digest(ignored_tags).alias("content"),
        )
    )
    earliest_run_id = F.min(F.struct(F.isnull("start_time"), "start_time", "run_id"))[
        "run_id"
    ]
    groups = runs.groupBy(*group_cols).agg(
        F.count("*").alias("group_size"), earliest_run_id.alias("keep_run_id")
    )
    duplicates = salted_join(
        runs, groups.where("group_size > 1"), group_cols, spread_by="run_id"
    )
    return duplicates.select("run_id", "experiment_id", "group_size", "keep_run_id")


def find_redundant_copies(
    target_runs: DataFrame, ledger: DataFrame, policy: Policy = TOLERANT
) -> DataFrame:
    """Return the redundant logged copies, each with its source run and the `keep_run_id` of the canonical copy.

    This is stricter than `find_duplicate_runs`, since different source runs may have the same content. Copies must also
    share their source, status, lifecycle stage and verifiable files. The canonical copy has the earliest start time,
    which is the source's if any copy preserved it. Ties prefer the most store tags, then a copy that has ended. Other
    copies are also retained if they have a store tag or end time that the canonical copy lacks, or if a run references
    them in its parent tag or params.
    """
    group_cols = [
        "source_run_id",
        "experiment_id",
        "status",
        "lifecycle_stage",
        "content",
        "files",
    ]
    has_all_checksums = F.forall(
        list_or_empty("files"), lambda file: file["checksum"].isNotNull()
    )
    fingerprints = target_runs.where(has_all_checksums).select(
        F.col("run_id").alias("target_run_id"),
        "experiment_id",
        "status",
        "lifecycle_stage",
        "start_time",
        "end_time",
        F.filter(
            list_or_empty("tags"), lambda tag: tag["key"].isin(*policy.dropped_tags)
        ).alias("store_tags"),
        nested_content_digest(policy.dropped_tags).alias("content"),
        array_digest(F.col("files"), "path", "size", "checksum").alias("files"),
    )
    copies = stage(
        ledger.select("target_run_id", "source_run_id")
        .distinct()
        .join(fingerprints, "target_run_id")
    )
    sort_keys = [
        F.isnull("start_time"),
        "start_time",
        -F.size("store_tags"),
        F.isnull("end_time"),
        "target_run_id",
    ]
    canonical = F.min(F.struct(*sort_keys, "end_time", "store_tags")).alias("keeper")
    canonical_copies = (
        copies.groupBy(*group_cols)
        .agg(canonical, F.count("*").alias("copies"))
        .where("copies > 1")
    )

    param_refs = F.transform(list_or_empty("params")["value"], referenced_run)
    all_refs = F.array_append(param_refs, nested_tag(policy.parent_tag))
    referenced_ids = target_runs.select(
        F.explode(F.array_compact(all_refs)).alias("target_run_id")
    ).distinct()
    return (
        salted_join(copies, canonical_copies, group_cols, spread_by="target_run_id")
        .where(
            "target_run_id != keeper.target_run_id AND (end_time IS NULL OR end_time = keeper.end_time)"
        )
        .where(F.size(F.array_except("store_tags", "keeper.store_tags")) == 0)
        .join(referenced_ids, "target_run_id", "left_anti")
        .select(
            "target_run_id",
            "source_run_id",
            F.col("keeper.target_run_id").alias("keep_run_id"),
        )
    )


def recover_run_map(
    source: Tables,
    target_experiments: DataFrame,
    target_runs: DataFrame,
    name_tag: str = RUN_NAME_TAG,
) -> DataFrame:
    """Match target runs to source runs on experiment name, run name and params.

    Each target run gets its number of `candidates`, and a source_run_id if the match is unique.
    """
    join_keys = ["experiment_name", "run_name", "param_digest"]
    params = (
        source.params.distinct()
        .groupBy("run_id")
        .agg(set_digest("key", "value").alias("param_digest"))
    )
    candidates = (
        with_experiment_name(source.runs, source.experiments)
        .join(get_tag_values(source.tags, name_tag, "run_name"), "run_id")
        .join(params, "run_id", "left")
        .withColumn("param_digest", coalesce_digest("param_digest"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("candidates"), F.min("run_id").alias("candidate"))
    )
    targets = stage(
        with_experiment_name(
            target_runs.select(
                "run_id",
                "experiment_id",
                nested_tag(name_tag).alias("run_name"),
                array_digest(F.col("params"), "key", "value").alias("param_digest"),
            ),
            target_experiments,
            "left",
        )
    )
    return salted_join(
        targets, candidates, join_keys, "left", spread_by="run_id"
    ).select(
        F.col("run_id").alias("target_run_id"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("source_run_id"),
    )


def find_unlogged_copies(
    source: Tables,
    target_experiments: DataFrame,
    target_runs: DataFrame,
    ledger: DataFrame,
    name_tag: str = RUN_NAME_TAG,
) -> DataFrame:
    """Return target_run_id and source_run_id for completed copies with an unambiguous source but no ledger entry.

    A copy must have exactly one candidate in `recover_run_map` and match its status, which is written last. A copy of
    a run that is still running has that status from the start, so all the source's metric keys must also be present.
    """
    logged = ledger.select(F.col("target_run_id").alias("run_id")).distinct()
    recovered = recover_run_map(
        source,
        target_experiments,
        target_runs.join(logged, "run_id", "left_anti"),
        name_tag,
    )
    target_status = target_runs.select(F.col("run_id").alias("target_run_id"), "status")
    source_status = source.runs.select(F.col("run_id").alias("source_run_id"), "status")
    unique_matches = stage(
        recovered.where("candidates = 1").join(target_status, "target_run_id")
    )
    finished = salted_join(
        unique_matches,
        source_status,
        source_status.columns,
        "left_semi",
        spread_by="target_run_id",
    )
    finished = stage(finished.select("target_run_id", "source_run_id"))

    metrics = RunFilter(finished, "source_run_id").passing(source.metrics)
    source_keys = metrics.select(
        F.col("run_id").alias("source_run_id"), "key"
    ).distinct()
    target_keys = target_runs.select(
        F.col("run_id").alias("target_run_id"), F.explode("metrics.key").alias("key")
    )
    expected_keys = salted_join(
        finished, source_keys, "source_run_id", spread_by="target_run_id"
    )
    missing_keys = expected_keys.join(target_keys, target_keys.columns, "left_anti")
    return finished.join(
        missing_keys.select("target_run_id").distinct(), "target_run_id", "left_anti"
    )


def partial_copies(
    source: Tables,
    target_experiments: DataFrame,
    target_runs: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Return the partially written copies, each paired with every possible source run.

    A candidate is an unlogged target run that is still 'RUNNING'. It matches a source run that has the same experiment
    name and start time (the blocking key, `moment`) and a proper superset of its param and metric keys. Runs with the
    same blocking key and key set share a digest (`shape`), and only distinct shapes are compared.
    """
    candidates, source_shapes, supersets = _compare_key_sets(
        source, target_experiments, target_runs, ledger
    )
    matches = stage(
        salted_join(source_shapes, supersets, "source_shape", spread_by="run_id")
        .select("shape", F.col("run_id").alias("source_run_id"), *_missing_key_counts())
        .where("missing_params + missing_metrics > 0")
    )
    return salted_join(candidates, matches, "shape", spread_by="target_run_id").drop(
        "shape"
    )


def find_resumable_copies(
    source: Tables,
    target_experiments: DataFrame,
    target_runs: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Return target_run_id and source_run_id for the `partial_copies` that match exactly one source run.

    Source runs are counted per shape, so a sweep of similar runs is ruled out without a pairwise join to candidates.
    """
    candidates, source_shapes, supersets = _compare_key_sets(
        source, target_experiments, target_runs, ledger
    )
    by_shape = source_shapes.groupBy(*source_shapes.drop("run_id").columns)
    shape_counts = by_shape.agg(
        F.count("*").alias("runs"), F.min("run_id").alias("run_id")
    )
    matches = stage(
        salted_join(supersets, shape_counts, "source_shape", spread_by="shape")
        .select("shape", "runs", "run_id", *_missing_key_counts())
        .where("missing_params + missing_metrics > 0")
        .groupBy("shape")
        .agg(F.sum("runs").alias("runs"), F.min("run_id").alias("source_run_id"))
        .where("runs = 1")
    )
    return salted_join(candidates, matches, "shape", spread_by="target_run_id").select(
        "target_run_id", "source_run_id"
    )


def _compare_key_sets(
    source: Tables,
    target_experiments: DataFrame,
    target_runs: DataFrame,
    ledger: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare the key sets of partial copy candidates and the source runs that share their blocking key.

    Returns:
        Each candidate's `shape`, each source run's `source_shape`, and the result of `_find_key_supersets`.
    """
    candidates = stage(
        _find_partial_copy_candidates(target_experiments, target_runs, ledger)
    )
    source_keys = stage(
        _get_source_keys(source, candidates.select("moment").distinct())
    )
    key_set_digest = set_digest("moment", "key").alias("source_shape")
    source_shapes = stage(
        source_keys.groupBy("run_id").agg(
            key_set_digest, *_key_counts(prefix="source_")
        )
    )

    representatives = source_shapes.groupBy("source_shape").agg(
        F.min("run_id").alias("run_id")
    )
    inverted_index = stage(source_keys.join(representatives, "run_id").drop("run_id"))
    supersets = _find_key_supersets(
        candidates.select("shape", F.inline("keys")).distinct(), inverted_index
    )
    return (
        candidates.select(F.col("run_id").alias("target_run_id"), "shape"),
        source_shapes,
        supersets,
    )


def _missing_key_counts() -> list[Column]:
    return [
        (F.col(f"source_{name}") - F.col(name)).alias(f"missing_{name}")
        for name in _KEYED_TABLES
    ]


def _blocking_key() -> Column:
    return F.concat("start_time", F.lit(":"), "experiment_name").alias("moment")


def _key_counts(prefix: str = "") -> list[Column]:
    return [
        F.count_if(F.col("key").startswith(f"{name}:")).alias(prefix + name)
        for name in _KEYED_TABLES
    ]


def _find_partial_copy_candidates(
    target_experiments: DataFrame, target_runs: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return run_id, moment, `keys` as (moment, key) pairs, and their digest as `shape` for unlogged 'RUNNING' runs.

    Keys are prefixed with their table name. Every run also gets an empty sentinel key, so no key set is empty.
    """
    logged = ledger.select(F.col("target_run_id").alias("run_id")).distinct()
    unlogged = target_runs.where("status = 'RUNNING' AND start_time IS NOT NULL").join(
        logged, "run_id", "left_anti"
    )

    def prefix_keys(table: str) -> Column:
        return F.transform(
            list_or_empty(table),
            lambda entry: F.concat(F.lit(f"{table}:"), entry["key"]),
        )

    key_names = F.concat(F.array(F.lit("")), *map(prefix_keys, _KEYED_TABLES))
    keys = F.transform(
        key_names, lambda key: F.struct(_blocking_key(), key.alias("key"))
    )
    run_keys = with_experiment_name(unlogged, target_experiments).select(
        "run_id", _blocking_key(), keys.alias("keys")
    )
    return run_keys.withColumn("shape", array_digest(F.col("keys"), "moment", "key"))


def _get_source_keys(source: Tables, blocks: DataFrame) -> DataFrame:
    """Return run_id, key and moment for the source runs whose blocking key is in `blocks`.

    Keys use the same format as in `_find_partial_copy_candidates`.
    """
    named = with_experiment_name(
        source.runs.where("start_time IS NOT NULL"), source.experiments
    )
    runs = stage(
        salted_join(
            named.select("run_id", _blocking_key()),
            blocks,
            "moment",
            "left_semi",
            spread_by="run_id",
        )
    )
    keys = [
        source[name].select("run_id", F.concat(F.lit(f"{name}:"), "key").alias("key"))
        for name in _KEYED_TABLES
    ]
    run_keys = RunFilter(runs).passing(union_all(keys)).distinct()
    return run_keys.join(runs, "run_id").unionByName(runs.withColumn("key", F.lit("")))


def _find_key_supersets(target_keys: DataFrame, inverted_index: DataFrame) -> DataFrame:
    """Pair each target `shape` and its param and metric counts with every `source_shape` that contains all its keys.

    Both inputs have one row per shape and key. Any superset must contain the target's rarest key, so filtering on that
    key first prunes the search without losing matches.
    """
    join_keys = ["moment", "key"]
    rarest_keys = (
        salted_join(
            target_keys,
            inverted_index.groupBy(*join_keys).count(),
            join_keys,
            "left",
            spread_by="shape",
        )
        .groupBy("shape")
        .agg(
            F.min(F.struct("count", *join_keys)).alias("rarest"),
            F.count("*").alias("needed"),
        )
        .select("shape", "needed", "rarest.moment", "rarest.key")
    )
    candidate_pairs = salted_join(
        inverted_index, rarest_keys, join_keys, spread_by="source_shape"
    ).drop(*join_keys)
    return (
        candidate_pairs.join(target_keys, "shape")
        .join(inverted_index, ["source_shape", "key"], "left_semi")
        .groupBy("shape", "source_shape", "needed")
        .agg(F.count("*").alias("found"), *_key_counts())
        .where("found = needed")
    )
