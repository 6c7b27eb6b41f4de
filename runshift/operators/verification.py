"""Verify copied runs and entire stores against their sources.

Entries are in long format, file listings have run_id, path, size and checksum columns, and `pairs` is a materialized
table that maps each target_run_id to compare to its source_run_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.digests import (
    array_digest,
    multiset_digest,
    set_digest,
    coalesce_digest,
)
from runshift.model import ACTIVE, Tables
from runshift.operators.entries import (
    ENTRY_FIELDS,
    to_long_entries,
    nested_entries,
    strip_tag_entries,
)
from runshift.operators.experiments import with_experiment_name
from runshift.operators.inventory import sum_per_experiment
from runshift.operators.ledger import live_copies
from runshift.operators.run_filter import RunFilter
from runshift.operators.skew import salted_join
from runshift.policy import STORE_TAGS, Policy

PAIR_KEY = ["target_run_id", "source_run_id"]
_RUN_FIELDS = (
    "experiment_id",
    "experiment_name",
    "status",
    "start_time",
    "end_time",
    "lifecycle_stage",
)


def align_entries(
    source: Tables,
    target_entries: DataFrame,
    pairs: DataFrame,
    dropped_tags: Sequence[str],
) -> DataFrame:
    """Full outer join the source and target entries of each run pair on kind and key.

    The `source` and `target` columns are structs of text_value and metric_value, which distinguishes a null value from
    a missing key. `dropped_tags` are excluded from the source.
    """
    source_entries = to_long_entries(
        RunFilter(pairs, "source_run_id").narrow(source), dropped_tags
    )
    return _align_rows(
        source_entries, target_entries, pairs, ENTRY_FIELDS[:2], ENTRY_FIELDS[2:]
    )


def align_files(
    source_files: DataFrame, target_files: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Full outer join each run pair's files on path, with `source` and `target` as structs of size and checksum."""
    return _align_rows(
        source_files, target_files, pairs, ["path"], ["size", "checksum"]
    )


def find_digest_mismatches(
    source: Tables, target: Tables, pairs: DataFrame, ignored_tags: Sequence[str]
) -> DataFrame:
    """Return the run pairs whose 128-bit entry digests differ, as candidates for `value_differences`.

    Tags and params are aggregated map-side, so they shuffle only one row per run. A duplicate row alone is enough to
    cause a mismatch.
    """

    def compute_digests(tables: Tables, side: str) -> DataFrame:
        entries = to_long_entries(tables, ignored_tags, keep_repeats=True)
        return entries.groupBy(F.col("run_id").alias(f"{side}_run_id")).agg(
            multiset_digest(*ENTRY_FIELDS).alias(side)
        )

    source_df = compute_digests(source, "source")
    expected = salted_join(
        pairs.select(*PAIR_KEY),
        source_df,
        "source_run_id",
        "left",
        spread_by="target_run_id",
    )
    joined = expected.join(compute_digests(target, "target"), "target_run_id", "left")
    return joined.where("source IS DISTINCT FROM target").select(*PAIR_KEY)


def value_differences(
    source: Tables,
    target_entries: DataFrame,
    pairs: DataFrame,
    ignored_tags: Sequence[str] = STORE_TAGS,
) -> DataFrame:
    """Return each copy's 'missing', 'extra' or 'changed' entries. The comparison is null-safe and NaN equals NaN."""
    aligned = align_entries(
        source, strip_tag_entries(target_entries, ignored_tags), pairs, ignored_tags
    )
    mismatches = aligned.where(~F.col("source").eqNullSafe(F.col("target")))
    return mismatches.select(
        *PAIR_KEY,
        "kind",
        "key",
        _presence_status().otherwise("changed").alias("problem"),
    )


def diff_run_fields(
    source: Tables,
    target: Tables,
    pairs: DataFrame,
    policy: Policy,
    target_experiment_id: str | None = None,
) -> DataFrame:
    """Return each run `field` that differs from the value expected under `policy`, with both values as strings.

    Experiments are matched by name, unless the runs were consolidated into `target_experiment_id`. Timestamps that the
    policy lets the migration or the target assign are not compared.
    """

    def pack_runs(tables: Tables, side: str) -> DataFrame:
        named_runs = with_experiment_name(tables.runs, tables.experiments, "left")
        return named_runs.select(
            F.col("run_id").alias(f"{side}_run_id"), F.struct(*_RUN_FIELDS).alias(side)
        )

    expected = {
        name: F.col("source")[name] for name in _RUN_FIELDS if name != "experiment_id"
    }
    if target_experiment_id is not None:
        del expected["experiment_name"]
        expected["experiment_id"] = F.lit(target_experiment_id)
    if not policy.keep_history:
        del expected["end_time"], expected["start_time"]
        expected["lifecycle_stage"] = F.lit(ACTIVE)
        if policy.keep_start_time:
            expected["start_time"] = F.coalesce(
                "source.start_time", "target.start_time"
            )
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            value.cast("string").alias("expected"),
            F.col("target")[name].cast("string").alias("found"),
        )
        for name, value in expected.items()
    ]
    joined = salted_join(
        pairs.select(*PAIR_KEY),
        pack_runs(source, "source"),
        "source_run_id",
        spread_by="target_run_id",
    )
    compared = joined.join(pack_runs(target, "target"), "target_run_id").select(
        *PAIR_KEY, F.inline(F.array(*fields))
    )
    return compared.where("expected IS DISTINCT FROM found")


def diff_metric_points(
    source_metrics: DataFrame, target_metrics: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return each copy's distinct 'missing' or 'extra' metric points."""
    point_cols = ["key", "step", "logged_time", "value"]
    point_dfs = [
        metrics.select("run_id", F.struct(*point_cols).alias("point"))
        .distinct()
        .withColumn("held", F.lit(True))
        for metrics in (source_metrics, target_metrics)
    ]
    aligned = _align_rows(*point_dfs, pairs, ["point"], ["held"])
    return aligned.select(
        *PAIR_KEY, "point.*", _presence_status().alias("problem")
    ).where("problem IS NOT NULL")


def diff_files(
    source_files: DataFrame, target_files: DataFrame, pairs: DataFrame
) -> DataFrame:
    """The files that are 'missing' on a copy, 'extra', 'unverifiable' for want of bytes or a listing, or 'changed'."""
    unverifiable = (
        F.isnull("source.size") | F.isnull("target.size") | F.isnull("target.checksum")
    )
    problem = (
        _presence_status()
        .when(unverifiable, "unverifiable")
        .when(F.col("source") != F.col("target"), "changed")
    )
    size_cols = [
        F.col(f"{side}.size").alias(f"{side}_size") for side in ("source", "target")
    ]
    aligned = align_files(source_files, target_files, pairs)
    return aligned.select(
        *PAIR_KEY, "path", problem.alias("problem"), *size_cols
    ).where("problem IS NOT NULL")


def reconcile(source: Tables, target: Tables, ledger: DataFrame) -> DataFrame:
    """Compare run counts by experiment name, including uncopied source runs and target runs not in the ledger."""

    def count_runs(
        tables: Tables, side: str, logged_ids: DataFrame, unmatched_col: str
    ) -> DataFrame:
        logged = (
            logged_ids.toDF("run_id").distinct().withColumn("accounted", F.lit(True))
        )
        measures = {f"{side}_runs": F.lit(1), unmatched_col: F.isnull("accounted")}
        totals = sum_per_experiment(
            tables.experiments, tables.runs.join(logged, "run_id", "left"), **measures
        )
        return totals.select(
            "name", F.col("experiment_id").alias(f"{side}_experiment_id"), *measures
        )

    source_df = count_runs(
        source,
        "source",
        live_copies(ledger, target.runs).select("source_run_id"),
        "uncopied_runs",
    )
    target_df = count_runs(
        target, "target", ledger.select("target_run_id"), "unlogged_runs"
    )
    count_cols = ["source_runs", "target_runs", "uncopied_runs", "unlogged_runs"]
    joined = source_df.join(target_df, "name", "full").fillna(0, count_cols)
    return joined.select(
        "name", "source_experiment_id", "target_experiment_id", *count_cols
    )


def nested_content_digest(ignored_tags: Sequence[str] = STORE_TAGS) -> Column:
    """Return a digest of a nested run's tags, params and metric values."""
    return array_digest(nested_entries(ignored_tags), *ENTRY_FIELDS)


def with_content_digest(
    tables: Tables, ignored_tags: Sequence[str] = STORE_TAGS
) -> DataFrame:
    """Return a store's runs with a `content` digest that matches the `nested_content_digest` of a correct copy."""
    digests = (
        to_long_entries(tables, ignored_tags)
        .groupBy("run_id")
        .agg(set_digest(*ENTRY_FIELDS).alias("content"))
    )
    return tables.runs.join(digests, "run_id", "left").withColumn(
        "content", coalesce_digest("content")
    )


def compute_experiment_fingerprints(
    experiments: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the count and combined digest of the distinct run `content` digests for each experiment name."""
    fingerprints = (
        runs.select("experiment_id", "content")
        .distinct()
        .groupBy("experiment_id")
        .agg(F.count("*").alias("contents"), set_digest("content").alias("digest"))
    )
    joined = experiments.join(fingerprints, "experiment_id", "left").fillna(
        0, ["contents"]
    )
    return joined.select("name", "contents", coalesce_digest("digest").alias("digest"))


def compare_fingerprints(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two `compute_experiment_fingerprints` results for the experiment names present in both stores."""

    def prefix_columns(fingerprints: DataFrame, side: str) -> DataFrame:
        return fingerprints.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("contents", "digest")}
        )

    joined = prefix_columns(source, "source").join(
        prefix_columns(target, "target"), "name"
    )
    is_match = (F.col("source_digest") == F.col("target_digest")).alias("same")
    return joined.select(
        "name",
        "source_contents",
        "target_contents",
        is_match,
        "source_digest",
        "target_digest",
    )


def _align_rows(
    source_rows: DataFrame,
    target_rows: DataFrame,
    pairs: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    pairs = pairs.select(*PAIR_KEY)
    source_df, target_df = [
        df.select(
            F.col("run_id").alias(f"{side}_run_id"),
            *key_cols,
            F.struct(*value_cols).alias(side),
        )
        for side, df in (
            ("source", source_rows),
            ("target", RunFilter(pairs, "target_run_id").passing(target_rows)),
        )
    ]
    expected = salted_join(
        pairs, source_df, "source_run_id", spread_by="target_run_id"
    ).drop("source_run_id")
    joined = expected.join(target_df, ["target_run_id", *key_cols], "full")
    # Join the pairs last so the caller's filter can be pushed down below this join.
    return joined.join(pairs, "target_run_id")


def _presence_status() -> Column:
    return F.when(F.isnull("target"), "missing").when(F.isnull("source"), "extra")
