"""Approximate aggregations using mergeable sketches: one pass over the data, with bounded state per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.operators.artifacts import get_file_sizes
from runshift.operators.experiments import with_experiment_name

# 2^14 registers or samples give a standard error below 1%.
SKETCH_BITS = 14
# The quantile rank error is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def profile_keys(tags: DataFrame, params: DataFrame) -> DataFrame:
    """Profile each tag and param key: approximate distinct runs and non-null values, and exact maximum value length."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
        ).alias(column)

    entries = tags.withColumn("kind", F.lit("tag")).unionByName(
        params.withColumn("kind", F.lit("param"))
    )
    sketches = entries.groupBy("kind", "key", _merge_group()).agg(
        build_hll_sketch("run_id"),
        build_hll_sketch("value"),
        F.max(F.length("value")).alias("longest_value"),
    )
    return sketches.groupBy("kind", "key").agg(
        F.hll_sketch_estimate(F.hll_union_agg("run_id")).alias("approx_runs"),
        F.hll_sketch_estimate(F.hll_union_agg("value")).alias("approx_values"),
        F.max("longest_value").alias("longest_value"),
    )


def estimate_file_size_quantiles(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return each experiment's readable file count, approximate file size `QUANTILES` and exact maximum size."""
    sizes = (
        get_file_sizes(artifacts)
        .where("size IS NOT NULL")
        .join(runs.select("run_id", "experiment_id"), "run_id")
    )
    quantiles = F.percentile_approx("size", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return sizes.groupBy("experiment_id").agg(
        F.count("*").alias("files"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("size").alias("largest"),
    )


def find_heavy_hitter_runs(metrics: DataFrame, share: float) -> DataFrame:
    """Return the runs with at least `share` of all metric points, and none below half that, with `approx_points`.

    A frequent-items sketch with 10 / share counters can only overestimate, and by less than share / 2 of the rows.
    """
    num_counters = F.lit(math.ceil(10 / share))
    top_k = F.lit(math.ceil(2 / share))
    sketches = metrics.groupBy(_merge_group()).agg(
        F.call_function("approx_top_k_accumulate", F.col("run_id"), num_counters).alias(
            "sketch"
        ),
        F.count("*").alias("points"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_runs = sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        F.sum("points").alias("points"),
    )
    heavy_hitters = top_runs.select(F.inline("top"), "points").where(
        F.col("count") >= 0.9 * share * F.col("points")
    )
    return heavy_hitters.select(
        F.col("item").alias("run_id"), F.col("count").alias("approx_points")
    )


def build_store_sketch(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row with a Theta `sketch` of run signatures: experiment name and start time, which copies preserve."""
    enriched = with_experiment_name(runs.where("start_time IS NOT NULL"), experiments)
    sketch = F.theta_sketch_agg(
        F.xxhash64("experiment_name", "start_time"), SKETCH_BITS
    ).alias("sketch")
    return (
        enriched.groupBy(_merge_group())
        .agg(sketch)
        .agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )


def estimate_store_overlap(
    source_sketch: DataFrame, target_sketch: DataFrame
) -> DataFrame:
    """Return one row with approximate signature counts for the source, the target, their union and intersection."""
    sketches = source_sketch.select(
        F.col("sketch").alias("source"), target_sketch.scalar().alias("target")
    )
    return sketches.select(
        F.theta_sketch_estimate("source").alias("in_source"),
        F.theta_sketch_estimate("target").alias("in_target"),
        F.theta_sketch_estimate(F.theta_union("source", "target", SKETCH_BITS)).alias(
            "in_either"
        ),
        F.theta_sketch_estimate(F.theta_intersection("source", "target")).alias(
            "in_both"
        ),
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("group")
