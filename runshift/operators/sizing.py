"""Split a migration into batches of manageable size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.model import Tables
from runshift.operators.inventory import count_keys, sum_per_experiment, with_counts
from runshift.operators.skew import with_position, with_running_total

# Every run must be created and closed, regardless of its contents.
FIXED_WORK_PER_RUN = 2


def estimate_experiment_work(source: Tables) -> DataFrame:
    """Estimate each experiment's `work`: one unit per param, metric key and file, plus a fixed overhead per run."""
    runs = with_counts(
        source.runs,
        count_keys(
            params=source.params, metrics=source.metrics, files=source.artifacts
        ),
    )
    work = F.col("params") + F.col("metrics") + F.col("files") + FIXED_WORK_PER_RUN
    return sum_per_experiment(
        source.experiments.select("experiment_id"), runs, work=work
    )


def assign_waves(workload: DataFrame, num_waves: int) -> DataFrame:
    """Assign each experiment a 1-based `wave`, in snake order (alternating round-robin) by descending work.

    The total work of any two waves differs by at most the work of the largest experiment.
    """
    cycle_index = F.col("position") % (2 * num_waves)
    wave = F.least(cycle_index + 1, 2 * num_waves - cycle_index).cast("int")
    return with_position(workload, order=[F.desc("work"), "experiment_id"]).select(
        *workload.columns, wave.alias("wave")
    )


def assign_staging_bundles(
    runs: DataFrame, artifacts: DataFrame, bundle_bytes: int
) -> DataFrame:
    """Assign each run with files a `bundle`, newest first, along with its `bytes` and cumulative `bytes_before`.

    A run belongs entirely to the bundle containing its start offset, so large runs leave gaps in the bundle numbers.
    """
    run_sizes = runs.select("run_id", "start_time").join(
        count_keys(files=artifacts).drop("files"), "run_id"
    )
    run_offsets = with_running_total(
        run_sizes, F.col("bytes"), order=[F.desc_nulls_last("start_time"), "run_id"]
    )
    bundle = F.call_function("div", F.col("total_before"), F.lit(bundle_bytes))
    return run_offsets.select(
        "run_id",
        "bytes",
        F.col("total_before").alias("bytes_before"),
        bundle.alias("bundle"),
    )
