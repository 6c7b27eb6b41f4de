"""DataFrame size estimates that do not trigger a Spark job, used to choose between equivalent query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a stored table, this is based on its file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`, so that Spark will broadcast `rows`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the logical plan guarantees that `df` is empty, e.g. for a table that does not exist yet."""
    max_rows = df._jdf.queryExecution().analyzed().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0
