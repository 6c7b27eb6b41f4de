"""Aggregate key, row and artifact counts per run and per experiment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.operators.entries import union_all


def count_keys(**tables: DataFrame) -> DataFrame:
    """Count distinct keys per run in each table, naming each output column after its keyword argument.

    Pass an artifacts table as `files` to also get a `bytes` column. File content is read only if `bytes` is used.
    """
    items = (
        _union_items(tables)
        .groupBy("run_id", "table", "item")
        .agg(F.max("size").alias("size"))
    )
    return _count_per_run(items, list(tables))


def count_rows(**tables: DataFrame) -> DataFrame:
    """Count rows per run like `count_keys`, but without deduplicating, so that duplicate writes are visible."""
    return _count_per_run(_union_items(tables), list(tables))


def with_counts(df: DataFrame, counts: DataFrame, on: str = "run_id") -> DataFrame:
    """Left join `counts` onto `df`, filling missing counts with zero."""
    count_cols = [
        F.coalesce(name, F.lit(0)).alias(name) for name in counts.columns if name != on
    ]
    return df.join(counts, on, "left").select(*df.columns, *count_cols)


def sum_per_experiment(
    experiments: DataFrame, runs: DataFrame, /, **measures: Column | str
) -> DataFrame:
    """Add the sum of each measure over an experiment's runs, or zero if it has none. Booleans count as 0 or 1.

    Runs are aggregated before the join, so a large experiment does not skew it.
    """
    sums = [
        F.sum(
            (F.col(measure) if isinstance(measure, str) else measure).cast("long")
        ).alias(name)
        for name, measure in measures.items()
    ]
    return with_counts(
        experiments, runs.groupBy("experiment_id").agg(*sums), "experiment_id"
    )


def _union_items(tables: Mapping[str, DataFrame]) -> DataFrame:
    def select_items(name: str, df: DataFrame) -> DataFrame:
        item_col, size = (
            ("path", F.octet_length("content"))
            if name == "files"
            else ("key", F.lit(0))
        )
        return df.select(
            "run_id",
            F.lit(name).alias("table"),
            F.col(item_col).alias("item"),
            size.alias("size"),
        )

    return union_all([select_items(name, df) for name, df in tables.items()])


def _count_per_run(items: DataFrame, table_names: Sequence[str]) -> DataFrame:
    counts = [F.count_if(F.col("table") == name).alias(name) for name in table_names]
    if "files" in table_names:
        counts.append(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))
    return items.groupBy("run_id").agg(*counts)
