"""Transform tags, params and metrics ("entries") and convert between their three formats.

* Flat: one table per kind, as persisted in a store.
* Long: one table of run_id, kind, key, text_value and metric_value, with one row per key, for comparing stores.
* Nested: one row per run with an array per kind, as returned by a server.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.model import ENTRY_KINDS, NESTED_RUNS_SCHEMA, RUN_COLUMNS, Tables

ENTRY_FIELDS = ("kind", "key", "text_value", "metric_value")


def latest_point() -> Column:
    """Aggregate metric points to the one with the highest step, then time, then value. NaN sorts highest."""
    return F.max(F.struct("step", "logged_time", "value"))


def latest_points(metrics: DataFrame) -> DataFrame:
    """Return the latest point per run and key. Partial aggregation reduces metric histories before the shuffle."""
    return (
        metrics.groupBy("run_id", "key")
        .agg(latest_point().alias("point"))
        .select("run_id", "key", "point.*")
    )


def strip_tags(tags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop tags whose key is in `keys`. Matching is exact: no prefix matching, case folding or trimming."""
    return tags.where(~F.col("key").isin(*keys))


def strip_tag_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop tags whose key is in `keys` from long-format entries. Params and metrics are unaffected."""
    return entries.where((F.col("kind") != "tag") | ~F.col("key").isin(*keys))


def get_removed_tags(tags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct tags that `strip_tags` drops."""
    return tags.where(F.col("key").isin(*keys)).distinct()


def get_tag_values(tags: DataFrame, key: str, column: str) -> DataFrame:
    """Return run_id and the value of tag `key`, aliased as `column`, for runs that have the tag."""
    return (
        tags.where(F.col("key") == key)
        .select("run_id", F.col("value").alias(column))
        .distinct()
    )


def nested_tag(key: str) -> Column:
    """Return the value of tag `key` in a nested run, or null if it is missing."""
    return F.get(F.filter("tags", lambda tag: tag["key"] == key), 0)["value"]


def list_or_empty(name: str) -> Column:
    """Return the named array column of a nested run, replacing null with an empty array."""
    return F.coalesce(name, F.array().cast(NESTED_RUNS_SCHEMA[name].dataType))


def to_long_entries(
    tables: Tables, dropped_tags: Sequence[str] = (), *, keep_repeats: bool = False
) -> DataFrame:
    """Return long-format entries with each metric's latest value. `keep_repeats` skips the deduplication shuffle."""

    def to_long(df: DataFrame, kind: str) -> DataFrame:
        return df.select("run_id", *_entry_fields(kind, F.col("key"), F.col("value")))

    texts = to_long(strip_tags(tables.tags, dropped_tags), "tag").unionByName(
        to_long(tables.params, "param")
    )
    return (texts if keep_repeats else texts.distinct()).unionByName(
        to_long(latest_points(tables.metrics), "metric")
    )


def get_run_entries(tables: Tables) -> DataFrame:
    """Return a store's long-format entries with their experiment_id. Entries without a matching run are dropped."""
    return (
        to_long_entries(tables)
        .join(tables.runs, "run_id")
        .select("experiment_id", "run_id", *ENTRY_FIELDS)
    )


def nested_entries(dropped_tags: Sequence[str] = ()) -> Column:
    """Combine the entries of a nested run into one array of `ENTRY_FIELDS` structs."""
    arrays = {name: list_or_empty(name) for name in ENTRY_KINDS}
    arrays["tags"] = F.filter(
        arrays["tags"], lambda tag: ~tag["key"].isin(*dropped_tags)
    )

    def to_long(entries: Column, kind: str) -> Column:
        return F.transform(
            entries,
            lambda entry: F.struct(*_entry_fields(kind, entry["key"], entry["value"])),
        )

    return F.concat(
        *[to_long(arrays[name], kind) for name, kind in ENTRY_KINDS.items()]
    )


def unnest_entries(nested_runs: DataFrame) -> DataFrame:
    """Explode nested runs into long-format entries. Keys are already unique, so no shuffle is needed."""
    return nested_runs.select("run_id", F.inline(nested_entries()))


def unnest_files(nested_runs: DataFrame) -> DataFrame:
    """Explode the file listings of nested runs into run_id, path, size and checksum."""
    return nested_runs.select("run_id", F.inline("files"))


def collect_entry_lists() -> list[Column]:
    """Aggregate a run's long-format entries into tags, params and metrics arrays, each sorted by key."""

    def build_entry(kind: str) -> Column:
        value = F.col("metric_value" if kind == "metric" else "text_value")
        return F.when(F.col("kind") == kind, F.struct("key", value.alias("value")))

    return [
        F.sort_array(F.collect_list(build_entry(kind))).alias(name)
        for name, kind in ENTRY_KINDS.items()
    ]


def nest_runs(tables: Tables, files: DataFrame | None = None) -> DataFrame:
    """Return each run with sorted tags, params and metrics arrays, plus a `files` array if a listing is given.

    Each row holds one value per key, without metric history. Tags and params are collected and deduplicated map-side,
    so each needs only one shuffle.
    """
    entry = F.struct("key", "value")
    aggregations = {
        "tags": (tables.tags, F.collect_set(entry)),
        "params": (tables.params, F.collect_set(entry)),
        "metrics": (latest_points(tables.metrics), F.collect_list(entry)),
    }
    if files is not None:
        aggregations["files"] = (
            files,
            F.collect_list(F.struct("path", "size", "checksum")),
        )
    nested_runs = tables.runs
    for name, (df, agg_expr) in aggregations.items():
        per_run = df.groupBy("run_id").agg(F.sort_array(agg_expr).alias(name))
        # The arrays are already partitioned by run_id and are far larger than Spark estimates from compressed files.
        nested_runs = nested_runs.join(per_run.hint("merge"), "run_id", "left")
    return nested_runs.withColumns({name: list_or_empty(name) for name in aggregations})


def flatten_runs(
    nested_runs: DataFrame, carry: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Flatten nested runs into runs, tags, params and metrics tables, each including the `carry` columns.

    Nested metrics have no step or time, so both are set to 0.
    """
    entry_tables = {
        name: nested_runs.select("run_id", F.inline(name), *carry)
        for name in ENTRY_KINDS
    }
    zero = F.lit(0).cast("long")
    entry_tables["metrics"] = entry_tables["metrics"].withColumns(
        {"step": zero, "logged_time": zero}
    )
    return {"runs": nested_runs.select(*RUN_COLUMNS, *carry), **entry_tables}


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _entry_fields(kind: str, key: Column, value: Column) -> list[Column]:
    is_metric = kind == "metric"
    return [
        F.lit(kind).alias("kind"),
        key.alias("key"),
        (F.lit(None).cast("string") if is_metric else value).alias("text_value"),
        (value if is_metric else F.lit(None).cast("double")).alias("metric_value"),
    ]
