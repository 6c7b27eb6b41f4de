"""Joins and window calculations that stay parallel when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runshift.sizes import is_broadcastable
from runshift.workspace import stage_and_count

ROWS_PER_SALT = 10_000
MAX_SALTS = 10_000
MAX_SALTED_KEYS = 1_000
EVEN_SALTS = 16
# A power of two, so that no range spans two partitions.
ROWS_PER_RANGE = 4_096
# Ranges are enlarged to keep their count within this limit, plus one per partition. This bounds the number of partial
# sums that one task accumulates.
MAX_RANGES = 100_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    counts: DataFrame | None = None,
    min_salts: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the hot keys of `rows` to distribute them across tasks.

    Each hot key gets salts in proportion to its row count, and only its `lookup` rows are replicated, once per salt.
    The result matches a plain join. At most `MAX_SALTED_KEYS` hot keys are broadcast; any key beyond that limit has
    under 0.1% of the rows and is joined unsalted. Salting is skipped if `lookup` is small enough to broadcast.

    Args:
        spread_by: A column of `rows` that varies within a join key. Salts are derived from its hash, so they are
            deterministic across task retries.
        counts: Precomputed row `count` per join key, which saves a pass over `rows`. Rare keys may be omitted.
        min_salts: Minimum number of salts per key, including rare keys.
        distinct: Whether to deduplicate the result. Duplicates share a salt, so this needs no extra shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        joined = rows.join(lookup, join_keys, how)
        return joined.distinct() if distinct else joined
    hot_keys = F.broadcast(
        (rows.groupBy(*join_keys).count() if counts is None else counts)
        .select(
            *join_keys,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
        .where("_salts > 1")
        .orderBy(F.desc("_salts"), *join_keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.greatest("_salts", F.lit(min_salts))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Null join keys never match, so those rows can go to any partition.
    has_null_key = reduce(or_, map(F.isnull, join_keys))
    left = with_salt(
        rows,
        F.pmod(
            F.xxhash64(spread_by), F.when(has_null_key, MAX_SALTS).otherwise(num_salts)
        ),
    )
    right = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    joined = left.join(right, [*join_keys, "_salt"], how)
    return (joined.distinct() if distinct else joined).drop("_salt")


def evenly_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a `salted_join` without counting `rows` first, for inputs that are streaming or expensive to recompute.

    Every key gets at least `EVEN_SALTS` salts, and hot keys get more in proportion to their expected `counts`.
    """
    expected_counts = lookup.limit(0).groupBy(on).count() if counts is None else counts
    return salted_join(
        rows,
        lookup,
        on,
        how,
        spread_by=spread_by,
        counts=expected_counts,
        min_salts=EVEN_SALTS,
    )


def with_running_total(
    rows: DataFrame,
    weight: Column,
    *,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add `total_before`, the sum of `weight` over a group's preceding rows, and `group_total`, the group's full sum.

    A plain window would sort each group in one task. Instead, rows are sorted globally and split into small ranges.
    Each range is summed independently, and only the partial sums are accumulated in order. `order` must be unique
    within a group.
    """
    sorted_rows, [row_count] = stage_and_count(
        rows.withColumns({"_weight": weight, "_group": F.struct(F.lit(0), *group)})
        .repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_row", F.monotonically_increasing_id()),
        F.lit(True),
    )
    range_length = (
        ROWS_PER_RANGE << (row_count // (ROWS_PER_RANGE * MAX_RANGES)).bit_length()
    )
    ranges = sorted_rows.withColumn(
        "_range", F.call_function("div", F.col("_row"), F.lit(range_length))
    ).drop("_row")
    group_window = Window.partitionBy("_group")
    offsets = (
        ranges.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group",
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    range_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges.join(offsets, ["_group", "_range"])
        .withColumn(
            "total_before",
            F.col("_offset") + F.sum("_weight").over(range_window) - F.col("_weight"),
        )
        .drop("_group", "_range", "_weight", "_offset")
    )


def with_position(
    rows: DataFrame, *, order: Sequence[Column | str], group: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 0-based row number within each group, and `group_size`."""
    numbered = with_running_total(rows, F.lit(1), order=order, group=group)
    return numbered.withColumnsRenamed(
        {"total_before": "position", "group_total": "group_size"}
    )
