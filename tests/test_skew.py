"""Tests that salting and range splitting change partitioning without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runshift.operators import skew
from runshift.session import session_settings
from tests.support import assert_rows_equal, make_df

SHUFFLE_ONLY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark, monkeypatch):
    """Yield a skewed DataFrame in which half of the rows share one key."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 3)
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 64)
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 31 != 0 THEN CAST(id % 101 AS STRING) END AS key"
    with session_settings(spark, SHUFFLE_ONLY_CONF):
        yield spark.range(6_000).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    other_rows = [(str(number), number) for number in range(50, 150)]
    return make_df(
        spark, "key string, value int", [("hot", 1), ("hot", 2), (None, 3), *other_rows]
    )


@pytest.mark.parametrize("join", [skew.salted_join, skew.evenly_salted_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, join, how):
    assert_rows_equal(
        join(rows, lookup, "key", how, spread_by="id"), rows.join(lookup, "key", how)
    )


@pytest.mark.parametrize(("hot_key", "how"), [("hot", "inner"), (None, "left")])
def test_hot_key_is_distributed_across_all_partitions(rows, lookup, hot_key, how):
    joined_df = skew.salted_join(
        rows.replace("hot", hot_key), lookup, "key", how, spread_by="id"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


@pytest.mark.parametrize("max_ranges", [20, skew.MAX_RANGES])
@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_total_matches_window_sum(rows, monkeypatch, group, max_ranges):
    monkeypatch.setattr(skew, "MAX_RANGES", max_ranges)
    order = [F.desc_nulls_last(F.nullif(F.col("id") % 3, F.lit(0))), "id"]
    weight = F.col("id") % 7
    group_window = Window.partitionBy(F.lit(0), *group)
    expected_df = rows.select(
        "*",
        F.sum(weight).over(group_window.orderBy(*order)) - weight,
        F.sum(weight).over(group_window),
    )
    totals_df = skew.with_running_total(rows, weight, order=order, group=group)
    assert_rows_equal(
        totals_df.select("key", "id", "total_before", "group_total"), expected_df
    )
