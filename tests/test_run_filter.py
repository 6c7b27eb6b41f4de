"""Tests that RunFilter reduces shuffle volume without changing the output rows."""

import re

import pytest
from pyspark.sql import functions as F

from runshift.operators import artifacts, run_filter
from runshift.operators.copies import copy_params
from runshift.operators.entries import latest_points, union_all
from runshift.operators.run_filter import RunFilter
from runshift.policy import Batch
from runshift.session import session_settings
from runshift.sources.dump import Dump
from runshift.workspace import stage
from tests.support import assert_rows_equal, new_run_id, get_physical_plan, make_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Each case is (session settings, maximum filter size in words, maximum runs per word).
FILTER_CASES = {
    "exact": ({}, 1 << 21, 32),
    "roomy": (NO_BROADCAST_CONF, 1 << 21, 32),
    "crowded": (NO_BROADCAST_CONF, 2, 1_000),
    "too many runs": (NO_BROADCAST_CONF, 1, 1),
}


@pytest.fixture(params=FILTER_CASES)
def each_form(request, spark, monkeypatch):
    settings, max_words, max_runs_per_word = FILTER_CASES[request.param]
    monkeypatch.setattr(run_filter, "MAX_WORDS", max_words)
    monkeypatch.setattr(run_filter, "MAX_RUNS_PER_WORD", max_runs_per_word)
    with session_settings(spark, settings):
        yield


def make_run_range_df(spark, start, end):
    return spark.range(start, end).select(
        "id", F.col("id").cast("string").alias("run_id")
    )


def test_membership_is_exact_and_splits_preserve_all_rows(spark, each_form):
    df = make_run_range_df(spark, 0, 500).replace("7", None)
    runs = make_run_range_df(spark, 5, 50).replace("8", None)
    id_filter = RunFilter(runs.union(runs))
    assert_rows_equal(
        id_filter.members(df), [(i, str(i)) for i in range(5, 50) if i not in (7, 8)]
    )
    assert_rows_equal(id_filter.passing(df).union(id_filter.rejected(df)), df)
    assert_rows_equal(id_filter.members(df).union(id_filter.others(df)), df)
    assert RunFilter(runs.limit(0)).members(df).isEmpty()


def test_false_positive_rate_is_low(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        false_positives = RunFilter(make_run_range_df(spark, 0, 100_000)).passing(
            make_run_range_df(spark, 100_000, 300_000)
        )
        assert 0 < false_positives.count() < 0.015 * 200_000


def test_broadcast_filter_is_bounded_and_pushed_down_to_scan(
    spark, odd_dump, monkeypatch
):
    monkeypatch.setattr(run_filter, "MAX_WORDS", 1_000)
    with session_settings(spark, NO_BROADCAST_CONF):
        metrics = Dump(spark, odd_dump).source.metrics
        plan = get_physical_plan(
            RunFilter(make_run_range_df(spark, 0, 30_000)).members(
                metrics, latest_points
            )
        )
    assert re.search(r"pmod\(xxhash64\(run_id#\d+, 42\), 1000\)", plan)
    assert plan.index("partial_max") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize(
    "wanted", ["status != 'KILLED'", "status = 'KILLED'"], ids=["most", "few"]
)
def test_file_batches_match_deduplicated_semi_join(
    spark, odd_dump, each_form, monkeypatch, wanted
):
    monkeypatch.setattr(artifacts, "SMALL_TABLE_BYTES", 0)
    source = Dump(spark, odd_dump).source
    files = source.artifacts.union(
        make_tables(spark, artifacts=[(None, "ownerless", b"x")]).artifacts
    )
    runs = source.runs.where(wanted)
    assert_rows_equal(
        union_all(list(artifacts.iter_file_batches(files, runs))),
        files.join(runs, "run_id", "left_semi").distinct(),
    )


def test_file_content_without_duplicates_is_scanned_once_and_not_shuffled(
    spark, odd_dump, monkeypatch
):
    monkeypatch.setattr(artifacts, "SMALL_TABLE_BYTES", 0)
    source = Dump(spark, odd_dump).source
    [files] = artifacts.iter_file_batches(
        stage(source.artifacts.distinct()), source.runs.where("status != 'KILLED'")
    )
    assert files.collect()
    final_plan = get_physical_plan(files).partition("== Initial Plan ==")[0]
    assert final_plan.count("content:binary") == 1
    assert "hashpartitioning" not in final_plan


@pytest.mark.parametrize("parquet_files", [1, 12])
def test_most_files_avoid_shuffle_when_runs_exceed_filter_capacity(
    spark, monkeypatch, parquet_files
):
    monkeypatch.setattr(artifacts, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(run_filter, "MAX_WORDS", 16)
    monkeypatch.setattr(run_filter, "MAX_RUNS_PER_WORD", 6)
    df = make_run_range_df(spark, 0, 2_000).selectExpr(
        "run_id", "'w' AS path", "CAST(run_id AS binary) AS content"
    )
    files = stage(df.union(df.where("run_id LIKE '%00'")).repartition(parquet_files))
    runs = stage(make_run_range_df(spark, 100, 2_000))
    with session_settings(spark, NO_BROADCAST_CONF):
        *unshuffled, shuffled = artifacts.iter_file_batches(files, runs)
        assert_rows_equal(
            union_all([*unshuffled, shuffled]),
            files.join(runs, "run_id", "left_semi").distinct(),
        )
        assert shuffled.count() < 100
        assert not any(
            "hashpartitioning(run_id" in get_physical_plan(batch)
            for batch in unshuffled
        )


def test_copy_params_shuffles_once_and_spreads_skewed_run_across_partitions(spark):
    rows = [("large", f"k{i}", "v") for i in range(45_000)]
    rows += [(f"r{i}", "seed", "1") for i in range(200)]
    copied_runs = stage(
        make_tables(spark, runs=[("large",), *((f"r{i}",) for i in range(100))]).runs
    )
    params = stage(
        make_tables(spark, params=[*rows, *rows, (None, "seed", "1")]).params
    )
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        copied_params = copy_params(params, copied_runs, Batch("b"))
        exchanges = re.findall(
            r"Exchange hashpartitioning\((.*)\)", get_physical_plan(copied_params)
        )
        assert not any("key#" in keys for keys in exchanges)
        assert (
            copied_params.where("value = 'v'")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
        assert_rows_equal(
            copied_params,
            [
                (new_run_id(Batch("b"), run_id), *rest)
                for run_id, *rest in rows[:45_100]
            ],
        )
