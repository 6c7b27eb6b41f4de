"""Test operators on groups too large for pairwise comparison, and sketches on inputs beyond their capacity."""

import random

import pytest
from pyspark.sql import functions as F

from runshift.model import LEDGER_SCHEMA, NESTED_RUNS_SCHEMA
from runshift.operators import ledger, matching, sketches
from tests.support import assert_rows_equal, make_df, make_tables

LARGE_GROUP_SIZE = 100_000


@pytest.fixture
def store(spark):
    """Return a large store whose runs are identical except for their IDs."""
    runs = spark.range(LARGE_GROUP_SIZE).selectExpr(
        "lpad(id, 6, '0') AS run_id",
        "'1' AS experiment_id",
        "'RUNNING' AS status",
        "5L AS start_time",
    )
    return make_tables(spark, experiments=[("1", "name")]).replace(
        runs=runs,
        tags=runs.selectExpr("run_id", "'sys.runName' AS key", "'twin' AS value"),
        params=runs.selectExpr("run_id", "'seed' AS key", "'1' AS value"),
    )


@pytest.fixture
def copies(store):
    return store.runs.selectExpr(
        "*",
        "array(named_struct('key', 'sys.runName', 'value', 'twin')) AS tags",
        "array(named_struct('key', 'seed', 'value', '1')) AS params",
        "CAST(NULL AS array<struct<key: string, value: double>>) AS metrics",
    )


def test_finds_duplicates_in_single_large_group(copies):
    assert_rows_equal(
        matching.find_duplicate_runs(copies)
        .groupBy("group_size", "keep_run_id")
        .count(),
        [(LARGE_GROUP_SIZE, "000000", LARGE_GROUP_SIZE)],
    )


def test_every_source_is_a_candidate_for_every_copy(store, copies):
    recovered = matching.recover_run_map(store, store.experiments, copies)
    assert_rows_equal(
        recovered.groupBy("candidates", "source_run_id").count(),
        [(LARGE_GROUP_SIZE, None, LARGE_GROUP_SIZE)],
    )


def test_complete_copies_are_not_flagged_as_partial(spark, store, copies):
    assert matching.partial_copies(
        store, store.experiments, copies, make_df(spark, LEDGER_SCHEMA, [])
    ).isEmpty()


def test_ledger_audit_orders_many_copies_of_one_run(store):
    entries = store.runs.selectExpr(
        "run_id AS target_run_id",
        "'000000' AS source_run_id",
        "run_id AS batch_id",
        "timestamp_seconds(0) AS copied_at",
        "1L AS duration_ms",
    )
    audited = ledger.audit_ledger(entries, store.runs, store.runs)
    in_order = "copy_number = int(batch_id) + 1 AND coalesce(int(previous_batch_id), -1) = int(batch_id) - 1"
    assert audited.where(in_order).count() == LARGE_GROUP_SIZE


def test_partial_copies_with_same_start_time_match_brute_force(spark):
    rng = random.Random(0)
    all_keys = [
        (table, key)
        for table in ("params", "metrics")
        for key in ("a", "b", "", "params:a")
    ]
    sources, targets = [
        {f"{side}{i}": set(rng.sample(all_keys, rng.randint(0, 6))) for i in range(60)}
        for side in "st"
    ]

    def get_keys(run_keys, table):
        return [key for kind, key in run_keys if kind == table]

    source = make_tables(
        spark,
        experiments=[("1", "name")],
        runs=[(run_id, "1", "FINISHED", 5) for run_id in sources],
        params=[
            (run_id, key, "x")
            for run_id, run_keys in sources.items()
            for key in get_keys(run_keys, "params")
        ],
        metrics=[
            (run_id, key, 1.0, 0, 0)
            for run_id, run_keys in sources.items()
            for key in get_keys(run_keys, "metrics") * 2
        ],
    )
    target_entries = {
        run_id: [
            [(key, None) for key in get_keys(run_keys, table)]
            for table in ("params", "metrics")
        ]
        for run_id, run_keys in targets.items()
    }
    nested_runs = make_df(
        spark,
        NESTED_RUNS_SCHEMA,
        [
            (run_id, "1", "RUNNING", 5, *[None] * 4, *target_entries[run_id])
            for run_id in target_entries
        ],
    )
    assert_rows_equal(
        matching.partial_copies(
            source, source.experiments, nested_runs, make_df(spark, LEDGER_SCHEMA, [])
        ),
        [
            (
                target_id,
                source_id,
                len(get_keys(source_keys - target_keys, "params")),
                len(get_keys(source_keys - target_keys, "metrics")),
            )
            for target_id, target_keys in targets.items()
            for source_id, source_keys in sources.items()
            if target_keys < source_keys
        ],
    )


def test_finds_heavy_hitters_among_a_million_runs(spark):
    run_id = (
        F.when(F.col("id") % 3 == 0, "a third")
        .when(F.col("id") % 999 == 1, "just heavy")
        .when(F.col("id") % 2_001 == 2, "just light")
        .otherwise(F.col("id").cast("string"))
    )
    heavy_hitters = sketches.find_heavy_hitter_runs(
        spark.range(1_500_000).select(run_id.alias("run_id")), share=0.001
    )
    assert dict(heavy_hitters.collect()) == pytest.approx(
        {"a third": 500_000, "just heavy": 1_502}, abs=750
    )


def test_overlap_and_key_profile_stay_accurate_beyond_sketch_capacity(spark, store):
    def build_sketch(start, end):
        runs = spark.range(start, end).selectExpr(
            "string(id) AS run_id", "'1' AS experiment_id", "id AS start_time"
        )
        return sketches.build_store_sketch(store.experiments, runs)

    [overlap] = sketches.estimate_store_overlap(
        build_sketch(0, 500_000), build_sketch(400_000, 700_000)
    ).collect()
    assert overlap[:3] == pytest.approx((500_000, 300_000, 700_000), rel=0.03)
    assert overlap.in_both == pytest.approx(100_000, rel=0.1)

    entries = spark.range(600_000).selectExpr(
        "string(id) AS run_id", "'k' AS key", "string(id % 50000) AS value"
    )
    for row in sketches.profile_keys(entries, entries).collect():
        assert (row.approx_runs, row.approx_values) == pytest.approx(
            (600_000, 50_000), rel=0.03
        )
