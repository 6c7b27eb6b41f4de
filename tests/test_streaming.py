"""Tests for streaming jobs with late and duplicate rows, restarting each job between input batches."""

import json
import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from runshift import Batch, streaming
from runshift.model import SCHEMAS
from runshift.session import session_settings
from runshift.streaming import upserts
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    new_run_id,
    make_tables,
)

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def source(spark):
    experiments = [("1", "one"), ("2", "two"), ("3", "idle")]
    return make_tables(
        spark, experiments=experiments, runs=[("a", "1"), ("b", "1"), ("c", "2")]
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to each input stream, runs the job until caught up, and returns its result."""

    def run_job(job, *input_batches):
        input_dirs = [
            f"{tmp_path}/inbox-{index}" for index in range(len(input_batches))
        ]
        for schema, rows, input_dir in zip(job.inputs, input_batches, input_dirs):
            make_df(spark, schema, rows).write.mode("append").parquet(input_dir)
        job.follow(*input_dirs).awaitTermination()
        return job.result()

    return run_job


def snapshot(delivery_id, minute, run_id, experiment_id, status, **data):
    info = {"run_id": run_id, "experiment_id": experiment_id, "status": status}
    return (
        delivery_id,
        timestamp_at(minute),
        timestamp_at(),
        json.dumps({"info": info, "data": data}),
    )


def test_latest_metrics_keeps_highest_ranked_point_regardless_of_arrival_order(
    spark, deliver, folder
):
    first_batch = [
        ("r", "a", 1.0, 5, 50),
        ("r", "b", 1.0, 5, 50),
        ("r", "c", math.inf, 5, 50),
    ]
    second_batch = [
        ("r", "a", 9.0, 4, 99),
        ("r", "b", 0.0, 6, 1),
        ("r", "c", math.nan, 5, 50),
    ]
    deliver(streaming.LatestMetrics(spark, folder), first_batch)
    result = deliver(streaming.LatestMetrics(spark, folder), second_batch)
    assert_rows_equal(
        result,
        [("r", "a", 5, 50, 1.0), ("r", "b", 6, 1, 0.0), ("r", "c", 5, 50, math.nan)],
    )


def test_throughput_recovers_from_crash_after_write_and_uses_utc_hours(
    spark, deliver, folder
):
    class CrashAfterWriteJob(streaming.CopyThroughput):
        def write_batch(self, df, batch_id):
            super().write_batch(df, batch_id)
            raise InterruptedError

    first_batch = [
        ("t1", "a", "b1", timestamp_at(59.9), 10),
        ("t2", "a", "b1", timestamp_at(60), None),
    ]
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.streaming.stateStore.providerClass": HDFS_STATE_STORE_PROVIDER,
    }
    with session_settings(spark, conf_overrides):
        with pytest.raises(StreamingQueryException):
            deliver(CrashAfterWriteJob(spark, folder), first_batch)
        result = deliver(
            streaming.CopyThroughput(spark, folder),
            [first_batch[0], ("t3", "b", "b1", timestamp_at(0), 30)],
        )
        assert_rows_equal(
            result,
            [
                ("b1", timestamp_at(0), 2, 2, 40, 30),
                ("b1", timestamp_at(60), 1, 0, None, None),
            ],
        )


def test_progress_counts_repeatedly_copied_run_once(spark, deliver, folder, source):
    first_batch = [
        ("t1", "a", "b1", timestamp_at(5)),
        ("t2", "ghost", "b1", timestamp_at(99)),
    ]
    result = deliver(streaming.MigrationProgress(spark, folder, source), first_batch)
    assert_rows_equal(
        result,
        [("1", 2, 1, 1, timestamp_at(5)), ("2", 1, 0, 1, None), ("3", 0, 0, 0, None)],
    )
    result = deliver(
        streaming.MigrationProgress(spark, folder, source),
        [("t4", "c", "b2", timestamp_at(1))],
    )
    assert_rows_equal(
        result,
        [
            ("1", 2, 1, 1, timestamp_at(5)),
            ("2", 1, 1, 0, timestamp_at(1)),
            ("3", 0, 0, 0, None),
        ],
    )
    result = deliver(
        streaming.MigrationProgress(spark, folder, source),
        [("t3", "a", "b2", timestamp_at(7))],
    )
    assert_rows_equal(
        result.where("experiment_id = '1'"), [("1", 2, 1, 1, timestamp_at(7))]
    )


def test_progress_does_not_double_count_replayed_micro_batch(
    spark, deliver, folder, source, monkeypatch
):
    class CrashAfterWriteJob(streaming.MigrationProgress):
        def write_batch(self, df, batch_id):
            super().write_batch(df, batch_id)
            raise InterruptedError

    monkeypatch.setattr(upserts, "BATCHES_PER_GENERATION", 1)
    deliver(
        streaming.MigrationProgress(spark, folder, source),
        [("t1", "a", "b1", timestamp_at(5))],
    )
    with pytest.raises(StreamingQueryException):
        deliver(
            CrashAfterWriteJob(spark, folder, source),
            [("t2", "a", "b1", timestamp_at(2)), ("t3", "b", "b1", timestamp_at(3))],
        )
    result = deliver(
        streaming.MigrationProgress(spark, folder, source),
        [("t3", "b", "b1", timestamp_at(3))],
    )
    assert_rows_equal(
        result.where("experiment_id = '1'"), [("1", 2, 2, 0, timestamp_at(5))]
    )


def test_late_fault_merges_bursts_at_session_gap_boundary(
    spark, deliver, folder, source
):
    first_batch = [
        ("a", "create", None, timestamp_at(1)),
        ("a", "params", None, timestamp_at(21)),
        ("a", "status", None, timestamp_at(31.001)),
    ]
    assert (
        deliver(streaming.FaultBursts(spark, folder, source.runs), first_batch).count()
        == 3
    )
    second_batch = [
        first_batch[0],
        ("b", "create", "x", timestamp_at(11)),
        ("c", "create", "x", timestamp_at(25)),
        ("ghost", "create", "x", timestamp_at(25)),
    ]
    assert_rows_equal(
        deliver(streaming.FaultBursts(spark, folder, source.runs), second_batch),
        [
            ("1", timestamp_at(1), timestamp_at(21), 3, 2),
            ("1", timestamp_at(31.001), timestamp_at(31.001), 1, 1),
            ("2", timestamp_at(25), timestamp_at(25), 1, 1),
        ],
    )


def test_copy_lag_joins_runs_and_copies_in_either_arrival_order(spark, deliver, folder):
    def make_job():
        return streaming.CopyLag(spark, folder, deadline=timedelta(minutes=10))

    def make_finished_runs(*run_ids):
        return [
            (run_id, "1", "FINISHED", None, int(timestamp_at().timestamp() * 1000))
            for run_id in run_ids
        ]

    first_batch = [
        ("t1", "a", "b1", timestamp_at(10)),
        ("t2", "b", "b1", timestamp_at(10)),
    ]
    first_batch += [
        ("t3", "c", "b1", timestamp_at(10.001)),
        ("t4", "c", "b1", timestamp_at(-1)),
    ]
    result = deliver(
        make_job(), [*make_finished_runs("a", "c"), ("running", "1")], first_batch
    )
    assert_rows_equal(result, [("a", "1", "t1", 600_000), ("c", "1", None, None)])
    second_batch = [
        ("t6", "a", "b1", timestamp_at(0)),
        ("t5", "a", "b1", timestamp_at(0)),
    ]
    result = deliver(make_job(), make_finished_runs("b"), second_batch)
    assert_rows_equal(
        result, [("a", "1", "t5", 0), ("b", "1", "t2", 600_000), ("c", "1", None, None)]
    )


def test_unfinished_runs_drops_run_when_it_ends(spark, deliver, folder, source):
    first_batch = [
        snapshot(1, 0, "a", "1", "RUNNING"),
        snapshot(2, 1, "b", "1", "RUNNING"),
        snapshot(3, 0, "c", "1", "RUNNING"),
    ]
    assert (
        deliver(
            streaming.UnfinishedRuns(spark, folder, source.experiments), first_batch
        ).count()
        == 3
    )
    second_batch = [
        snapshot(4, 0, "a", "2", "RUNNING"),
        snapshot(5, 0, "b", "1", "FAILED"),
        snapshot(6, 1441, "c", "1", "KILLED"),
    ]
    result = deliver(
        streaming.UnfinishedRuns(spark, folder, source.experiments), second_batch
    )
    assert_rows_equal(
        result,
        [("a", "2", 1, timestamp_at(0), True), ("b", "1", 2, timestamp_at(1), False)],
    )


@pytest.mark.parametrize("batches_per_generation", [1, 50])
def test_replica_matches_latest_snapshot(
    spark, deliver, folder, source, monkeypatch, batches_per_generation
):
    monkeypatch.setattr(upserts, "BATCHES_PER_GENERATION", batches_per_generation)
    batch = Batch("live")
    target_experiments_df = make_tables(
        spark, experiments=[("9", "two", "new/9", "active")]
    ).experiments

    def make_job():
        return streaming.RunReplication(
            spark, folder, source.experiments, target_experiments_df, batch
        )

    # The second payload is intentionally malformed.
    first_batch = [
        snapshot(1, 5, "a", "1", "RUNNING", tags={"gone": "x"}, params={"p": "1"}),
        (2, timestamp_at(), timestamp_at(), "{"),
    ]
    second_batch = [
        snapshot(
            3,
            9,
            "a",
            "2",
            "FINISHED",
            tags={"sys.user": "u", "kept": None},
            metrics={"m": "NaN"},
        )
    ]
    third_batch = [
        snapshot(4, 7, "a", "1", "RUNNING", params={"late": "1"}),
        snapshot(5, 0, "b", "1", None),
    ]
    for rows in (first_batch, second_batch, third_batch):
        result = deliver(make_job(), rows)

    run_id_a = new_run_id(batch, "a")
    run_id_b = new_run_id(batch, "b")
    assert_rows_equal(
        result,
        [
            ("a", run_id_a, 3, "two", "FINISHED", 1, 0, 1),
            ("b", run_id_b, 5, "one", None, 0, 0, 0),
        ],
    )
    target = make_job().target()
    assert_rows_equal(target.experiments.select("name"), [("one",), ("two",)])
    assert_rows_equal(target.tags, [(run_id_a, "kept", None)])
    assert_rows_equal(
        target.metrics.select("run_id", "key", "value"), [(run_id_a, "m", math.nan)]
    )
    assert_rows_equal(make_job().quarantine.read(), [(2, "malformed", "{")])


def test_read_skips_generations_before_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "BATCHES_PER_GENERATION", 2)
    table = upserts.UpsertTable(
        spark, str(tmp_path), SCHEMAS["tags"], upserts.latest_per_key("run_id", "key")
    )
    for batch_id, key in [
        (0, "old"),
        (1, "k"),
        (2, "k"),
        (4, "k"),
        (4, "k"),
        (-1, "old"),
    ]:
        table.upsert(
            make_df(spark, SCHEMAS["tags"], [("r", key, str(batch_id))]), batch_id
        )
    assert_rows_equal(table.read(), [("r", "old", "0"), ("r", "k", "4")])
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {"0000000002"}
