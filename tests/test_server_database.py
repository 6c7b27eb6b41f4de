"""Tests for migrating to and from the native server schema, with its constraints, using an in-process database."""

import math
import sys
import uuid

import pytest

from runshift import (
    FULL_HISTORY,
    Batch,
    StoreError,
    migrate_store,
    open_store,
    verify_copies,
)
from runshift.sources.base import ReadOnlyStore
from runshift.sources.server_database import ServerDatabase
from tests.support import assert_rows_equal, new_run_id, make_tables

BATCH = Batch("b1", time_ms=9_000)
RUN_KEY_COLUMNS_DDL = (
    '"run_uuid" VARCHAR(32) NOT NULL REFERENCES runs, "key" VARCHAR(10) NOT NULL'
)
METRIC_COLUMNS_DDL = '"value" DOUBLE NOT NULL, "timestamp" BIGINT NOT NULL, "step" BIGINT NOT NULL, "is_nan" BOOLEAN NOT NULL'
SETUP_SQL = f"""
    CREATE TABLE experiments (
        "experiment_id" INTEGER GENERATED ALWAYS AS IDENTITY PRIMARY KEY, "name" VARCHAR(12) NOT NULL UNIQUE,
        "artifact_location" VARCHAR(256), "lifecycle_stage" VARCHAR(32), "creation_time" BIGINT
    );
    CREATE TABLE runs (
        "run_uuid" VARCHAR(32) PRIMARY KEY, "name" VARCHAR(250), "user_id" VARCHAR(256),
        "status" VARCHAR(9) CHECK ("status" IN ('SCHEDULED', 'FAILED', 'FINISHED', 'RUNNING', 'KILLED')),
        "start_time" BIGINT, "end_time" BIGINT, "lifecycle_stage" VARCHAR(20), "artifact_uri" VARCHAR(300),
        "experiment_id" INTEGER REFERENCES experiments
    );
    CREATE TABLE tags ({RUN_KEY_COLUMNS_DDL}, "value" VARCHAR(20), PRIMARY KEY ("key", "run_uuid"));
    CREATE TABLE params ({RUN_KEY_COLUMNS_DDL}, "value" VARCHAR(20) NOT NULL, PRIMARY KEY ("key", "run_uuid"));
    CREATE TABLE metrics ({RUN_KEY_COLUMNS_DDL}, {METRIC_COLUMNS_DDL}, PRIMARY KEY ("key", "timestamp", "step", "run_uuid", "value", "is_nan"));
    CREATE TABLE latest_metrics ({RUN_KEY_COLUMNS_DDL}, {METRIC_COLUMNS_DDL}, PRIMARY KEY ("key", "run_uuid"));
    INSERT INTO experiments ("name", "lifecycle_stage") VALUES ('shared', 'active')
"""


@pytest.fixture
def url(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in SETUP_SQL.split(";"):
        connection.createStatement().execute(statement)
    connection.close()
    return url


@pytest.fixture
def target(spark, url, tmp_path):
    return open_store(
        spark, f"native:{url}", artifact_root=f"{tmp_path}/files", connections=2
    )


@pytest.fixture
def source(spark):
    tables = make_tables(
        spark,
        experiments=[("7", "shared", None, "active"), ("1", "fresh", None, "deleted")],
        runs=[
            ("a", "1", "FINISHED", 5, None, "active"),
            ("b", "7", "RUNNING", 6, None, "active"),
        ],
        tags=[("a", "note", "x"), ("a", "note", "x"), ("b", "note", None)],
        params=[("a", "seed", "007"), ("a", "rate", "")],
        metrics=[
            ("a", "loss", 0.5, 0, 1),
            ("a", "loss", math.nan, 1, 2),
            ("b", "loss", -math.inf, 0, 3),
        ],
        artifacts=[("a", "m/w", b"weights")],
    )
    return ReadOnlyStore(spark, tables)


def test_interrupted_batch_resumes_and_database_generates_experiment_ids(
    spark, source, target, url
):
    class InterruptedDatabase(ServerDatabase):
        def append_table(self, name, df):
            super().append_table(name, df.limit(1) if name == "params" else df)
            if name == "params":
                raise InterruptedError

    options = {
        "all_experiments": True,
        "batch": BATCH,
        "policy": FULL_HISTORY,
        "only_runs": True,
    }
    with pytest.raises(InterruptedError):
        migrate_store(
            source,
            InterruptedDatabase(
                spark, url, artifact_root=target.artifact_root, connections=2
            ),
            **options,
        )
    report = migrate_store(source, target, **options)

    run_id_a = new_run_id(BATCH, "a")
    run_id_b = new_run_id(BATCH, "b")
    target_tables = target.read()
    assert_rows_equal(
        report.results.select("experiment_name", "target_experiment_id"),
        [("shared", "1"), ("fresh", "2")],
    )
    assert_rows_equal(
        target_tables.runs.select("run_id", "experiment_id", "status"),
        [(run_id_a, "2", "FINISHED"), (run_id_b, "1", "RUNNING")],
    )
    assert_rows_equal(
        target_tables.tags, [(run_id_a, "note", "x"), (run_id_b, "note", "")]
    )
    assert_rows_equal(
        target_tables.params, [(run_id_a, "seed", "007"), (run_id_a, "rate", "")]
    )
    assert_rows_equal(
        target_tables.metrics.select("run_id", "value"),
        [(run_id_a, 0.5), (run_id_a, math.nan), (run_id_b, -sys.float_info.max)],
    )
    assert_rows_equal(
        report.altered_points.select("target_run_id", "key", "value", "stored_value"),
        [(run_id_b, "loss", -math.inf, -sys.float_info.max)],
    )
    assert_rows_equal(
        spark.read.jdbc(url, "latest_metrics"),
        [
            (run_id_a, "loss", 0.0, 2, 1, True),
            (run_id_b, "loss", -sys.float_info.max, 3, 0, False),
        ],
    )


def test_single_experiment_round_trips_with_artifacts(spark, source, target, tmp_path):
    migrate_store(source, target, all_experiments=True)
    final_store = open_store(spark, f"{tmp_path}/end", create=True)
    run_map_df = migrate_store(target, final_store, experiment_name="fresh").run_map()
    verification = verify_copies(
        source,
        final_store,
        run_map_df.selectExpr("target_run_id", "'a' AS source_run_id"),
    )
    assert_rows_equal(verification.copies.select("verdict"), [("faithful",)])


def test_constraint_violation_fails_only_affected_run_or_experiment(spark, target):
    finished_run_ids = ("fine", "tag", "param", "metric", "twice")
    tables = make_tables(
        spark,
        experiments=[("1", "n" * 12, None, "active"), ("2", "n" * 13, None, "active")],
        runs=[
            *[(run_id, "1", "FINISHED") for run_id in finished_run_ids],
            ("status", "1", "PAUSED"),
            ("other", "2", "FAILED"),
        ],
        tags=[
            ("fine", "k", "é" * 20),
            ("fine", "sys.workspace.runURL", "dropped"),
            ("tag", "k", "x" * 21),
        ],
        params=[("param", "k", "x" * 21), ("twice", "k", "1"), ("twice", "k", "2")],
        metrics=[("metric", "k" * 11, 1.0, 0, 0)],
    )
    report = migrate_store(
        ReadOnlyStore(spark, tables),
        target,
        all_experiments=True,
        only_runs=True,
        batch=BATCH,
    )

    assert_rows_equal(
        report.failed_runs.select("failed_run_id", "stage", "error"),
        [
            ("tag", "create", "too long: tags take 20 characters of value"),
            ("param", "params", "too long: params take 20 characters of value"),
            ("twice", "params", "invalid: several values for k"),
            ("metric", "metrics", "too long: metrics take 10 characters of key"),
            ("status", "status", "invalid: unknown status"),
        ],
    )
    assert_rows_equal(
        target.read().runs.select("run_id"), [(new_run_id(BATCH, "fine"),)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{report.folder}/refused_experiments").select(
            "experiment_name"
        ),
        [("n" * 13,)],
    )
    assert_rows_equal(
        report.failed_experiments,
        [("2", "n" * 13, ["too long: experiments take 12 characters of name"], 1)],
    )


def test_detects_server_schema_without_native_prefix(spark, url):
    assert isinstance(open_store(spark, url, create=True), ServerDatabase)


def test_native_prefix_rejects_non_database_uri(spark):
    with pytest.raises(StoreError, match="Unsupported kind of database"):
        open_store(spark, "native:/data/store")
