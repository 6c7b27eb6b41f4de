"""Tests for safeguards against silent data loss or duplication at size limits, on resume, and across stores."""

import json
import re

import pytest
from pyspark.sql import functions as F

from runshift import (
    STRICT,
    Batch,
    Dump,
    Migration,
    migrate_store,
    open_store,
    take_dump,
)
from runshift.cli import main
from runshift.jobs import browse, lineage, migrate, steps
from runshift.jobs.common import CUTOVER_BATCH
from runshift.model import DELIVERIES_SCHEMA, EXPERIMENT_FAULTS_SCHEMA
from runshift.operators import skew
from runshift.operators.documents import classify_deliveries
from runshift.operators.lineage import with_parent_link
from runshift.session import session_settings
from runshift.sources.base import MAX_PUSHDOWN_IDS, ReadOnlyStore
from runshift.sources.folder import FolderStore
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    make_tables,
    write_dump,
)

EXPERIMENTS = [("1", "name", None, "active")]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class RunRejectingStore(FolderStore):
    """A folder store that simulates an interruption when appending to the runs table."""

    def append_table(self, name, df):
        if name == "runs":
            raise InterruptedError
        super().append_table(name, df)


def test_parses_valid_documents_with_oversized_keys_and_values(spark):
    def make_body(**data):
        return json.dumps(
            {
                "info": {"run_id": "r", "experiment_id": "1", "start_time": 5},
                "data": data,
            }
        )

    long_key = "k" * 60_000
    valid = [
        make_body(tags={"k": "v" * 21_000_000}),
        make_body(tags={long_key: "v"}, metrics={"m": "NaN"}, other=[1]),
    ]
    # Intentionally malformed documents.
    invalid = [valid[1][:-1], valid[1] + "{}", f"[{valid[1]}]"]
    invalid += [make_body(tags={long_key: 1}), make_body(metrics={long_key: True})]
    deliveries = make_df(
        spark, "delivery_id long, body string", list(enumerate(valid + invalid))
    ).to(DELIVERIES_SCHEMA)
    classified = classify_deliveries(
        deliveries, make_tables(spark, experiments=EXPERIMENTS).experiments
    )
    rejected = [
        (delivery_id, "malformed", None, None, None) for delivery_id in range(2, 7)
    ]
    assert_rows_equal(
        classified.selectExpr(
            "delivery_id",
            "reason",
            "start_time",
            "length(tags[0].key)",
            "length(tags[0].value)",
        ),
        [(0, None, 5, 1, 21_000_000), (1, None, 5, 60_000, 1), *rejected],
    )


@pytest.mark.parametrize(
    "unknown",
    ["[" * 1_200 + "]" * 1_200, "0." + "1" * 1_200],
    ids=["nesting", "digits"],
)
def test_parses_short_document_exceeding_parser_limits(spark, unknown):
    body = '{"info": {"run_id": "r", "experiment_id": "1"}, "other": ' + unknown + "}"
    deliveries = make_df(spark, "delivery_id long, body string", [(1, body)]).to(
        DELIVERIES_SCHEMA
    )
    classified = classify_deliveries(
        deliveries, make_tables(spark, experiments=EXPERIMENTS).experiments
    )
    assert_rows_equal(classified.select("run_id", "reason"), [("r", None)])


@pytest.mark.parametrize("selected", [MAX_PUSHDOWN_IDS, MAX_PUSHDOWN_IDS + 1])
def test_run_selector_receives_only_runs_of_selected_experiments(
    spark, tmp_path, selected
):
    ids = [f"{i:03}" for i in range(MAX_PUSHDOWN_IDS + 20)]
    tables = make_tables(
        spark,
        experiments=list(zip(ids, ids)),
        runs=[(id_, id_, "FINISHED") for id_ in ids],
    )
    report = Migration(
        ReadOnlyStore(spark, tables), FolderStore(spark, str(tmp_path))
    ).copy_experiments(
        all_experiments=True,
        among=make_df(spark, "experiment_id string", zip(ids[:selected])),
        choose_runs=lambda source: source.runs.orderBy(F.desc("run_id")).limit(1),
    )
    assert_rows_equal(report.run_map().select("source_run_id"), [(ids[selected - 1],)])


def test_results_are_written_after_target_and_resume_needs_only_batch_id(
    spark, tmp_path
):
    tables = make_tables(
        spark,
        experiments=EXPERIMENTS,
        runs=[("r", "1", "FINISHED")],
        metrics=[("r", "m", 1.0, 3, 4)],
    )
    source = ReadOnlyStore(spark, tables)
    settings = {
        "all_experiments": True,
        "policy": STRICT,
        "report_dir": f"{tmp_path}/reports",
    }
    with pytest.raises(InterruptedError):
        migrate_store(
            source,
            RunRejectingStore(spark, f"{tmp_path}/new", create=True),
            batch=Batch("b", 77),
            **settings,
        )
    assert not list(tmp_path.glob("reports/*/*results*"))

    target = FolderStore(spark, f"{tmp_path}/new")
    assert migrate_store(source, target, batch=Batch("b"), **settings).batch == Batch(
        "b", 77
    )
    stored = target.read()
    assert_rows_equal(
        stored.runs.join(stored.metrics, "run_id").select("start_time", "logged_time"),
        [(77, 77)],
    )
    assert len(list(tmp_path.glob("reports/*/results"))) == 1


def test_run_ids_stay_unique_across_repeated_migrations(spark, tmp_path):
    first = Dump(
        spark,
        write_dump(
            tmp_path / "first",
            src_experiments=EXPERIMENTS,
            src_runs=[("r", "1", "FINISHED")],
        ),
    )
    migrate.migrate_store(spark, first.folder, output_dir=f"{tmp_path}/a")
    second = take_dump(
        first.source_store(), first.target_store(f"{tmp_path}/a"), f"{tmp_path}/second"
    )
    migrate.migrate_store(spark, second.folder, output_dir=f"{tmp_path}/b")
    for runs in (
        second.target_store(f"{tmp_path}/b").read().runs,
        steps.append_runs(spark, second.folder),
    ):
        assert_rows_equal(runs.groupBy("run_id").count().select("count"), [(1,), (1,)])
    report = migrate_store(
        second.source_store(),
        second.target_store(),
        all_experiments=True,
        batch=CUTOVER_BATCH,
    )
    assert report.batch.id == "cutover.2"


def test_lost_files_and_failed_experiments_are_reported(spark, tmp_path, capsys):
    experiments = [*EXPERIMENTS, ("2", "", None, "active")]
    tables = make_tables(
        spark,
        experiments=experiments,
        runs=[("r", "1", "FINISHED")],
        artifacts=[("r", "w", None)],
    )
    source = open_store(spark, f"{tmp_path}/old", create=True)
    source.append(**tables.open("experiments", "runs", "artifacts"))
    faults = make_df(
        spark,
        EXPERIMENT_FAULTS_SCHEMA,
        [("2", "denied"), ("2", "denied"), ("unknown", "denied")],
    )
    target = open_store(spark, f"{tmp_path}/a", create=True)
    report = migrate_store(
        source, target, all_experiments=True, experiment_faults=faults
    )
    assert_rows_equal(report.failed_experiments, [("2", "", ["denied"], 0)])
    assert_rows_equal(
        report.runs_with_lost_files, [("r", "1", "name", "unreadable", "w", None, 1, 0)]
    )

    main(
        [
            "migrate",
            f"{tmp_path}/old",
            f"{tmp_path}/b",
            "--all-experiments",
            "--validate",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "without their files: 1" in stdout
        and "|unreadable|w " in stdout
        and "left out: 1" in stdout
    )
    assert (
        "Runs copied: 1 of 1, failed: 0, copied without their files: 1. Experiments that failed: 1."
        in stdout
    )


def test_reserved_prefix_is_inferred_unless_specified(spark, tmp_path):
    runs = [(run_id, "1", "FINISHED") for run_id in ("parent", "child")]
    tags = [
        ("child", "theirs.parentRunId", "parent"),
        ("child", "theirs.user", "someone"),
        ("child", "sys.user", "x"),
    ]
    dump = Dump(
        spark,
        write_dump(
            tmp_path / "dump", src_experiments=EXPERIMENTS, src_runs=runs, src_tags=tags
        ),
    )
    target = open_store(spark, f"{tmp_path}/new", create=True)
    migrate_store(dump.source_store(), target, all_experiments=True)
    assert_rows_equal(target.read().tags.select("key"), [("sys.user",)])
    roots = lineage.run_hierarchy_roots(spark, dump.folder)
    assert_rows_equal(roots.select("run_id", "depth"), [("parent", 0), ("child", 1)])
    assert_rows_equal(
        steps.removed_tags(spark, dump.folder, reserved_prefix="sys.").select("key"),
        [("sys.user",)],
    )


def test_reported_artifact_paths_match_written_files(spark, odd_dump):
    paths = steps.artifact_paths(spark, odd_dump)
    written = steps.write_artifacts(spark, odd_dump).select("source_run_id", "path")
    assert_rows_equal(paths.where("arrives").select("run_id", "path"), written)
    assert not paths.where("NOT arrives").isEmpty()


def test_scan_runs_pushes_down_experiment_id_filter(spark, tmp_path):
    experiments = [("007", "a"), ("7", "b")]
    runs = [("x", "007"), ("y", "7"), ("z", "8")]
    dump_path = write_dump(
        tmp_path / "dump", src_experiments=experiments, src_runs=runs
    )
    result = browse.scan_runs(spark, dump_path, experiment_ids=["007", "8"])
    assert_rows_equal(result.select("run_id"), [("x",)])
    assert re.search(
        r"PushedFilters: \[[^]]*In\(experiment_id, \[007,8\]\).*struct<run_id",
        get_physical_plan(result),
    )


def test_salt_count_scales_with_expected_row_count(spark):
    df = spark.range(5_000).select("id", F.lit("hot").alias("key"))
    key_counts = make_df(
        spark, "key string, count long", [("hot", 100 * skew.ROWS_PER_SALT)]
    )
    settings = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, settings):
        joined = skew.evenly_salted_join(
            df, key_counts.select("key"), "key", spread_by="id", counts=key_counts
        )
        assert joined.count() == 5_000
        assert (
            joined.select(F.spark_partition_id()).distinct().count()
            > 2 * skew.EVEN_SALTS
        )


def test_parent_links_do_not_rescan_tags(spark, odd_dump):
    source = Dump(spark, odd_dump).source
    with session_settings(spark, NO_BROADCAST_CONF):
        linked = with_parent_link(
            source.runs.select(F.col("run_id").alias("source_run_id")), source
        )
        assert "key:string" not in get_physical_plan(linked)
