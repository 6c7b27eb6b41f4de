"""Test the physical plan properties that jobs need in order to scale."""

import re

import pytest

from runshift.cli import get_dump_jobs
from runshift.jobs.common import CUTOVER_BATCH, copied_runs
from runshift.operators import copies, selection
from runshift.operators.artifacts import find_invalid_files
from runshift.policy import FULL_HISTORY
from runshift.session import session_settings
from runshift.sources.dump import Dump
from runshift.workspace import stage
from tests.support import get_physical_plan, get_sample_dump_path

READ_ONLY_MODULES = ("browse", "reports", "audit", "sizing")
READ_ONLY_JOBS = {
    name: job
    for name, job in get_dump_jobs().items()
    if job.__module__.endswith(READ_ONLY_MODULES)
}
# These two tables are bounded in size, so they are safe to broadcast.
FREQUENT_KEYS_PATTERN = re.compile(r"TakeOrderedAndProject\(limit=1000,")
RUN_FILTER_WORDS_PATTERN = re.compile(r"HashAggregate.*output=\[_word#\w+, _bits#\w+\]")


@pytest.fixture
def dump(spark):
    """Yield a sample dump with automatic broadcast joins disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield Dump(spark, get_sample_dump_path("sf0.01"))


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_joins_python_udfs_or_unbounded_broadcasts(spark, dump, name):
    plan = get_physical_plan(READ_ONLY_JOBS[name](spark, dump.folder))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|MapInArrow", plan)
    for broadcast in re.findall(
        r"BroadcastExchange.*\n(?:.*- (?:Filter|Project) .*\n)*(.*)", plan
    ):
        assert FREQUENT_KEYS_PATTERN.search(
            broadcast
        ) or RUN_FILTER_WORDS_PATTERN.search(broadcast)


@pytest.mark.parametrize("name", ["run_counts", "runs_with_artifacts"])
def test_file_counts_prune_content_column(spark, dump, name):
    assert "content" not in get_physical_plan(READ_ONLY_JOBS[name](spark, dump.folder))


def test_find_invalid_files_scans_content_only_with_pushed_filter(dump):
    scans = [
        line
        for line in get_physical_plan(
            find_invalid_files(dump.source.artifacts)
        ).splitlines()
        if "content:binary" in line
    ]
    assert len(scans) == 1
    assert "IsNull(content)" in scans[0]


def test_experiment_name_filter_is_pushed_down(dump):
    assert "EqualTo(name,Default)" in get_physical_plan(
        selection.experiment_by_name(dump.source.experiments, "Default")
    )


def test_top_runs_are_limited_before_shuffle(dump):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(selection.get_top_runs(dump.source.runs, "start_time", 3)),
    )


def test_artifact_content_is_shuffled_once(dump, capsys):
    [files] = copies.copy_artifacts(
        dump.source.artifacts, stage(copied_runs(dump)), CUTOVER_BATCH
    )
    files.explain("formatted")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*(?:content|first)#", capsys.readouterr().out
            )
        )
        == 1
    )


def test_aqe_splits_skewed_metric_history(spark, dump):
    copied = stage(copied_runs(dump))
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_settings):
        metrics = copies.copy_metrics(
            dump.source.metrics, copied, FULL_HISTORY, CUTOVER_BATCH
        )
        metrics.collect()
    assert "skew=true" in get_physical_plan(metrics)
