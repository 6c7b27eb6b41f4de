"""Streaming job factories. Each job is configured from a dump's static tables and stores its state in `folder`."""

from __future__ import annotations

from runshift import streaming
from runshift.jobs.common import CUTOVER_BATCH
from runshift.policy import FULL_HISTORY
from runshift.sources.dump import Dump


def migrate_runs(dump: Dump, folder: str) -> streaming.RunReplication:
    """Builds a job that consumes run documents and upserts each snapshot to keep the target in sync."""
    experiments = dump.source.experiments, dump.target.experiments
    batch = dump.unused_batch(CUTOVER_BATCH)
    policy = dump.policy(FULL_HISTORY)
    return streaming.RunReplication(
        dump.spark, folder, *experiments, batch, policy, dump.source.runs
    )


def latest_metrics(dump: Dump, folder: str) -> streaming.LatestMetrics:
    """Builds a job that consumes metric points and maintains each metric's latest point while runs are logging."""
    return streaming.LatestMetrics(dump.spark, folder)


def copy_throughput(dump: Dump, folder: str) -> streaming.CopyThroughput:
    """Builds a job that computes hourly migration throughput from ledger entries."""
    return streaming.CopyThroughput(dump.spark, folder)


def migration_progress(dump: Dump, folder: str) -> streaming.MigrationProgress:
    """Builds a job that tracks copied and remaining run counts per experiment from ledger entries."""
    return streaming.MigrationProgress(dump.spark, folder, dump.source)


def fault_bursts(dump: Dump, folder: str) -> streaming.FaultBursts:
    """Builds a job that groups run faults into bursts per experiment to distinguish outages from isolated failures."""
    return streaming.FaultBursts(dump.spark, folder, dump.source.runs)


def copy_lag(dump: Dump, folder: str) -> streaming.CopyLag:
    """Builds a job that reports replication lag and missed deadlines from source runs and ledger entries."""
    return streaming.CopyLag(dump.spark, folder)


def unfinished_runs(dump: Dump, folder: str) -> streaming.UnfinishedRuns:
    """Builds a job that tracks running or stale runs from run documents, to help schedule the cutover."""
    return streaming.UnfinishedRuns(
        dump.spark, folder, dump.source.experiments, runs=dump.source.runs
    )
