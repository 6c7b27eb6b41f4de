"""Streaming jobs that incrementally process a store or a migration's logs while they are being written.

No job uses a watermark, so late rows are never dropped and state grows with the number of keys. Use the RocksDB state
store, as `build_session` does, rather than keeping state on the heap.
"""

from runshift.streaming.monitors import (
    CopyLag,
    CopyThroughput,
    FaultBursts,
    MigrationProgress,
    UnfinishedRuns,
)
from runshift.streaming.replication import LatestMetrics, RunReplication

__all__ = [
    "CopyLag",
    "CopyThroughput",
    "FaultBursts",
    "LatestMetrics",
    "MigrationProgress",
    "RunReplication",
    "UnfinishedRuns",
]
