"""Migrates experiment-tracking data between stores with Spark.

source = open_store(spark, "postgresql://reader@old-site/tracking")
target = open_store(spark, "s3a://new-site/store", create=True, artifact_root="s3a://new-site/files")
report = migrate_store(source, target, all_experiments=True, batch=Batch("spring-move"))
report.results.show()
"""

from runshift.model import Tables
from runshift.plans.checks import Verification, verify_copies
from runshift.plans.migration import (
    Migration,
    MigrationReport,
    migrate_store,
    migrate_uris,
)
from runshift.policy import FULL_HISTORY, NESTED, STRICT, TOLERANT, Batch, Policy
from runshift.session import build_session
from runshift.sources.base import Store, StoreError
from runshift.sources.dump import Dump, take_dump
from runshift.sources.ledger import Ledger
from runshift.sources.uris import open_store

__all__ = [
    "FULL_HISTORY",
    "NESTED",
    "STRICT",
    "TOLERANT",
    "Batch",
    "Dump",
    "Ledger",
    "Migration",
    "MigrationReport",
    "Policy",
    "Store",
    "StoreError",
    "Tables",
    "Verification",
    "build_session",
    "migrate_store",
    "migrate_uris",
    "open_store",
    "take_dump",
    "verify_copies",
]
