"""Data model: schema definitions and the six tables of a tracking store.

A store contains experiments, an experiment contains runs, and a run has tags, params, metric points and files. Ids are
always strings ('007' is not '7') and times are epoch milliseconds. Tag, param or artifact rows with the same key are
exact duplicates, so every operator counts them once.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

ACTIVE = "active"
DELETED = "deleted"
# Run statuses supported by a tracking server.
STATUSES = ("RUNNING", "SCHEDULED", "FINISHED", "FAILED", "KILLED")

# Root URI for files kept in a store's `artifacts` table. It is relative to the store, so it survives relocation.
ARTIFACTS_TABLE_ROOT = "artifacts-table:/"


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    "experiments": struct_of(
        experiment_id=TEXT, name=TEXT, artifact_location=TEXT, lifecycle_stage=TEXT
    ),
    "runs": struct_of(
        run_id=TEXT,
        experiment_id=TEXT,
        status=TEXT,
        start_time=LONG,
        end_time=LONG,
        lifecycle_stage=TEXT,
        artifact_uri=TEXT,
    ),
    "tags": struct_of(run_id=TEXT, key=TEXT, value=TEXT),
    "params": struct_of(run_id=TEXT, key=TEXT, value=TEXT),
    "metrics": struct_of(
        run_id=TEXT, key=TEXT, value=DOUBLE, step=LONG, logged_time=LONG
    ),
    "artifacts": struct_of(run_id=TEXT, path=TEXT, content=BinaryType()),
}
RECORD_TABLES = ("experiments", "runs", "tags", "params", "metrics")
RUN_COLUMNS = SCHEMAS["runs"].names

# Maps each of a run's three key-value tables to its entry kind.
ENTRY_KINDS = {"tags": "tag", "params": "param", "metrics": "metric"}

# A run as returned by a server: one value per key and a file listing without content. Null arrays count as empty.
NESTED_RUNS_SCHEMA = StructType(
    SCHEMAS["runs"].fields
    + struct_of(
        tags=ArrayType(struct_of(key=TEXT, value=TEXT)),
        params=ArrayType(struct_of(key=TEXT, value=TEXT)),
        metrics=ArrayType(struct_of(key=TEXT, value=DOUBLE)),
        files=ArrayType(struct_of(path=TEXT, size=LONG, checksum=TEXT)),
    ).fields
)

FILE_LISTING_SCHEMA = struct_of(run_id=TEXT, path=TEXT, size=LONG, checksum=TEXT)
LEDGER_SCHEMA = struct_of(
    target_run_id=TEXT,
    source_run_id=TEXT,
    batch_id=TEXT,
    copied_at=TIMESTAMP,
    duration_ms=LONG,
)
RUN_FAULTS_SCHEMA = struct_of(run_id=TEXT, stage=TEXT, error=TEXT, logged_at=TIMESTAMP)
EXPERIMENT_FAULTS_SCHEMA = struct_of(experiment_id=TEXT, error=TEXT)
DELIVERIES_SCHEMA = struct_of(
    delivery_id=LONG, exported_at=TIMESTAMP, received_at=TIMESTAMP, body=TEXT
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


class Tables:
    """The six tables of a store. Each is opened lazily, so a job accesses only the storage it needs."""

    experiments: DataFrame
    runs: DataFrame
    tags: DataFrame
    params: DataFrame
    metrics: DataFrame
    artifacts: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]):
        # Capture the context so data staged on open goes to this instance's scratch space, not the first caller's.
        context = copy_context()
        self._open_table = cache(lambda name: context.copy().run(open_table, name))

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Tables:
        """Create an instance from the given DataFrames. Omitted tables are empty."""
        return cls(lambda name: create_empty_df(spark, SCHEMAS[name])).replace(**tables)

    def replace(self, **tables: DataFrame) -> Tables:
        """Return a copy with the given tables replaced."""
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"A store has no table named {', '.join(sorted(unknown))}")
        return Tables(lambda name: tables[name] if name in tables else self[name])

    def open(self, *names: str) -> dict[str, DataFrame]:
        """Eagerly open the given tables and return them keyed by name."""
        return {name: self[name] for name in names}

    def records(self) -> dict[str, DataFrame]:
        """Return all tables except `artifacts`, keyed by name."""
        return self.open(*RECORD_TABLES)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]
