"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import datetime
import hashlib
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runshift import model
from runshift.model import SCHEMAS, Tables
from runshift.policy import Batch

DUMP_SCHEMAS = {
    **{f"src_{name}": schema for name, schema in SCHEMAS.items()},
    "tgt_experiments": SCHEMAS["experiments"],
    "tgt_runs": model.NESTED_RUNS_SCHEMA,
    "copy_ledger": model.LEDGER_SCHEMA,
    "run_faults": model.RUN_FAULTS_SCHEMA,
    "experiment_faults": model.EXPERIMENT_FAULTS_SCHEMA,
    "run_documents": model.DELIVERIES_SCHEMA,
}


def get_sample_dump_path(scale: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample data: sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(data_dir, scale)


def timestamp_at(minutes: float = 0) -> datetime.datetime:
    """Return the timestamp `minutes` after 2025-01-01 00:00 UTC."""
    return datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        minutes=minutes
    )


def new_run_id(batch: Batch, source_run_id: str) -> str:
    return hashlib.md5(f"run:{batch.id}:{source_run_id}".encode()).hexdigest()


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_tables(spark: SparkSession, **rows_by_table) -> Tables:
    return Tables.of(
        spark,
        **{
            name: make_df(spark, SCHEMAS[name], rows)
            for name, rows in rows_by_table.items()
        },
    )


def write_dump(folder: Path, **rows_by_table) -> str:
    """Write a Parquet dump with the given rows. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in DUMP_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DUMP_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def comparable(value):
    """Normalize a value to a hashable form in which NaNs compare equal and naive datetimes are treated as UTC."""
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime.datetime):
        return value if value.tzinfo else value.replace(tzinfo=datetime.UTC)
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list of tuples to a multiset of rows."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(comparable, rows))


def assert_rows_equal(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:5]}\nmissing: {list(expected - actual)[:5]}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `df` has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_file_tree(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def write_file_tree(folder: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
