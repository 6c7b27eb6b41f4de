"""Store backed by a tracking server's database, using the native schema so the server can read the written data."""

from __future__ import annotations

import sys
from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.model import SCHEMAS, STATUSES, Tables, create_empty_df
from runshift.operators.entries import latest_points
from runshift.operators.outcomes import to_faults
from runshift.operators.validation import find_record_faults
from runshift.sources.base import StoreError
from runshift.sources.sql import SqlStore, SqlTable
from runshift.workspace import run_concurrently, stage

# Mapping from model column names to server column names, and the unique key of each server table.
COLUMN_NAMES = {"run_id": "run_uuid", "logged_time": "timestamp"}
UNIQUE_KEYS = {
    "experiments": ["name"],
    "runs": ["run_uuid"],
    "tags": ["run_uuid", "key"],
    "params": ["run_uuid", "key"],
    "metrics": ["run_uuid", "key", "step", "timestamp", "value", "is_nan"],
    "latest_metrics": ["run_uuid", "key"],
}


class ServerDatabase(SqlStore):
    """A database whose tables were already created by a tracking server. See `SqlStore` for the arguments.

    The database generates the IDs of new experiments. Matching the server's behavior, infinite metric values are
    clamped to the finite range (and listed in the report), and null tag values become empty strings.

    Foreign keys require inserting a run before its entries, so a run is visible before it is complete. However, inserts
    are idempotent: existing keys are skipped, so rerunning an interrupted batch writes only the missing rows.
    """

    keeps_null_tags = False

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        *,
        properties: Mapping[str, str] | None = None,
        artifact_root: str | None = None,
        connections: int = 8,
    ):
        super().__init__(
            spark,
            url,
            layout={
                name: SqlTable(name, COLUMN_NAMES)
                for name in UNIQUE_KEYS.keys() & SCHEMAS.keys()
            },
            properties=properties,
            artifact_root=artifact_root,
            connections=connections,
            special_column=None,
        )

    def append(self, **tables: DataFrame) -> None:
        """Write experiments, then runs, then the remaining tables concurrently."""
        for parent_table in ("experiments", "runs"):
            if parent_table in tables:
                self.append_table(parent_table, tables.pop(parent_table))
        run_concurrently(
            self.spark,
            *[partial(self.append_table, name, df) for name, df in tables.items()],
        )

    def append_table(self, name: str, df: DataFrame) -> None:
        if name not in UNIQUE_KEYS:
            raise StoreError(f"Cannot keep {name} in {self}")
        for table, encoded_df in _to_server_tables(name, df.to(SCHEMAS[name])).items():
            key_columns = UNIQUE_KEYS[table]
            existing_df = self._scan(table, self._predicates(name)).select(*key_columns)
            # Stage the result so the table is fully read before it is written to.
            missing_df = stage(
                encoded_df.withColumnsRenamed(COLUMN_NAMES).join(
                    existing_df, key_columns, "left_anti"
                )
            )
            self._send(missing_df.write, table)

    def already_written(self, name: str) -> DataFrame:
        """Return an empty DataFrame, since `append` already skips existing rows."""
        return create_empty_df(self.spark, SCHEMAS[name])

    def refusals(self, tables: Tables) -> list[DataFrame]:
        unknown_status_df = tables.runs.where(~F.col("status").isin(*STATUSES))
        status_faults_df = to_faults(
            unknown_status_df, "status", F.lit("invalid: unknown status")
        )
        return [*super().refusals(tables), find_record_faults(tables), status_faults_df]

    def altered_points(self, metrics: DataFrame) -> DataFrame:
        return metrics.where(F.abs("value") == float("inf")).withColumn(
            "stored_value", _finite_value()
        )

    def _metric_value(self, stored_df: DataFrame, value: Column) -> Column:
        return F.when(stored_df["is_nan"].cast("boolean"), float("nan")).otherwise(
            value
        )

    def _id_literal(self, experiment_id: str) -> str:
        return str(int(experiment_id))


def has_server_tables(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
) -> bool:
    """Return whether the database has a `runs` table with the tracking server's schema.

    Return False if the table cannot be read; the error surfaces when the store is first used.
    """
    try:
        columns = spark.read.jdbc(
            url, "runs", properties=dict(properties or {})
        ).columns
    except (PySparkException, Py4JJavaError):
        return False
    return COLUMN_NAMES["run_id"] in map(str.lower, columns)


def _to_server_tables(name: str, df: DataFrame) -> dict[str, DataFrame]:
    """Convert a store table to the server's format, returning DataFrames keyed by target table name."""
    if name == "experiments":
        return {name: df.drop("experiment_id")}
    if name == "runs":
        return {
            name: df.withColumns(
                {
                    "experiment_id": F.col("experiment_id").cast("int"),
                    "user_id": F.lit(""),
                }
            )
        }
    if name == "metrics":
        return {
            name: _replace_non_finite(df).distinct(),
            "latest_metrics": _replace_non_finite(latest_points(df)),
        }
    return {name: df.fillna("", ["value"])}


def _replace_non_finite(metrics: DataFrame) -> DataFrame:
    """Replace NaN with zero, flagging it in `is_nan`, and clamp infinities to the finite range."""
    return metrics.withColumns({"value": _finite_value(), "is_nan": F.isnan("value")})


def _finite_value() -> Column:
    max_float = F.lit(sys.float_info.max)
    return F.when(F.isnan("value"), 0.0).otherwise(
        F.greatest(F.least("value", max_float), -max_float)
    )
