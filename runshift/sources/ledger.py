"""Storage for the copy ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.model import LEDGER_SCHEMA, create_empty_df
from runshift.operators.ledger import build_ledger_entries
from runshift.policy import Batch
from runshift.workspace import create_append_writer, exists


class Ledger:
    """A copy ledger backed by a Parquet directory, unioned with any `earlier` entries stored elsewhere."""

    def __init__(
        self, spark: SparkSession, path: str, earlier: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        self._earlier = earlier

    def read(self) -> DataFrame:
        """Return all ledger entries."""
        return (
            self._stored()
            if self._earlier is None
            else self._earlier.unionByName(self._stored())
        )

    def log(self, run_map: DataFrame, batch: Batch) -> None:
        """Append entries for a batch's copies, skipping those already stored so that a restart adds no duplicates."""
        existing_entries = self._stored().where(F.col("batch_id") == batch.id)
        new_entries = build_ledger_entries(run_map, batch).join(
            existing_entries, "target_run_id", "left_anti"
        )
        create_append_writer(new_entries.to(LEDGER_SCHEMA)).parquet(self.path)

    def _stored(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
