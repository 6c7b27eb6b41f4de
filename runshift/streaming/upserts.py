"""Upsert tables for streaming jobs, backed by plain Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runshift.model import LONG, create_empty_df, struct_of
from runshift.workspace import create_append_writer, iter_child_names, exists, touch

BATCH_COLUMN = "_batch"
BATCHES_PER_GENERATION = 50
_COMPLETE_MARKER = "_COMPLETE"

Resolver = Callable[[DataFrame], DataFrame]


def latest_per_key(*key: str, by: Column | str = BATCH_COLUMN) -> Resolver:
    """Return a resolver that keeps the row with the highest `by` value per key; by default, the last one written."""

    def resolve(df: DataFrame) -> DataFrame:
        value_struct = F.struct(*[name for name in df.columns if name not in key])
        return (
            df.groupBy(*key)
            .agg(F.max_by(value_struct, by).alias("row"))
            .select(*key, "row.*")
        )

    return resolve


class UpsertTable:
    """A merge-on-read table: each micro-batch appends only its changed rows, and `resolve` selects the current ones.

    Batch writes are idempotent, even after a partial write, which gives exactly-once semantics across restarts. Batches
    are grouped into generations, each a directory that starts with a compacted snapshot of the earlier generations.
    Readers skip the older directories, which can then be expired.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, resolve: Resolver
    ):
        self._spark = spark
        self._path = path
        self._columns = schema.names
        self._stored_schema = StructType(
            schema.fields + struct_of(**{BATCH_COLUMN: LONG}).fields
        )
        self._resolve = resolve

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the state prior to `before`, the ID of the batch being written or retried."""
        return self._current(before).select(*self._columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. A negative `batch_id` writes default rows, which any real batch overrides."""
        generation = max(batch_id, 0) // BATCHES_PER_GENERATION
        folder = f"{self._path}/{generation:010d}"
        if generation and not exists(self._spark, f"{folder}/{_COMPLETE_MARKER}"):
            self._append(self._current(), folder)
            touch(self._spark, f"{folder}/{_COMPLETE_MARKER}")
        self._append(df.withColumn(BATCH_COLUMN, F.lit(batch_id)), folder)

    def _append(self, df: DataFrame, folder: str) -> None:
        create_append_writer(df.to(self._stored_schema)).parquet(folder)

    def _current(self, before: int | None = None) -> DataFrame:
        folders = []
        for name in sorted(iter_child_names(self._spark, self._path), reverse=True):
            folders.append(f"{self._path}/{name}")
            if exists(self._spark, f"{folders[-1]}/{_COMPLETE_MARKER}"):
                break
        if not folders:
            return create_empty_df(self._spark, self._stored_schema)
        stored_df = self._spark.read.schema(self._stored_schema).parquet(*folders)
        return self._resolve(
            stored_df
            if before is None
            else stored_df.where(F.col(BATCH_COLUMN) < before)
        )
