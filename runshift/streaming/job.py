"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from runshift.session import session_settings
from runshift.streaming.upserts import Resolver, UpsertTable
from runshift.workspace import SHUFFLE_PARTITIONS, scratch_space, get_parallelism

FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """A streaming query and the output table it maintains.

    The checkpoint and the table are both stored under `folder`. A new job on the same folder resumes from the
    checkpoint, and `result` can be read at any time, from any session.

    Attributes:
        inputs: The schemas of the input streams, in order.
    """

    inputs: tuple[StructType, ...]
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, resolve: Resolver
    ):
        self.spark = spark
        self.folder = folder
        self.table = UpsertTable(spark, f"{folder}/table", schema, resolve)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of rows to upsert into the table."""

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `changes`. Must be idempotent; any staged data is cleaned up afterwards."""
        self.table.upsert(rows, batch_id)

    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. '1 minute'. If omitted, process available data and stop.

        The number of state partitions is set by `get_parallelism` on the first start and cannot change afterwards.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with session_settings(
            self.spark, {SHUFFLE_PARTITIONS: str(get_parallelism(self.spark))}
        ):
            return writer.start()

    def follow(self, *folders: str, every: str | None = None) -> StreamingQuery:
        """Start the query on Parquet file streams, reading one folder per input."""
        if len(folders) != len(self.inputs):
            raise ValueError(
                f"{type(self).__name__} follows {len(self.inputs)} folder(s), not {len(folders)}"
            )
        streams = [
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(folder)
            for schema, folder in zip(self.inputs, folders)
        ]
        return self.start(*streams, every=every)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark):
            self.write_batch(batch_df, batch_id)


def with_first_seen_flag(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Return every row with `is_first` false, plus a copy of each key's first row with `is_first` true.

    A streaming query supports only one aggregation and no distinct count. Counting `is_first` gives an exact distinct
    count, using one small state row per key rather than a growing set per group.
    """
    first_seen_df = stream.dropDuplicates(list(key_columns)).withColumn(
        "is_first", F.lit(True)
    )
    return stream.withColumn("is_first", F.lit(False)).unionByName(first_seen_df)
