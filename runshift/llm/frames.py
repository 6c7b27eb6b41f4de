"""Helpers for passing documents between Spark and vectorized task code, and joining results back to their rows."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runshift.llm.arrays import lengths_to_offsets
from runshift.session import session_settings
from runshift.workspace import stage, write_table

# Document join key that tolerates null or duplicate ids. Rows with the same key have the same text, and thus result.
DOC_KEY_SCHEMA = "doc struct<doc_id: long, text_hash: long>"
CHUNK_BYTES = 1 << 19
SMALL_BATCH_BYTES = 8 * CHUNK_BYTES
ARRAY_SLICE_SIZE = 1 << 14

# Shuffle files are no longer needed once a step's output table has been written.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def doc_key() -> Column:
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("doc")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def decode_texts(chunk: pa.RecordBatch) -> list[str]:
    """Decode the chunk's `text_bytes` to strings. Invalid UTF-8 bytes become replacement characters."""
    return [text.decode(errors="replace") for text in chunk["text"].to_pylist()]


def settle(
    rows: DataFrame, write: Callable[[DataFrame, str], DataFrame] = write_table
) -> DataFrame:
    """Materialize `rows` in shared storage and clean up the upstream shuffle files."""
    with session_settings(rows.sparkSession, WRITE_SETTINGS):
        return stage(rows, write)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few chunks, rather than most of a partition, for actions run in this context.

    Each batch has three off-heap copies: the Arrow vectors, the JVM's send buffer and the Python worker's copy.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SMALL_BATCH_BYTES)}
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code. Workers reuse their copy across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func`, which yields lists of columns (Arrow arrays, NumPy arrays or lists)."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_arrow_array(column: Sequence, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers run garbage collection after every task. Freezing avoids rescanning all imported modules each time.
        if not gc.get_freeze_count():
            gc.freeze()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                list(map(to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )

    return rows.mapInArrow(process_partition, spark_schema)


def chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with under `chunk_bytes` bytes of `column`, excluding each chunk's last row."""
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
            // chunk_bytes
        )
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `texts` using `map_batches`. `func` returns one list of columns per chunk."""
    return map_batches(
        texts, lambda batches: map(func, chunks(batches, chunk_bytes)), schema
    )


def sum_arrays(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum all arrays yielded by `func`. Executors aggregate them by slice, and only the final total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = np.zeros(shape)
        for array in func(batches):
            total += array
        starts = range(0, total.size if total.any() else 0, ARRAY_SLICE_SIZE)
        yield [
            list(starts),
            [
                total.ravel()[start : start + ARRAY_SLICE_SIZE].tobytes()
                for start in starts
            ],
        ]

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        slice_sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["slab"]):
                slice_sums[start] = slice_sums.get(start, 0) + np.frombuffer(
                    values.as_py()
                )
        yield [
            list(slice_sums),
            [slice_sum.tobytes() for slice_sum in slice_sums.values()],
        ]

    schema = "start long, slab binary"
    partial_sums = map_batches(rows, sum_partition, schema).repartition("start")
    result = np.zeros(shape)
    with session_settings(rows.sparkSession, WRITE_SETTINGS):
        slice_sums = map_batches(partial_sums, merge_partial_sums, schema).collect()
    for start, slice_sum in slice_sums:
        result.ravel()[start : start + ARRAY_SLICE_SIZE] = np.frombuffer(slice_sum)
    return result


def without(
    docs: DataFrame, excluded: DataFrame, *, drop_repeats: bool = False
) -> DataFrame:
    """Return the rows of `docs` whose key is not in the `doc` column of `excluded`, preserving all columns.

    With `drop_repeats`, also deduplicate by id and text, keeping the row that sorts first by its other columns.
    """
    # The aggregation and the join share one shuffle only if the keys have the same nullability and an outer join is
    # used. An anti join would be pushed below the aggregation.
    rows = docs.select(
        doc_key().cast(excluded.schema["doc"].dataType).alias("doc"),
        F.struct("*").alias("row"),
    )
    if drop_repeats:
        rows = rows.groupBy("doc").agg(
            F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
        )
    flagged = rows.join(
        excluded.select("doc").distinct().withColumn("goes", F.lit(True)), "doc", "left"
    )
    return flagged.where("goes IS NULL").select("row.*")
