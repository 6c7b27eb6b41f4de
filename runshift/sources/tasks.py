"""Helpers for running custom I/O inside Spark tasks when Spark has no suitable data source."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

BATCH_ROWS = 10_000
BATCH_BYTES = 32 << 20

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of tuples. Input and output use size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for chunk in _iter_bounded_chunks(func(rows)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    positional_df = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    return positional_df.mapInArrow(map_batches, schema)


def foreach_partition(df: DataFrame, func: Callable[[Iterator[tuple]], None]) -> None:
    """Run `func` on each partition for its side effects, which must be idempotent."""

    def process_partition(rows: Iterator[tuple]) -> Iterable[tuple]:
        func(rows)
        return ()

    map_rows(
        df, process_partition, StructType().add("unused", BooleanType())
    ).write.format("noop").mode("append").save()


def _iter_bounded_chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if len(chunk) >= BATCH_ROWS or chunk_bytes >= BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
