"""A Parquet table of runs partitioned by experiment, on a filesystem mounted on every executor.

The layout matches `partitionBy`, so Spark can read it as a partitioned table. However, Spark's writer commits every
partition directory from the driver, its reader keeps the full file index there, and Hadoop may spawn several
subprocesses per local file. With many experiments this overhead dominates, so tasks write, move, list and read the
files directly.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from runshift.model import SCHEMAS, TEXT, struct_of
from runshift.sources.filesystem import FileClient
from runshift.sources.tasks import BATCH_ROWS, foreach_partition, map_rows
from runshift.workspace import release_staged, stage, staging_folder, get_parallelism

PARTITION_COLUMN = "experiment_id"
FOLDER_PREFIX = f"{PARTITION_COLUMN}="
RUNS_PER_FILE = 100_000

# Spark's placeholder for a null or empty partition value, and the characters it escapes in partition directory names.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_PARQUET_SCHEMA = pa.schema(
    [
        field
        for field in to_arrow_schema(SCHEMAS["runs"])
        if field.name != PARTITION_COLUMN
    ]
)
_ROW_SCHEMA = struct_of(
    **{
        name: SCHEMAS["runs"][name].dataType
        for name in (PARTITION_COLUMN, *_PARQUET_SCHEMA.names)
    }
)
_LOCATION_SCHEMA = struct_of(experiment_id=TEXT, location=TEXT)
_MOVE_SCHEMA = struct_of(staged=TEXT, location=TEXT)


def append_partitioned_runs(runs: DataFrame, folder: str) -> None:
    """Append `runs` to the table. Files are committed only after all are written, and never from failed tasks."""
    spark = runs.sparkSession
    num_partitions = get_parallelism(runs.sparkSession)
    sorted_runs = (
        range_partition_by_experiment(runs)
        .sortWithinPartitions(PARTITION_COLUMN)
        .select(*_ROW_SCHEMA.names)
    )
    with staging_folder(spark, folder) as staging:
        moves = stage(
            map_rows(sorted_runs, partial(_write_files, staging, folder), _MOVE_SCHEMA)
        )
        foreach_partition(moves.repartition(num_partitions, "location"), _move_files)
        release_staged(moves)


def range_partition_by_experiment(runs: DataFrame) -> DataFrame:
    """Range-partition runs so that a small experiment produces one file and a large one is split across tasks."""
    return runs.repartitionByRange(
        get_parallelism(runs.sparkSession), F.col(PARTITION_COLUMN), F.col("run_id")
    )


def read_partitioned_runs(
    spark: SparkSession, folder: str, experiments: DataFrame | None = None
) -> DataFrame:
    """Read runs, optionally filtered to `experiments`. The result is staged so each small file is opened only once."""

    def repartition_by_location(places: DataFrame) -> DataFrame:
        return places.repartition(get_parallelism(spark), "location")

    partition_dirs = map_rows(
        spark.range(1, numPartitions=1).select(F.lit(folder)),
        _list_partition_dirs,
        _LOCATION_SCHEMA,
    )
    if experiments is not None:
        partition_dirs = partition_dirs.join(
            experiments.select(PARTITION_COLUMN), PARTITION_COLUMN, "left_semi"
        )
    files = map_rows(
        repartition_by_location(partition_dirs), _list_files, _LOCATION_SCHEMA
    )
    return stage(
        map_rows(repartition_by_location(files), _read_files, _ROW_SCHEMA).select(
            *SCHEMAS["runs"].names
        )
    )


def _partition_dir_name(experiment_id: str | None) -> str:
    return FOLDER_PREFIX + _RESERVED_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", experiment_id or _DEFAULT_PARTITION
    )


def _experiment_id(dir_name: str) -> str:
    escaped = dir_name.removeprefix(FOLDER_PREFIX)
    return (
        ""
        if escaped == _DEFAULT_PARTITION
        else re.sub("%([0-9A-Fa-f]{2})", lambda match: chr(int(match[1], 16)), escaped)
    )


def _write_files(staging: str, folder: str, runs: Iterator[tuple]) -> Iterator[tuple]:
    client = FileClient()
    attempt_id = uuid.uuid4().hex
    for experiment_id, group in groupby(runs, itemgetter(0)):
        while rows := list(islice(group, RUNS_PER_FILE)):
            _, *columns = zip(*rows)
            buffer = pa.BufferOutputStream()
            file_name = f"part-{uuid.uuid4().hex}.parquet"
            pq.write_table(
                pa.table(list(map(list, columns)), schema=_PARQUET_SCHEMA),
                buffer,
                store_schema=False,
            )
            client.write(f"{staging}/{attempt_id}/{file_name}", [buffer.getvalue()])
            yield f"{staging}/{attempt_id}/{file_name}", f"{folder}/{_partition_dir_name(experiment_id)}/{file_name}"


def _move_files(moves: Iterator[tuple]) -> None:
    client = FileClient()
    for staged, location in moves:
        client.publish(staged, location)


def _list_partition_dirs(tables: Iterator[tuple]) -> Iterator[tuple]:
    for (table_path,) in tables:
        names = (
            name
            for name, size in FileClient().children(table_path)
            if size is None and name.startswith(FOLDER_PREFIX)
        )
        yield from ((_experiment_id(name), f"{table_path}/{name}") for name in names)


def _list_files(folders: Iterator[tuple]) -> Iterator[tuple]:
    client = FileClient()
    for experiment_id, folder in folders:
        names = (
            name
            for name, size in client.children(folder)
            if size != 0 and not name.startswith(("_", "."))
        )
        yield from ((experiment_id, f"{folder}/{name}") for name in names)


def _read_files(places: Iterator[tuple]) -> Iterator[tuple]:
    client = FileClient()
    column_names = _PARQUET_SCHEMA.names
    for experiment_id, location in places:
        with client.open(location) as file:
            for batch in pq.ParquetFile(file).iter_batches(
                BATCH_ROWS, use_threads=False
            ):
                yield from (
                    (experiment_id, *map(run.get, column_names))
                    for run in batch.to_pylist()
                )
