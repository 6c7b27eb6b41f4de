"""List, read and write the artifact directory trees of runs.

Only paths are shuffled. Work is partitioned by file, so the whole cluster is used even when one run has most of the
files. Each file is streamed in chunks by a single task.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from runshift.functions.paths import join_path
from runshift.model import FILE_LISTING_SCHEMA, LONG, SCHEMAS, TEXT, struct_of
from runshift.operators.artifacts import FILE_KEY
from runshift.operators.entries import union_all
from runshift.sources.filesystem import FILE_ERRORS, FileClient
from runshift.sources.tasks import foreach_partition, map_rows
from runshift.workspace import stage_and_count, get_parallelism

ENTRIES_PER_WALK = 1_000

FileClientFactory = Callable[[], FileClient]

_WALK_SCHEMA = struct_of(
    run_id=TEXT, root=TEXT, path=TEXT, size=LONG, error=TEXT, unvisited=BooleanType()
)


def list_trees(
    runs: DataFrame,
    client_factory: FileClientFactory = FileClient,
    dir_filter: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Recursively list the files under each run's `artifact_uri` as run_id, path, location, size and error.

    A task stops walking a tree once it has seen `ENTRIES_PER_WALK` entries. Unvisited directories are repartitioned
    for another pass until none remain. A directory that cannot be listed produces one row with an `error`.

    Args:
        dir_filter: Predicate on a directory's relative path that decides whether to descend into it.
    """

    def walk_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        client = client_factory()
        for run_id, root, start_dir in rows:
            queue, entry_count = deque([start_dir]), 0
            while queue and entry_count < ENTRIES_PER_WALK:
                directory = queue.popleft()
                try:
                    children = list(client.children(f"{root}/{directory}"))
                except FILE_ERRORS as error:
                    yield run_id, root, directory, None, f"unreadable: {error}", False
                    continue
                entry_count += len(children)
                for name, size in children:
                    path = f"{directory}/{name}" if directory else name
                    if size is not None:
                        yield run_id, root, path, size, None, False
                    elif dir_filter is None or dir_filter(path):
                        queue.append(path)
            yield from (
                (run_id, root, directory, None, None, True) for directory in queue
            )

    root = F.rtrim("artifact_uri", F.lit("/")).alias("root")
    directories = runs.select("run_id", root, F.lit("").alias("path")).where(
        "root != ''"
    )
    listings, unvisited = [], True
    while unvisited:
        repartitioned = directories.repartition(
            get_parallelism(runs.sparkSession), "root", "path"
        )
        entries, [unvisited] = stage_and_count(
            map_rows(repartitioned, walk_partition, _WALK_SCHEMA), F.col("unvisited")
        )
        listings.append(entries.where("NOT unvisited"))
        directories = entries.where("unvisited").select("run_id", "root", "path")
    return union_all(listings).select(
        "run_id", "path", join_path("root", "path").alias("location"), "size", "error"
    )


def read_trees(
    runs: DataFrame, client_factory: FileClientFactory = FileClient
) -> DataFrame:
    """Read the files under each run's `artifact_uri` into an artifacts table. Each file must fit in a single row.

    Content is null for files that cannot be read.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        client = client_factory()
        for run_id, path, location in rows:
            try:
                content = b"".join(client.chunks(location))
            except FILE_ERRORS:
                content = None
            yield run_id, path, content

    listing = list_trees(runs, client_factory).select("run_id", "path", "location")
    return map_rows(repartition_files(listing), read_partition, SCHEMAS["artifacts"])


def checksum_files(
    listing: DataFrame, client_factory: FileClientFactory = FileClient
) -> DataFrame:
    """Stream each file and return run_id, path, size and MD5 checksum. Size and checksum are null if unreadable."""

    def checksum_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        client = client_factory()
        for run_id, path, location in rows:
            digest = hashlib.md5(usedforsecurity=False)
            size = 0
            try:
                for chunk in client.chunks(location):
                    digest.update(chunk)
                    size += len(chunk)
            except FILE_ERRORS:
                yield run_id, path, None, None
            else:
                yield run_id, path, size, digest.hexdigest()

    return map_rows(
        repartition_files(listing.select("run_id", "path", "location")),
        checksum_partition,
        FILE_LISTING_SCHEMA,
    )


def write_files(
    chunks: DataFrame, client_factory: FileClientFactory = FileClient
) -> None:
    """Write one file per distinct `location`, concatenating the `content` of its rows in no guaranteed order.

    A retried task overwrites the same files. Writes are not atomic, so readers should wait for a completion marker.
    """

    def write_partition(rows: Iterator[tuple]) -> None:
        client = client_factory()
        for location, group in groupby(rows, itemgetter(0)):
            client.write(location, (content for _, content in group))

    df = chunks.select("location", F.col("content").cast("binary"))
    # Range partitioning keeps a small directory in one task and splits a large one across tasks.
    repartitioned = df.repartitionByRange(get_parallelism(df.sparkSession), "location")
    foreach_partition(repartitioned.sortWithinPartitions("location"), write_partition)


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across all tasks, sorting each partition so that a task prepares a directory only once."""
    return files.repartition(
        get_parallelism(files.sparkSession), *FILE_KEY
    ).sortWithinPartitions(*FILE_KEY)
