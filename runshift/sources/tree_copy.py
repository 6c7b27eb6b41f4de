"""All-or-nothing copying of each run's files into a directory tree, using bounded staging space."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from runshift.functions.paths import is_unsafe_path, join_path
from runshift.model import LONG, TEXT, struct_of
from runshift.operators.artifacts import FILE_KEY, content_size, scan_slice_id
from runshift.operators.entries import union_all
from runshift.operators.run_filter import RunFilter
from runshift.operators.skew import salted_join, with_running_total
from runshift.sources.file_trees import FileClientFactory, repartition_files
from runshift.sources.filesystem import FILE_ERRORS, FileClient
from runshift.sources.tasks import map_rows
from runshift.workspace import stage, stage_and_count, staging_folder

# Approximate limit on the data staged at one time. A bundle can exceed it by at most one run.
BUNDLE_BYTES = 1 << 40
FILES_PER_STAGING_FOLDER = 1_000

_STAGED_SCHEMA = struct_of(
    run_id=TEXT, path=TEXT, destination=TEXT, staged=TEXT, error=TEXT
)
_PUBLISHED_SCHEMA = struct_of(
    run_id=TEXT, path=TEXT, destination=TEXT, published=BooleanType(), error=TEXT
)
_CHECKED_SCHEMA = struct_of(
    run_id=TEXT, path=TEXT, destination=TEXT, missing_bytes=LONG, error=TEXT
)
_SPILLED_SCHEMA = struct_of(run_id=TEXT, path=TEXT, staged=TEXT)


def copy_trees(
    files: DataFrame,
    destinations: DataFrame,
    staging_parent: str | None = None,
    connect_source: FileClientFactory = FileClient,
    connect_target: FileClientFactory = FileClient,
) -> DataFrame:
    """Copy each run's files to its destination on an all-or-nothing basis.

    A run's files are moved into place only after all of them have been read and their destination paths validated.
    Only a storage failure during those moves can leave a partial tree. In that case the run has an error, and the
    files already moved are marked `published` but not `copied`. Nothing is ever deleted from a destination.

    Bundles are processed sequentially, and each bundle's staging space is freed before the next starts. Existing files
    with matching content are skipped, so a restarted job resumes where it stopped. File contents are never shuffled.

    Args:
        files: A listing from `list_trees`, or an artifacts table.
        destinations: run_id and `root` of the runs to copy.
        staging_parent: A directory on the target filesystem, so files can be moved. Defaults to shared storage.

    Returns:
        One row per file: run_id, path, destination, `published` (whether this call moved it into place), error and
        `copied` (false for every file of a run with an error).
    """
    if "content" in files.columns:
        bundle_results = _copy_from_table(
            files, destinations, staging_parent, connect_target
        )
    else:
        bundle_results = _copy_from_listing(
            files, destinations, staging_parent, connect_source, connect_target
        )
    return _with_copy_status(union_all(list(bundle_results)))


def _copy_from_listing(
    listing: DataFrame,
    destinations: DataFrame,
    staging_parent: str | None,
    connect_source: FileClientFactory,
    connect: FileClientFactory,
) -> Iterator[DataFrame]:
    """Copy the listed files in bundles of whole runs, since unreadable files are only detected on read."""
    for bundle_df in _split_runs_into_bundles(listing, destinations):
        transfers_df = repartition_files(
            salted_join(listing, bundle_df, "run_id", spread_by="path")
        ).select(
            *FILE_KEY,
            join_path("root", "path"),
            "location",
            "size",
            F.coalesce("error", _unsafe_error()),
        )
        with staging_folder(listing.sparkSession, staging_parent) as staging:
            fetched_df = map_rows(
                transfers_df,
                partial(_fetch_files, staging, connect_source, connect),
                _STAGED_SCHEMA,
            )
            yield _publish(_with_copy_status(fetched_df), connect)


def _copy_from_table(
    artifacts: DataFrame,
    destinations: DataFrame,
    staging_parent: str | None,
    connect: FileClientFactory,
) -> Iterator[DataFrame]:
    """Validate runs using paths and digests, then stage and publish file contents one scan slice at a time."""
    metadata_df = (
        RunFilter(destinations)
        .passing(artifacts)
        .select(*FILE_KEY, content_size(), _content_digest())
    )
    error = F.coalesce(
        F.when(F.isnull("size"), F.concat(F.lit("unreadable: "), "path")),
        _unsafe_error(),
    )
    transfers_df = repartition_files(
        salted_join(
            stage(metadata_df.distinct()), destinations, "run_id", spread_by="path"
        )
    ).select(*FILE_KEY, join_path("root", "path"), "size", "digest", error)
    checked_df = _with_copy_status(
        map_rows(transfers_df, partial(_check_files, connect), _CHECKED_SCHEMA)
    )
    needs_copy = F.col("copied") & F.isnotnull("missing_bytes")
    yield checked_df.where(~needs_copy).withColumn("published", F.lit(False)).select(
        *_PUBLISHED_SCHEMA.names
    )

    pending_df = checked_df.where(needs_copy)
    num_slices = math.ceil(
        (pending_df.agg(F.sum(F.col("missing_bytes") + 1)).first()[0] or 0)
        / BUNDLE_BYTES
    )
    run_filter = RunFilter(pending_df.select("run_id").distinct())
    slice_results = []
    for slice_id in range(num_slices):
        slice_df = run_filter.passing(
            artifacts.where(scan_slice_id(artifacts, num_slices) == slice_id)
        ).where("content IS NOT NULL")
        with staging_folder(artifacts.sparkSession, staging_parent) as staging:
            write_to_staging = partial(_spill_rows, staging, connect)
            staged_df = stage(
                map_rows(
                    slice_df.select(*FILE_KEY, "content"),
                    write_to_staging,
                    _SPILLED_SCHEMA,
                )
            )
            slice_results.append(
                _publish(
                    pending_df.join(staged_df.dropDuplicates(FILE_KEY), FILE_KEY),
                    connect,
                )
            )
    if slice_results:
        # Duplicate rows can appear in several slices, so aggregate to one result per file.
        agg_exprs = [F.max(name).alias(name) for name in ("published", "error")]
        yield union_all(slice_results).groupBy(*FILE_KEY, "destination").agg(*agg_exprs)


def _split_runs_into_bundles(
    listing: DataFrame, destinations: DataFrame
) -> list[DataFrame]:
    if (listing.agg(F.sum("size")).first()[0] or 0) <= BUNDLE_BYTES:
        return [destinations]
    run_sizes_df = listing.groupBy("run_id").agg(
        F.sum(F.coalesce("size", F.lit(0))).alias("bytes")
    )
    runs_df = with_running_total(
        destinations.join(run_sizes_df, "run_id"), F.col("bytes"), order=["run_id"]
    )
    runs_df = stage(
        runs_df.select(
            "run_id",
            "root",
            F.floor(F.col("total_before") / BUNDLE_BYTES).alias("bundle"),
        )
    )
    bundle_ids = sorted(
        row.bundle for row in runs_df.select("bundle").distinct().collect()
    )
    return [
        runs_df.where(F.col("bundle") == bundle_id) for bundle_id in bundle_ids
    ] or [runs_df]


def _content_digest() -> Column:
    return F.sha2("content", 256).alias("digest")


def _unsafe_error() -> Column:
    return F.when(is_unsafe_path("path"), F.concat(F.lit("unsafe: "), "path"))


def _with_copy_status(attempts: DataFrame) -> DataFrame:
    """Materialize the copy attempts and add `copied`, which is false for every file of a run with an error."""
    attempts, [error_count] = stage_and_count(attempts, F.isnotnull("error"))
    if not error_count:
        return attempts.withColumn("copied", F.lit(True))
    failed_runs_df = stage(
        attempts.where("error IS NOT NULL")
        .select("run_id", F.lit(False).alias("copied"))
        .distinct()
    )
    return salted_join(
        attempts, failed_runs_df, "run_id", "left", spread_by="path"
    ).fillna(True, ["copied"])


def _publish(staged: DataFrame, connect: FileClientFactory) -> DataFrame:
    attempts_df = repartition_files(staged).select(*_STAGED_SCHEMA.names, "copied")
    return stage(
        map_rows(attempts_df, partial(_publish_files, connect), _PUBLISHED_SCHEMA)
    )


def _generate_staging_paths(staging: str) -> Iterator[str]:
    """Generate staging paths that are unique to one task attempt."""
    attempt_id = uuid.uuid4().hex
    return (
        f"{staging}/{attempt_id}/{index // FILES_PER_STAGING_FOLDER}/{index}"
        for index in count()
    )


def _compute_digest(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()


def _inspect_destination(
    target: FileClient, destination: str, size: int
) -> tuple[str | None, str | None]:
    """Return the digest of an existing file of the same size, if any, and an error if the destination is unwritable."""
    try:
        if target.size(destination) == size:
            return _compute_digest(target.chunks(destination)), None
        target.check_room(destination)
    except FILE_ERRORS as exc:
        return None, f"unwritable: {exc}"
    return None, None


def _fetch_files(
    staging: str,
    connect_source: FileClientFactory,
    connect_target: FileClientFactory,
    transfers: Iterator[tuple],
) -> Iterator[tuple]:
    source = connect_source()
    target = connect_target()
    staging_paths = _generate_staging_paths(staging)
    for run_id, path, destination, location, size, error in transfers:
        staged_path = None
        existing_digest, error = (
            (None, error) if error else _inspect_destination(target, destination, size)
        )
        try:
            if error is None and not (
                existing_digest
                and existing_digest == _compute_digest(source.chunks(location))
            ):
                target.write(
                    staged_path := next(staging_paths), source.chunks(location)
                )
        except FILE_ERRORS as exc:
            error = f"transfer: {exc}"
        yield run_id, path, destination, staged_path, error


def _check_files(
    connect: FileClientFactory, transfers: Iterator[tuple]
) -> Iterator[tuple]:
    target = connect()
    for run_id, path, destination, size, digest, error in transfers:
        existing_digest, error = (
            (None, error) if error else _inspect_destination(target, destination, size)
        )
        yield run_id, path, destination, (
            None if existing_digest == digest else size
        ), error


def _spill_rows(
    staging: str, connect: FileClientFactory, rows: Iterator[tuple]
) -> Iterator[tuple]:
    target = connect()
    for (run_id, path, content), staged_path in zip(
        rows, _generate_staging_paths(staging)
    ):
        target.write(staged_path, [content])
        yield run_id, path, staged_path


def _publish_files(
    connect: FileClientFactory, attempts: Iterator[tuple]
) -> Iterator[tuple]:
    target, failed_run_id = connect(), None
    for run_id, path, destination, staged_path, error, is_run_valid in attempts:
        published = False
        try:
            if is_run_valid and staged_path and run_id != failed_run_id:
                target.publish(staged_path, destination)
                published = True
        except FILE_ERRORS as exc:
            error, failed_run_id = f"unwritable: {exc}", run_id
        yield run_id, path, destination, published, error
