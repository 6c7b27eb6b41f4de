"""Filter, list and summarize run artifacts. Reports reduce file content to sizes or digests before any shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.functions.paths import (
    is_unsafe_path,
    join_path,
    leading_segments,
    parent_directory,
    segment_count,
)
from runshift.operators.run_filter import RunFilter
from runshift.sizes import estimate_size_bytes, is_broadcastable
from runshift.workspace import stage, stage_and_count

FILE_KEY = ["run_id", "path"]
# Up to this size, shuffling an artifacts table is cheaper than the extra scans needed to avoid the shuffle.
SMALL_TABLE_BYTES = 256 << 20


def content_size() -> Column:
    """Return the file size in bytes as `size`, or null if the file is unreadable."""
    return F.octet_length("content").cast("long").alias("size")


def content_checksum() -> Column:
    """Return the file's lowercase hex MD5 as `checksum`, or null if the file is unreadable."""
    return F.md5("content").alias("checksum")


def filter_safe_paths(artifacts: DataFrame) -> DataFrame:
    """Keep files whose path neither escapes the run's directory nor aliases another file."""
    return artifacts.where(~is_unsafe_path("path"))


def filter_valid_files(artifacts: DataFrame) -> DataFrame:
    """Keep files that can be copied: those that are readable and have a safe path."""
    return filter_safe_paths(artifacts).where(F.col("content").isNotNull())


def find_invalid_files(artifacts: DataFrame) -> DataFrame:
    """Return run_id, path and problem ('unsafe', otherwise 'unreadable') for rows that cannot be copied.

    Two scans are cheaper than one here: the first reads no content, and the second skips row groups without nulls.
    """
    unsafe = artifacts.where(is_unsafe_path("path")).select(
        "run_id", "path", F.lit("unsafe").alias("problem")
    )
    unreadable = filter_safe_paths(artifacts).where(F.col("content").isNull())
    return unsafe.unionByName(
        unreadable.select("run_id", "path", F.lit("unreadable").alias("problem"))
    )


def get_file_sizes(artifacts: DataFrame) -> DataFrame:
    """Return run_id, path and size for each distinct file. Unreadable files have a null size."""
    return artifacts.select("run_id", "path", content_size()).distinct()


def get_file_checksums(artifacts: DataFrame) -> DataFrame:
    """Return run_id, path, size and MD5 checksum for each distinct file."""
    return artifacts.select(
        "run_id", "path", content_size(), content_checksum()
    ).distinct()


def scan_slice_id(artifacts: DataFrame, num_slices: int) -> Column:
    """Return a slice id in [0, num_slices). Hash by source file if possible, so a slice scans only its own files."""
    if num_slices == 1:
        return F.lit(0)
    try:
        key = artifacts.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        key = F.col("run_id")
    return F.pmod(F.xxhash64(key), F.lit(num_slices))


def iter_file_batches(artifacts: DataFrame, runs: DataFrame) -> Iterator[DataFrame]:
    """Yield the deduplicated files of `runs`, with content, in one or more batches that are best written sequentially.

    Content dominates a store's size, so a large table is first analyzed using only its keys. Files of selected runs
    without duplicates take a fast path with no shuffle. Only files matching a `RunFilter` of the runs excluded from
    that path, including false positives, are shuffled. The second scan this needs pays off only if most runs are
    selected.

    The table is split into enough batches for each batch's excluded runs to fit in a single filter.
    """
    ids = runs.select("run_id")
    if estimate_size_bytes(artifacts) <= SMALL_TABLE_BYTES:
        yield _get_files_via_shuffle(artifacts, ids)
        return
    artifact_run_ids = artifacts.select("run_id").distinct()
    unselected, [unselected_count] = stage_and_count(
        artifact_run_ids.join(ids, "run_id", "left_anti"), F.lit(True)
    )
    if unselected_count > ids.count():
        yield _get_files_via_shuffle(artifacts, ids)
        return
    dup_runs = (
        artifacts.groupBy("run_id", F.xxhash64("path"))
        .count()
        .where("count > 1")
        .select("run_id")
        .distinct()
    )
    excluded_runs, [count] = stage_and_count(dup_runs.union(unselected), F.lit(True))
    shuffled_batches = []
    for batch, batch_excluded_runs in _split_for_run_filter(
        artifacts, excluded_runs, count
    ):
        run_filter = RunFilter(batch_excluded_runs)
        yield run_filter.rejected(batch.where("run_id IS NOT NULL"))
        ids_to_shuffle = stage(
            run_filter.passing(batch.select("run_id"))
            .distinct()
            .join(ids, "run_id", "left_semi")
        )
        if not ids_to_shuffle.isEmpty():
            shuffled_batches.append(_get_files_via_shuffle(batch, ids_to_shuffle))
    if len(shuffled_batches) > 1:
        # Duplicates of a file may span batches.
        shuffled_batches = [
            reduce(DataFrame.union, map(stage, shuffled_batches)).dropDuplicates(
                FILE_KEY
            )
        ]
    yield from shuffled_batches


def filter_runs_with_files(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Keep runs that have at least one file, valid or not. File content is not read."""
    return runs.join(artifacts.select("run_id").distinct(), "run_id", "left_semi")


def list_paths_at_depth(artifacts: DataFrame, depth: int) -> DataFrame:
    """List files and directories `depth` segments below each run's root as run_id, directory, path, is_dir and size."""
    num_segments = segment_count("path")
    return (
        filter_safe_paths(artifacts)
        .where(num_segments >= depth)
        .select(
            "run_id",
            leading_segments("path", depth - 1).alias("directory"),
            leading_segments("path", depth).alias("path"),
            (num_segments > depth).alias("is_dir"),
            F.when(num_segments == depth, content_size()).alias("size"),
        )
        .distinct()
    )


def build_transfer_manifest(
    runs: DataFrame, artifacts: DataFrame, destination_root: str
) -> DataFrame:
    """Return the source URI, destination under `destination_root` and size of each file of `runs` with a safe path."""
    files = get_file_sizes(filter_safe_paths(artifacts)).join(
        runs.select("run_id", "artifact_uri"), "run_id"
    )
    return files.select(
        "run_id",
        "path",
        join_path("artifact_uri", "path").alias("source_uri"),
        join_path(F.lit(destination_root), "run_id", "path").alias("destination"),
        parent_directory("path").alias("directory"),
        "size",
    )


def compute_directory_sizes(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Compute recursive run, file and byte counts per experiment and directory. The root directory is ''."""
    per_run = (
        get_file_sizes(filter_safe_paths(artifacts))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), segment_count("path") - 1)))
        .groupBy(
            "run_id",
            leading_segments("path", F.col("depth")).alias("directory"),
            "depth",
        )
        .agg(
            F.count("*").alias("files"),
            F.sum(F.coalesce("size", F.lit(0))).alias("bytes"),
        )
    )
    return (
        per_run.join(runs.select("run_id", "experiment_id"), "run_id")
        .groupBy("experiment_id", "directory", "depth")
        .agg(
            F.count("*").alias("runs"),
            F.sum("files").alias("files"),
            F.sum("bytes").alias("bytes"),
        )
    )


def find_duplicate_content(artifacts: DataFrame) -> DataFrame:
    """Find content shared by multiple files and report the bytes saved by transferring it only once."""
    files = (
        artifacts.where(F.octet_length("content") > 0)
        .select(
            F.sha2("content", 256).alias("sha256"), content_size(), "run_id", "path"
        )
        .distinct()
    )
    per_run = files.groupBy("sha256", "size", "run_id").agg(
        F.count("*").alias("files"), F.min("path").alias("path")
    )
    return (
        per_run.groupBy("sha256", "size")
        .agg(
            F.sum("files").alias("files"),
            F.count("*").alias("runs"),
            F.min(F.struct("run_id", "path")).alias("first"),
        )
        .where("files > 1")
        .select(
            "sha256",
            "size",
            "files",
            "runs",
            (F.col("size") * (F.col("files") - 1)).alias("bytes_saved"),
            F.col("first.run_id").alias("first_run_id"),
            F.col("first.path").alias("first_path"),
        )
    )


def _split_for_run_filter(
    artifacts: DataFrame, runs: DataFrame, count: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (artifacts, runs) batches, splitting the `count` runs so each batch's fit in one filter with headroom."""
    num_slices = -(-count // RunFilter.roomy_size())
    if num_slices <= 1:
        yield artifacts, runs
        return
    slice_id = scan_slice_id(artifacts, 2 * num_slices)
    run_slices = (
        artifacts.select("run_id", slice_id.alias("slice"))
        .distinct()
        .join(runs, "run_id", "left_semi")
    )
    run_slices = stage(run_slices.sortWithinPartitions("slice"))
    run_counts = dict(run_slices.groupBy("slice").count().collect())
    for i in range(2 * num_slices):
        # A slice with a few large source files may still contain too many runs.
        num_buckets = run_counts.get(i, 0) // RunFilter.roomy_size() + 1
        for bucket in range(num_buckets):
            in_bucket = F.crc32("run_id") % num_buckets == bucket
            yield artifacts.where(slice_id == i).where(in_bucket), run_slices.where(
                F.col("slice") == i
            ).where(in_bucket)


def _get_files_via_shuffle(artifacts: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate the files of `ids` in one shuffle by run and path, reused for the semi join if `ids` is large."""
    if is_broadcastable(ids):
        return artifacts.join(ids, "run_id", "left_semi").dropDuplicates(FILE_KEY)
    run_filter = RunFilter(ids)
    file_keys = run_filter.members(
        artifacts.select(*FILE_KEY), lambda df: df.distinct()
    )
    return (
        run_filter.passing(artifacts)
        .dropDuplicates(FILE_KEY)
        .join(file_keys, FILE_KEY, "left_semi")
    )
