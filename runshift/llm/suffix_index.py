"""An incremental suffix index, stored as sorted levels using the logarithmic method (Bentley and Saxe, 1980).

The suffix arrays are sparse. Among the suffixes whose head (fixed-length prefix) fits in a window of `min_bytes`, only
the one with the lowest hash, the minimizer, is stored. The choice depends only on the window's bytes, so identical
windows select suffixes with identical heads. No duplicate is missed, although the defaults store only 1 suffix in 85.

Each level is a table bucketed and sorted by head. All levels use the same bucketing, so they can be joined and merged
without a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Hashable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runshift.llm.arrays import lengths_to_offsets, get_lengths, merge_spans
from runshift.llm.frames import (
    DOC_KEY_SCHEMA,
    WRITE_SETTINGS,
    doc_key,
    map_texts,
    text_bytes,
)
from runshift.session import session_settings
from runshift.workspace import (
    ManagedFolder,
    iter_child_names,
    generate_unique_path,
    get_parallelism,
    touch,
)

# A suffix starts at `anchor`. The segment from `start` to `end` covers all windows that selected it as their minimizer.
POSITION_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, anchor int"
# Sentinel anchor for a segment already known to be fully duplicated.
KNOWN_DUPLICATE = -1

_MATCH_SCHEMA = f"head_hash long, {POSITION_SCHEMA}"
_CHUNK_BYTES = 8 << 20
_WINDOWS_PER_BATCH = 1 << 15
_MERGE_SETTINGS = {
    **WRITE_SETTINGS,
    "parquet.writer.version": "v2",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


@dataclass(frozen=True)
class SamplingConfig:
    """The minimum duplicate length to detect, and the length of the head used as the suffix sort key."""

    min_bytes: int = 200
    head_bytes: int = 32

    def __post_init__(self):
        if not 8 <= self.head_bytes <= self.min_bytes < 1 << 16:
            raise ValueError("Expected 8 <= head_bytes <= min_bytes < 65536")


class SuffixIndex:
    """A new or existing suffix index in `folder`. It stores document offsets, not the document text.

    There is one level per set bit in the batch count, so each suffix is rewritten O(log n) times. A batch is committed
    once its marker file is written; after a failure, add it again. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sampling: SamplingConfig = SamplingConfig(),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.sampling = sampling
        markers = sorted(
            name.split("+") for name in iter_child_names(spark, f"{folder}/batches")
        )
        self._batches = [(level, matches) for *_, level, matches in markers]
        self._written: dict[str, ManagedFolder] = {}
        self.buckets = (
            int(markers[0][1]) if markers else buckets or get_parallelism(spark)
        )
        if markers and SamplingConfig(*map(int, markers[0][2:4])) != sampling:
            raise ValueError(f"The index in {folder} was built with other lengths")

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        count = len(self._batches)
        return [
            1 << bit for bit in reversed(range(count.bit_length())) if count >> bit & 1
        ]

    def add(self, docs: DataFrame) -> None:
        """Sort a batch's suffixes, match them against every level, and merge levels of equal size."""
        level_names = [
            self._batches[last - 1][0]
            for last in np.cumsum(self.level_sizes, dtype=int)
        ]
        batch_number = len(self._batches) + 1
        to_merge = level_names[batch_number.bit_count() - 1 :]
        with session_settings(self.spark, _MERGE_SETTINGS):
            new_name = self._write_level(
                self._suffixes(docs).repartition(self.buckets, "head")
            )
            levels = {name: self._read_level(name) for name in [*level_names, new_name]}
            matches_path = generate_unique_path(self.spark, "matches", self.folder)
            self._scan(
                levels[new_name], [levels[name] for name in level_names]
            ).write.parquet(matches_path)
            if to_merge:
                to_merge.append(new_name)
                new_name = self._write_level(
                    self._searchable(reduce(DataFrame.union, map(levels.get, to_merge)))
                )
        batch = (new_name, _base_name(matches_path))
        marker = [
            f"{batch_number:09}",
            self.buckets,
            self.sampling.min_bytes,
            self.sampling.head_bytes,
            *batch,
        ]
        touch(self.spark, f"{self.folder}/batches/{'+'.join(map(str, marker))}")
        self._batches.append(batch)
        for merged_name in self._written.keys() & to_merge:
            self._written.pop(merged_name).remove()

    def matches(self) -> DataFrame:
        """Return `head_hash` and the `POSITION_SCHEMA` columns for suffixes that share a head. Rows may repeat."""
        if not self._batches:
            return self.spark.createDataFrame([], _MATCH_SCHEMA)
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(
            *[f"{self.folder}/{name}" for _, name in self._batches]
        )

    def _suffixes(self, docs: DataFrame) -> DataFrame:
        """Sample suffixes, salting all but the first occurrence of each head per chunk to avoid bucket skew."""
        schema = f"head binary, leads boolean, matched boolean, {POSITION_SCHEMA}"
        texts = docs.select(doc_key(), text_bytes())
        suffixes = map_texts(
            texts,
            partial(_build_chunk_suffix_array, self.sampling),
            schema,
            _CHUNK_BYTES,
        )
        salted_head = F.concat("head", F.hex(F.hash("doc", "start")).cast("binary"))
        return suffixes.withColumn(
            "head", F.when(F.col("leads"), F.col("head")).otherwise(salted_head)
        ).drop("leads")

    def _searchable(self, level: DataFrame) -> DataFrame:
        return level.where(F.length("head") == self.sampling.head_bytes)

    def _scan(self, new: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
        has_batch_match = F.col("matched") | (
            F.count("*").over(Window.partitionBy("head")) > 1
        )
        matches = [new.withColumn("matched", has_batch_match).where("matched")]
        for level in levels:
            for left, right in ((new, level), (level, new)):
                matches.append(
                    left.where("NOT matched").join(
                        right.select("head").hint("merge"), "head", "left_semi"
                    )
                )
        head_hash = F.xxhash64(F.substring("head", 1, self.sampling.head_bytes))
        return reduce(DataFrame.union, matches).select(
            head_hash.alias("head_hash"), "doc", "start", "end", "anchor"
        )

    def _write_level(self, suffixes: DataFrame) -> str:
        folder = ManagedFolder(self.spark, "level", self.folder)
        with self._table_name() as table:
            suffixes.write.bucketBy(self.buckets, "head").sortBy("head").saveAsTable(
                table, "parquet", path=folder.path
            )
        self._written[_base_name(folder.path)] = folder
        return _base_name(folder.path)

    def _read_level(self, name: str) -> DataFrame:
        with self._table_name() as table:
            bucket_spec = (
                f"CLUSTERED BY (head) SORTED BY (head) INTO {self.buckets} BUCKETS"
            )
            ddl = f"CREATE TABLE {table} (head binary, matched boolean, {POSITION_SCHEMA}) USING parquet {bucket_spec}"
            self.spark.sql(f"{ddl} LOCATION :path", {"path": f"{self.folder}/{name}"})
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. The tables are external, so dropping them keeps their files.
        """
        name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def flag_duplicates(items: Sequence[Hashable]) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each item is the first occurrence of its value, and whether that value repeats."""
    seen: dict[Hashable, int] = {}
    first_indices = np.fromiter(
        map(seen.setdefault, items, range(len(items))), np.int64, len(items)
    )
    return (
        first_indices == np.arange(len(items)),
        np.bincount(first_indices)[first_indices] > 1,
    )


def _base_name(path: str) -> str:
    return path.rpartition("/")[2]


def _build_chunk_suffix_array(sampling: SamplingConfig, chunk: pa.RecordBatch) -> list:
    """Build a chunk's suffix array. Identical segments keep one suffix and are all emitted as `KNOWN_DUPLICATE`."""
    texts = chunk["text"].to_pylist()
    width = sampling.head_bytes
    data = b"".join([*texts, bytes(sampling.min_bytes)])
    offsets = lengths_to_offsets(get_lengths(texts))
    rows, starts, ends, anchors = _sample_suffixes(data, offsets, sampling)
    heads = (
        sliding_window_view(np.frombuffer(data, np.uint8), width)[anchors]
        .view(f"V{width}")
        .ravel()
    )
    _, first_indices, codes, counts = np.unique(
        heads, return_index=True, return_inverse=True, return_counts=True
    )
    is_first_head = first_indices[codes] == np.arange(len(heads))
    is_matched = counts[codes] > 1

    matched = np.flatnonzero(is_matched)
    is_first, is_dup = flag_duplicates(
        [
            data[start:end]
            for start, end in zip(starts[matched].tolist(), ends[matched].tolist())
        ]
    )
    distinct_idx = np.delete(np.arange(len(heads)), matched[~is_first])
    dup_idx = matched[is_dup]
    dup_rows, dup_starts, dup_ends = merge_spans(
        rows[dup_idx], starts[dup_idx], ends[dup_idx]
    )

    dup_count = len(dup_rows)
    output_rows = np.append(rows[distinct_idx], dup_rows)
    return [
        heads[distinct_idx].tolist() + [bytes(width)] * dup_count,
        np.append(is_first_head[distinct_idx], np.full(dup_count, False)),
        np.append(is_matched[distinct_idx], np.full(dup_count, True)),
        chunk["doc"].take(output_rows),
        np.append(starts[distinct_idx], dup_starts) - offsets[output_rows],
        np.append(ends[distinct_idx], dup_ends) - offsets[output_rows],
        np.append(
            (anchors - offsets[rows])[distinct_idx], np.full(dup_count, KNOWN_DUPLICATE)
        ),
    ]


def _sample_suffixes(
    data: bytes, offsets: np.ndarray, sampling: SamplingConfig
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and anchor for each run of windows that share a minimizer within one text."""
    run_starts, anchors, prev_anchor = [], [], -1
    for batch_start in range(0, offsets[-1] + 1, _WINDOWS_PER_BATCH):
        minimizers = _find_minimizers(
            data,
            batch_start,
            min(_WINDOWS_PER_BATCH, offsets[-1] + 1 - batch_start),
            sampling,
        )
        changes = np.flatnonzero(
            np.append(
                minimizers[0] + batch_start != prev_anchor,
                minimizers[1:] != minimizers[:-1],
            )
        )
        run_starts.append(changes + batch_start)
        anchors.append(minimizers[changes] + batch_start)
        prev_anchor = minimizers[-1] + batch_start
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    boundaries = np.union1d(run_starts, offsets)
    starts = boundaries[:-1]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(boundaries[1:] - 1 + sampling.min_bytes, offsets[rows + 1])
    valid = ends - starts >= sampling.min_bytes
    return (
        rows[valid],
        starts[valid],
        ends[valid],
        anchors[np.searchsorted(run_starts, starts[valid], "right") - 1],
    )


def _find_minimizers(
    data: bytes, start: int, num_windows: int, sampling: SamplingConfig
) -> np.ndarray:
    """Return, per window, the offset from `start` of the leftmost suffix whose first eight bytes hash lowest."""
    num_candidates = sampling.min_bytes - sampling.head_bytes + 1
    position_mask = np.uint64((1 << 20) - 1)
    keys = np.ndarray(
        num_windows + num_candidates - 1, "<u8", data, start, strides=1
    ) * np.uint64(0x9E3779B97F4A7C15)
    keys &= ~position_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & position_mask).view(np.int64)
