"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus (Lee et al., 2022).

A `SuffixIndex` finds suffixes with the same head (fixed-length prefix). This module extends those matches in both
directions by comparing bytes, to identify exactly which windows are duplicated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.arrays import (
    lengths_to_offsets,
    get_lengths,
    merge_spans,
    concat_ranges,
)
from runshift.llm.frames import (
    DOC_KEY_SCHEMA,
    chunks,
    doc_key,
    map_batches,
    settle,
    text_bytes,
)
from runshift.llm.spans import remove_spans
from runshift.llm.suffix_index import (
    KNOWN_DUPLICATE,
    SamplingConfig,
    SuffixIndex,
    flag_duplicates,
)
from runshift.operators.skew import salted_join
from runshift.workspace import release_staged, staging_folder

# Heads with more matches than this are hot keys. Their segments are partitioned by window to avoid skew.
CROWDED_HEAD = 2_000
_CHUNK_BYTES = 8 << 20
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int"
_SEGMENT_SCHEMA = f"group long, {_SPAN_SCHEMA}, lead int, content binary"


def remove_duplicate_substrings(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig(), batches: int = 4
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window of `min_bytes` that also occurs at another position.

    All occurrences are removed, even if they overlap or are in the same document, so duplicate texts and rows of at
    least that length become empty. Windows never cross documents, and shorter texts are unchanged. The corpus is
    indexed incrementally; the number of `batches` does not affect the result.

    Returns:
        For each row: `doc_id`, its `length` in bytes, the maximal removed `spans`, and the `kept` bytes, which may
        start or end in the middle of a character.
    """
    spark = docs.sparkSession
    with staging_folder(spark) as folder:
        index = SuffixIndex(spark, folder, sampling)
        for batch in range(batches):
            index.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
        spans = find_duplicate_spans(index, docs)
    return remove_spans(docs, spans, in_bytes=True)


def find_duplicate_spans(index: SuffixIndex, docs: DataFrame) -> DataFrame:
    """Return byte ranges (`doc`, `start`, `end`) covering all duplicate windows. `docs` must be all indexed rows."""
    matches = index.matches()
    candidates = matches.where(F.col("anchor") != KNOWN_DUPLICATE)
    hot_keys = settle(
        candidates.groupBy("head_hash").count().where(F.col("count") > CROWDED_HEAD)
    )
    match = F.struct(
        "head_hash", "start", "end", "anchor", F.isnotnull("count").alias("crowded")
    )
    matches_by_doc = (
        salted_join(
            candidates, hot_keys, "head_hash", "left", spread_by="doc", counts=hot_keys
        )
        .groupBy("doc")
        .agg(F.collect_set(match).alias("matches"))
    )
    texts = docs.select(doc_key(), text_bytes()).join(matches_by_doc, "doc")
    segments = map_batches(
        texts, partial(_read_segments, index.sampling), _SEGMENT_SCHEMA
    )
    grouped = segments.repartition("group").sortWithinPartitions("group")
    extended = map_batches(
        grouped, partial(_compare_groups, index.sampling), _SPAN_SCHEMA
    )
    spans = settle(
        extended.union(
            matches.where(F.col("anchor") == KNOWN_DUPLICATE).select(extended.columns)
        )
    )
    release_staged(hot_keys)
    return spans


def _read_segments(
    sampling: SamplingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the bytes around each match, keyed by head. For hot heads, yield window digests, keyed by digest."""
    size = sampling.min_bytes
    for chunk in chunks(batches, _CHUNK_BYTES):
        texts, docs = chunk["text"].to_pylist(), chunk["doc"]
        rows = np.repeat(np.arange(len(texts)), chunk["matches"].value_lengths())
        groups, starts, ends, anchors, is_hot = map(
            np.asarray, chunk["matches"].flatten().flatten()
        )
        contents = np.array(_slice_texts(texts, rows, starts, ends), object)
        is_first, is_dup = flag_duplicates(contents)
        yield _build_known_duplicate_segments(
            docs, rows[is_dup], starts[is_dup], ends[is_dup]
        )
        mask = is_first & ~is_hot
        yield [
            groups[mask],
            docs.take(rows[mask]),
            starts[mask],
            ends[mask],
            (anchors - starts)[mask],
            contents[mask],
        ]

        needs_split = is_first & is_hot
        window_counts = (ends - starts - size + 1)[needs_split]
        rows, starts = np.repeat(rows[needs_split], window_counts), concat_ranges(
            starts[needs_split], window_counts
        )
        digests = [
            hashlib.sha256(texts[row][start : start + size]).digest()[:16]
            for row, start in zip(rows.tolist(), starts.tolist())
        ]
        mask, is_dup = flag_duplicates(digests)
        yield _build_known_duplicate_segments(
            docs, rows[is_dup], starts[is_dup], starts[is_dup] + size
        )
        groups, digest_tails = (
            np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)[mask].T
        )
        anchor_offsets = np.full(len(groups), -1)
        contents = digest_tails.view("V8").tolist()
        yield [
            groups,
            docs.take(rows[mask]),
            starts[mask],
            starts[mask] + size,
            anchor_offsets,
            contents,
        ]


def _slice_texts(
    texts: Sequence[bytes], rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    return [
        texts[row][start:end]
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist())
    ]


def _build_known_duplicate_segments(
    docs: pa.StructArray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list:
    """Build segments for duplicates found within a chunk. They need no content and can go to any partition."""
    rows, starts, ends = merge_spans(rows, starts, ends)
    docs = docs.take(rows)
    groups = (
        docs.field("text_hash").to_numpy()
        ^ docs.field("doc_id").fill_null(0).to_numpy()
    )
    return [
        groups,
        docs,
        starts,
        ends,
        np.full(len(rows), -1),
        pa.nulls(len(rows), pa.binary()),
    ]


def _compare_groups(
    sampling: SamplingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield duplicate spans from segments sorted by group.

    When a group crosses a batch boundary, only its distinct segments are carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["content"].is_null()).select(
            ["doc", "start", "end"]
        ).columns
        last_group = batch["group"][-1].as_py()
        batch = pa.concat_batches(
            [*carryover, batch.filter(batch["content"].is_valid())]
        )
        groups, starts, ends, anchor_offsets = (
            batch[name].to_numpy() for name in ("group", "start", "end", "lead")
        )
        contents = batch["content"].to_pylist()
        is_first, is_dup = flag_duplicates(list(zip(groups.tolist(), contents)))
        yield [batch["doc"].filter(is_dup), starts[is_dup], ends[is_dup]]

        rows = np.flatnonzero(is_first & (anchor_offsets >= 0))
        _, codes, counts = np.unique(
            groups[rows], return_inverse=True, return_counts=True
        )
        rows = rows[counts[codes] > 1]
        if len(rows):
            lows, highs = _find_duplicate_windows(
                [contents[row] for row in rows], anchor_offsets[rows], sampling
            )
            found = lows < highs
            yield [
                batch["doc"].take(rows[found]),
                (starts[rows] + lows)[found],
                (starts[rows] + highs)[found],
            ]
        carryover = [batch.filter(is_first & (groups == last_group))]


def _find_duplicate_windows(
    contents: list[bytes], anchor_offsets: np.ndarray, sampling: SamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of the first duplicate window and the end of the last in each segment.

    Every window contains the head. Segments are sorted twice: by the bytes from the anchor onward, and by the reversed
    bytes before it. Two windows with the same anchor offset are equal if, in both sort orders, they fall in the same
    run of sufficiently long common prefixes.
    """
    size, count = sampling.min_bytes, len(contents)
    lengths = get_lengths(contents)
    anchors = lengths_to_offsets(lengths)[:-1] + anchor_offsets + size
    windows = sliding_window_view(
        np.frombuffer(b"".join([bytes(size), *contents, bytes(size)]), np.uint8), size
    )
    after = _SortedStrings(windows[anchors], lengths - anchor_offsets)
    before = _SortedStrings(windows[anchors - size, ::-1], anchor_offsets)
    lows = lengths.copy()
    highs = np.zeros(count, np.int64)
    for offset in range(size - sampling.head_bytes + 1):
        rows = np.flatnonzero(
            (before.longest_shared >= offset) & (after.longest_shared >= size - offset)
        )
        if len(rows) > 1:
            run_ids = before.runs(offset, rows) * (count + 1) + after.runs(
                size - offset, rows
            )
            _, codes, counts = np.unique(
                run_ids, return_inverse=True, return_counts=True
            )
            rows = rows[counts[codes] > 1]
            lows[rows] = anchor_offsets[rows] - offset
            highs[rows] = np.maximum(highs[rows], lows[rows] + size)
    return lows, highs


class _SortedStrings:
    """Lexicographic ranks and longest common prefixes (LCP) of byte matrix rows, each truncated to its length."""

    def __init__(self, matrix: np.ndarray, lengths: np.ndarray):
        width = matrix.shape[1]
        padded = matrix * (np.arange(width) < lengths[:, None])
        keys = np.hstack([padded, lengths.astype(">u2").view(np.uint8).reshape(-1, 2)])
        order = np.argsort(np.ascontiguousarray(keys).view(f"S{width + 2}").ravel())
        padded, lengths = padded[order], lengths[order]
        mismatches = padded[1:] != padded[:-1]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
        self._common = np.append(
            0, np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))
        )
        self._ranks = np.argsort(order)
        self.longest_shared = np.maximum(self._common, np.roll(self._common, -1))[
            self._ranks
        ]

    def runs(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return a run ID per row. Rows share an ID if and only if their first `length` bytes match."""
        return np.cumsum(self._common < length)[self._ranks[rows]]
