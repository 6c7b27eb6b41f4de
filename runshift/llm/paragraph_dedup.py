"""Exact and near-duplicate paragraph removal using MinHash LSH banding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runshift.llm.arrays import hash_ranges, segment_ids, concat_ranges
from runshift.llm.frames import (
    DOC_KEY_SCHEMA,
    chunks,
    doc_key,
    map_batches,
    map_texts,
    settle,
    text_bytes,
)
from runshift.llm.shingles import UNIT_SCHEMA, ChunkWords, minhash_prefix_keys
from runshift.llm.similarity import (
    deduplicate_sets,
    find_bucket_collisions,
    cluster_similar_sets,
)
from runshift.llm.spans import remove_spans
from runshift.operators.skew import salted_join
from runshift.workspace import release_staged

# For seeds, `context` hashes all the words the seed can extend over, from `low` to `high`. It is null for other units.
_PARAGRAPH_SCHEMA = f"{UNIT_SCHEMA}, context long, low int, high int"
_FLANK_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, words binary, growth binary"


@dataclass(frozen=True)
class LSHBandingConfig:
    """Similarity and recall settings for paragraph deduplication.

    Attributes:
        recall: Minimum collision probability for two paragraphs exactly at the similarity threshold. The probability
            rises steeply above the threshold.
        max_hashes: Maximum number of MinHash values across all bands.
        min_words: Minimum line length in words. Shorter lines, such as headings and stock phrases, are only removed
            as part of a duplicate passage or document.
        passage_words: Length in words at which a duplicate passage is detected even in the middle of a line.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    max_hashes: int = 48
    min_words: int = 20
    passage_words: int = 50

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.passage_words // 2 or self.min_words < 1:
            raise ValueError(
                "Expected positive lengths, and a passage of at least two shingles"
            )
        self.tuned()

    def tuned(self) -> tuple[int, int]:
        """Return the `(bands, rows)` that meet the target recall with the fewest false positives.

        Prefers the most rows per band, then the fewest bands.
        """
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError("The recall needs more hashes at this threshold")


def remove_repeated_paragraphs(
    docs: DataFrame, banding: LSHBandingConfig = LSHBandingConfig()
) -> DataFrame:
    """Deduplicate paragraphs, keeping the first of each cluster by document id and position.

    Each line is a paragraph, compared by its lowercased word shingles. Candidate pairs that collide in a band are
    verified by exact Jaccard similarity. Clusters are the connected components of the verified pairs, including pairs
    within the same document.

    Copied passages rarely align with lines, so each text also yields seed windows about half of `passage_words` long.
    Seeds start at the minimum-hash shingle of each sliding window, and therefore at the same words in every copy of a
    passage. They must match exactly, since one changed word puts such a short span below the threshold. Each match is
    extended word by word in both directions while any earlier occurrence still matches, removing the whole passage.

    A text shorter than `passage_words` is also treated as a single paragraph, and is removed if an earlier one has the
    same words. Rows with the same id and text count as one document and get the same result.

    Returns:
        One row per input row: `doc_id`, its `length` in code points, the removed `spans`, and the `kept` text.
    """
    units = settle(
        map_batches(
            docs.select(doc_key(), text_bytes()),
            partial(_extract_paragraphs, banding),
            _PARAGRAPH_SCHEMA,
        )
    )
    shingle_sets = deduplicate_sets(units)
    clusters = cluster_similar_sets(
        docs,
        shingle_sets,
        find_bucket_collisions(
            shingle_sets.select(
                "set_id", F.posexplode("signature").alias("slot", "bucket")
            )
        ),
        slots=banding.tuned()[0],
        threshold=banding.threshold,
        shingle_words=banding.shingle_words,
    )
    locations = units.select("digest", _location_struct(), "context", "low", "high")
    duplicates = settle(
        salted_join(
            locations,
            clusters.select("digest", "keeper"),
            "digest",
            spread_by="place",
            counts=clusters,
        )
    )
    release_staged(units, shingle_sets, clusters)
    extended_spans = _extend_seeds(
        docs, duplicates.where(F.isnotnull("context")), banding
    )
    return remove_spans(
        docs,
        duplicates.where("place != keeper").select("place.*").union(extended_spans),
        in_bytes=False,
    )


def _location_struct() -> Column:
    return F.struct("doc", "start", "end").alias("place")


def _extend_seeds(
    docs: DataFrame, seeds: DataFrame, banding: LSHBandingConfig
) -> DataFrame:
    """Extend seeds over adjacent words that match an earlier occurrence, and return the staged spans.

    A seed whose entire context occurred earlier needs no comparison. The rest are re-read and sorted by the words on
    each side, which makes matching flanks adjacent and spreads a frequent seed across many tasks to avoid skew.
    """
    aggregations = [F.min("place").alias("first"), F.count("*").alias("count")]
    contexts = settle(seeds.groupBy("digest", "context").agg(*aggregations))
    full_matches = salted_join(
        seeds, contexts, ["digest", "context"], spread_by="place", counts=contexts
    )
    full_matches = full_matches.where("place != first").select(
        "place.doc", F.col("low").alias("start"), F.col("high").alias("end")
    )

    multi_context = settle(contexts.groupBy("digest").count().where("count > 1"))
    candidates = salted_join(
        contexts,
        multi_context.select("digest"),
        "digest",
        "semi",
        spread_by="context",
        counts=multi_context,
    )
    seeds_by_doc = (
        candidates.select("first.*")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "end")).alias("seeds"))
    )
    texts = (
        docs.select(doc_key(), text_bytes())
        .join(seeds_by_doc, "doc")
        .dropDuplicates(["doc"])
    )
    flanks = settle(map_texts(texts, partial(_extract_flanks, banding), _FLANK_SCHEMA))
    sorted_flanks = flanks.repartitionByRange(
        "words", "doc.text_hash"
    ).sortWithinPartitions("words")
    matches = settle(
        map_batches(
            sorted_flanks,
            partial(map, _match_flanks),
            f"{DOC_KEY_SCHEMA}, start int, end int, prefix binary",
        )
    )
    boundary_rows = matches.where(F.isnotnull("prefix")).select(
        "prefix", _location_struct()
    )
    boundary_matches = boundary_rows.withColumn(
        "first", F.min("place").over(Window.partitionBy("prefix"))
    ).where("place != first")
    spans = settle(
        full_matches.union(matches.where(F.isnull("prefix")).drop("prefix")).union(
            boundary_matches.select("place.*")
        )
    )
    release_staged(contexts, multi_context, flanks, matches)
    return spans


def _extract_flanks(banding: LSHBandingConfig, chunk: pa.RecordBatch) -> list:
    """Return one row for each seed's left flank and one for its right flank.

    `words` holds the seed hash followed by the word hashes moving outward. `growth` holds the distance to each word in
    code points, negative to the left. Past a document boundary, hashes are zero and `growth` stays constant.
    """
    text = ChunkWords(chunk)
    rows = segment_ids(chunk["seeds"].value_lengths().to_numpy())
    word_starts, word_ends = text.stretches(
        rows, *map(np.asarray, chunk["seeds"].flatten().flatten())
    )
    _, seed_hashes, char_starts, char_ends = _hash_spans(text, word_starts, word_ends)
    context_starts, context_ends = _hash_seed_contexts(
        text, word_starts, word_ends, banding
    )
    steps = np.arange(banding.passage_words // 2)
    flank_indices = np.stack(
        [word_starts[:, None] - steps, word_ends[:, None] - 1 + steps]
    )
    clipped_indices = flank_indices.clip(
        context_starts[:, None], context_ends[:, None] - 1
    )
    word_hashes = text.words.hashes.view(np.int64)[clipped_indices] * (
        clipped_indices == flank_indices
    )
    word_hashes[:, :, 0] = seed_hashes, ~seed_hashes
    offsets = np.concatenate(
        [text.words.starts[clipped_indices[0]], text.words.ends[clipped_indices[1]]]
    ).astype(np.int32)
    packed = (
        [row.tobytes() for row in table]
        for table in (word_hashes.reshape(offsets.shape), offsets - offsets[:, :1])
    )
    return [
        chunk["doc"].take(np.tile(rows, 2)),
        np.tile(char_starts, 2),
        np.tile(char_ends, 2),
        *packed,
    ]


def _match_flanks(batch: pa.RecordBatch) -> list:
    """Extend each sorted flank by its longest common prefix with an earlier occurrence in the batch.

    Only prefixes of the first or last row can also appear in other batches. Each such `prefix` is returned with its
    earliest location so that it can be matched across batches.
    """
    word_hashes, growth = (
        np.frombuffer(b"".join(batch[name].to_pylist()), dtype).reshape(len(batch), -1)
        for name, dtype in (("words", np.int64), ("growth", np.int32))
    )
    doc_ids, text_hashes = batch["doc"].flatten()
    starts = batch["start"].to_numpy()
    ends = batch["end"].to_numpy()
    order = np.lexsort(
        [
            starts,
            *map(np.asarray, (text_hashes, doc_ids.fill_null(0), doc_ids.is_valid())),
        ]
    )
    ranks = np.argsort(order)
    match_depths = np.zeros(len(batch), np.intp)
    is_group_start = np.arange(len(batch)) == 0
    boundary_prefixes = []
    for depth in range(word_hashes.shape[1]):
        is_group_start[1:] |= word_hashes[1:, depth] != word_hashes[:-1, depth]
        min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_group_start))
        match_depths[ranks != min_ranks[np.cumsum(is_group_start) - 1]] = depth
        boundary_prefixes += [
            (row, depth, word_hashes[row, : depth + 1].tobytes())
            for row in order[min_ranks[[0, -1]]]
        ]
    extended_rows, (rows, prefix_depths, prefixes) = np.flatnonzero(match_depths), zip(
        *boundary_prefixes
    )
    rows = np.append(extended_rows, rows)
    extensions = growth[rows, np.append(match_depths[extended_rows], prefix_depths)]
    spans = starts[rows] + np.minimum(extensions, 0), ends[rows] + np.maximum(
        extensions, 0
    )
    return [batch["doc"].take(rows), *spans, [*[None] * len(extended_rows), *prefixes]]


def _hash_seed_contexts(
    text: ChunkWords,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
    banding: LSHBandingConfig,
) -> tuple[np.ndarray, ...]:
    """Return each seed's context: the word range covering every `passage_words` window that contains the seed.

    A passage that continues past this range is covered by another seed.
    """
    bounds = text.words.bounds
    max_extension = banding.passage_words - (word_ends - word_starts)
    rows = np.searchsorted(bounds, word_starts, "right") - 1
    return np.maximum(word_starts - max_extension, bounds[rows]), np.minimum(
        word_ends + max_extension, bounds[rows + 1]
    )


def _hash_spans(
    text: ChunkWords, word_starts: np.ndarray, word_ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word span's row index, hash, and start and end offsets in code points."""
    rows = np.searchsorted(text.words.bounds, word_starts, "right") - 1
    hashes = hash_ranges(text.words.hashes, word_starts, word_ends).view(np.int64)
    doc_offsets = text.chars.bounds[rows]
    return (
        rows,
        hashes,
        text.words.starts[word_starts] - doc_offsets,
        text.words.ends[word_ends - 1] - doc_offsets,
    )


def _extract_paragraphs(
    banding: LSHBandingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    bands, rows = banding.tuned()
    for chunk in chunks(batches):
        text = ChunkWords(chunk)
        line_breaks = np.append(
            0,
            np.searchsorted(
                text.words.starts, np.flatnonzero(text.chars.codes == ord("\n"))
            ),
        )
        long_enough = np.diff(line_breaks) >= banding.min_words
        line_spans = line_breaks[:-1][long_enough], line_breaks[1:][long_enough]
        signatures = minhash_prefix_keys(
            *text.shingles(*line_spans, banding.shingle_words), bands, rows
        )[:, :, -1]
        yield [*text.units(*line_spans, signatures), *[pa.nulls(len(signatures))] * 3]
        word_starts, word_ends = _select_seed_windows(text, banding)
        _, *contexts = _hash_spans(
            text, *_hash_seed_contexts(text, word_starts, word_ends, banding)
        )
        yield [
            *text.units(
                word_starts, word_ends, np.empty((len(word_starts), 0), np.uint64)
            ),
            *contexts,
        ]
        word_counts = np.diff(text.words.bounds)
        short_rows = np.flatnonzero(
            (word_counts > 0) & (word_counts < banding.passage_words)
        )
        word_starts = text.words.bounds[short_rows]
        word_ends = text.words.bounds[short_rows + 1]
        yield [
            *text.units(
                word_starts, word_ends, np.empty((len(short_rows), 0), np.uint64)
            ),
            *[pa.nulls(len(short_rows))] * 3,
        ]


def _select_seed_windows(
    text: ChunkWords, banding: LSHBandingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select seed windows by winnowing and return their start and end word indices.

    Every run of `passage_words` words contains a complete seed, and consecutive seeds leave no gaps.
    """
    window_size = banding.passage_words // 2
    long_enough = np.diff(text.words.bounds) >= banding.passage_words
    word_starts = text.words.bounds[:-1][long_enough]
    word_ends = text.words.bounds[1:][long_enough]
    if not len(word_starts):
        return word_starts, word_ends
    shingles, bounds = text.shingles(word_starts, word_ends, banding.shingle_words)
    window_counts = word_ends - word_starts - banding.passage_words + 1
    windows = sliding_window_view(shingles, window_size)
    min_offsets = np.concatenate(
        [
            block.argmin(axis=1)
            for block in np.array_split(windows, len(windows) // 10_000 + 1)
        ]
    )
    is_seed_start = np.zeros(len(text.words.hashes), bool)
    is_seed_start[
        concat_ranges(word_starts, window_counts)
        + min_offsets[concat_ranges(bounds[:-1], window_counts)]
    ] = True
    seed_starts = np.flatnonzero(is_seed_start)
    return seed_starts, seed_starts + banding.passage_words - window_size + 1
