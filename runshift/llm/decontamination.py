"""Detect benchmark contamination in a corpus, including paraphrased items.

Overlapping passages of each document are compared with the benchmark by cosine similarity in a `latent` space. Exact
n-gram matches are also looked up by hash, so none are missed regardless of how many items share the space. The text
around each candidate is then verified at the word level. To bound the broadcast size, the benchmark is processed in
size-limited blocks, each with its own vocabulary and latent space. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from runshift.llm.arrays import (
    lengths_to_offsets,
    hash_ranges,
    merge_spans,
    segment_ids,
    concat_ranges,
)
from runshift.llm.frames import (
    DOC_KEY_SCHEMA,
    chunks,
    doc_key,
    map_batches,
    map_texts,
    settle,
    broadcast_with_code,
    decode_texts,
    text_bytes,
    without,
)
from runshift.llm.latent import PassageMatrix, fit_latent_space, read_terms
from runshift.llm.words import CodePointBuffer, alphanumeric
from runshift.operators.skew import with_running_total
from runshift.workspace import release_staged

# Maximum bytes of text per benchmark block, excluding the block's last item.
BLOCK_BYTES = 1 << 19

_LEAK_SCHEMA = f"{DOC_KEY_SCHEMA}, item_id long, lcs_share double, answer_share double, verbatim boolean"
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate generation and leak verification.

    A leak is verbatim if a document contains `run_words` consecutive words of the item, or all of a shorter item. It is
    a paraphrase if a window 1.5 times the item's length has a longest common subsequence (LCS) covering at least
    `min_lcs` of the item's words and contains at least `min_answer` of the answer's words, weighted by IDF.

    Attributes:
        min_words: Minimum number of matching words that counts as evidence. Shorter items never match.
    """

    passage_words: int = 32
    rank: int = 128
    min_cosine: float = 0.5
    run_words: int = 13
    min_lcs: float = 0.5
    min_answer: float = 0.5
    min_words: int = 7


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    answer_column: str | None = None,
) -> DataFrame:
    """Return one row per leak occurrence, with `doc`, `item_id`, `lcs_share`, `answer_share` and `verbatim`.

    Words are case-insensitive alphanumeric sequences. `benchmark` must have `item_id` and `text`, and is deduplicated.
    Items without an answer use their own text as the answer, so a paraphrase must then contain their rare words.
    """
    answer = F.col(answer_column) if answer_column else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    items = items.where(F.isnotnull("text")).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "text", "answer")) + 1
    items = with_running_total(items, item_bytes, order=items.columns)
    block_col = F.floor(F.col("total_before") / BLOCK_BYTES)
    texts = docs.select(doc_key(), text_bytes())
    leak_dfs = [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    for block_id in range(items.agg(F.max(block_col) + 1).first()[0] or 0):
        if rows := items.where(block_col == block_id).orderBy("total_before").collect():
            leak_dfs.append(_search_block(texts, rows, search))
    return reduce(DataFrame.union, leak_dfs)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted `item_ids` and the maximum `lcs_share` (0 if clean) for each row."""
    leaks_by_doc = leaks.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("lcs_share").alias("lcs_share"),
    )
    return (
        docs.select(doc_key())
        .join(leaks_by_doc, "doc", "left")
        .select(
            "doc.doc_id",
            F.isnotnull("item_ids").alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
            F.coalesce("lcs_share", F.lit(0.0)).alias("lcs_share"),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    answer_column: str | None = None,
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`. Null and empty texts are kept, and an empty benchmark drops nothing."""
    return without(docs, find_leaks(docs, benchmark, search, answer_column))


def _search_block(
    texts: DataFrame, rows: Sequence[Row], search: LeakSearchConfig
) -> DataFrame:
    words = CodePointBuffer(
        [row.text for row in rows] + [row.answer or "" for row in rows]
    ).words(alphanumeric)
    vocabulary, terms = np.unique(words.hashes, return_inverse=True)
    terms, bounds = terms + 1, words.bounds[: len(rows) + 1]
    queries = PassageMatrix.of(terms[: bounds[-1]], bounds, 2 * search.passage_words)

    corpus = settle(
        map_texts(
            texts, partial(_encode_terms, vocabulary), f"{DOC_KEY_SCHEMA}, terms binary"
        )
    )
    space = fit_latent_space(
        corpus.select("terms"),
        queries,
        vocabulary=len(vocabulary),
        size=search.passage_words,
        rank=search.rank,
    )
    term_lists = [terms[start:end].tolist() for start, end in pairwise(words.bounds)]
    items = [
        BenchmarkItem(row.item_id, text, answer, space.idf)
        for row, text, answer in zip(rows, term_lists, term_lists[len(rows) :])
    ]
    verbatim_index = _VerbatimIndex(terms, bounds, search)
    index = broadcast_with_code(
        texts.sparkSession,
        (space, space.embed(queries), queries.texts, verbatim_index, items),
    )
    leaks = settle(
        map_batches(corpus, partial(_search_partition, index, search), _LEAK_SCHEMA)
    )
    index.unpersist()
    release_staged(corpus)
    return leaks


def _encode_terms(vocabulary: np.ndarray, chunk: pa.RecordBatch) -> list:
    words = CodePointBuffer(decode_texts(chunk)).words(alphanumeric)
    terms = pc.index_in(words.hashes, pa.array(vocabulary)).fill_null(-1).to_numpy() + 1
    return [
        chunk["doc"],
        [terms[start:end].tobytes() for start, end in pairwise(words.bounds.tolist())],
    ]


def _search_partition(
    index: Broadcast, search: LeakSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    space, queries, query_items, verbatim_index, items = index.value
    margins = np.array([item.width for item in items])
    for chunk in chunks(batches, column="terms"):
        terms, bounds = read_terms(chunk)
        expand = partial(_expand_candidate_spans, bounds, margins)
        candidates = [expand(*hits) for hits in verbatim_index.find(terms, bounds)] or [
            (np.empty(0, np.int64),) * 3
        ]
        for shifted in (False, True):
            passages = PassageMatrix.of(terms, bounds, search.passage_words, shifted)
            vectors = space.embed(passages)
            for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
                cosines = (
                    vectors @ queries[batch_start : batch_start + _QUERY_BATCH_SIZE].T
                )
                passage_idx, query_idx = np.divmod(
                    np.flatnonzero(cosines >= search.min_cosine), cosines.shape[1]
                )
                rows, item_indices = (
                    passages.texts[passage_idx],
                    query_items[batch_start + query_idx],
                )
                candidates.append(
                    expand(
                        rows,
                        item_indices,
                        passages.starts[passage_idx],
                        passages.ends[passage_idx],
                    )
                )
        item_indices, starts, ends = merge_spans(*map(np.concatenate, zip(*candidates)))
        rows = np.searchsorted(bounds + np.arange(len(bounds)), starts, "right") - 1
        leaks = [
            (row, items[item_idx].item_id, *evidence)
            for row, item_idx, start, end in zip(
                rows.tolist(), item_indices.tolist(), starts - rows, ends - rows
            )
            if (
                evidence := items[item_idx].evidence_in(
                    terms[start:end].tolist(), search
                )
            )
        ]
        if leaks:
            rows, *columns = map(list, zip(*leaks))
            yield [chunk["doc"].take(rows), *columns]


def _expand_candidate_spans(
    bounds: np.ndarray,
    margins: np.ndarray,
    rows: np.ndarray,
    numbers: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate's item index and word span, padded on both sides by that item's margin."""
    starts = np.maximum(starts - margins[numbers], bounds[rows])
    ends = np.minimum(ends + margins[numbers], bounds[rows + 1])
    # Offset each span by its row index so that spans from adjacent texts are never merged.
    return numbers, starts + rows, ends + rows


class _VerbatimIndex:
    """Hash index mapping each word n-gram that counts as a verbatim leak to its benchmark item indices."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray, search: LeakSearchConfig):
        lengths = np.maximum(
            np.minimum(np.diff(bounds), search.run_words), max(search.min_words, 1)
        )
        counts = np.maximum(np.diff(bounds) - lengths + 1, 0)
        item_indices = segment_ids(counts)
        starts = concat_ranges(bounds[:-1], counts)
        hashes = hash_ranges(
            terms.astype(np.uint32), starts, starts + lengths[item_indices]
        ).view(np.int64)
        self._hashes, self._numbers = np.ascontiguousarray(
            np.unique([hashes, item_indices], axis=1)
        )
        self._lengths = np.unique(lengths[item_indices]).tolist()

    def find(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of row indices, item indices, starts and ends for all matching n-grams in the texts."""
        oov_prefix_sums = lengths_to_offsets(terms == 0)
        rows = segment_ids(np.diff(bounds))
        for length in self._lengths:
            starts = np.flatnonzero(
                oov_prefix_sums[length:] == oov_prefix_sums[:-length]
            )
            starts = starts[rows[starts] == rows[starts + length - 1]]
            hashes = hash_ranges(terms, starts, starts + length).view(np.int64)
            positions = np.searchsorted(self._hashes, hashes)
            is_match = self._hashes.take(positions, mode="clip") == hashes
            counts = (
                np.searchsorted(self._hashes, hashes[is_match], "right")
                - positions[is_match]
            )
            starts = np.repeat(starts[is_match], counts)
            yield rows[starts], self._numbers[
                concat_ranges(positions[is_match], counts)
            ], starts, starts + length


class BenchmarkItem:
    """A benchmark item preprocessed for bit-parallel matching against word sequences."""

    def __init__(
        self,
        item_id: int | None,
        words: list[int],
        answer: list[int],
        weights: np.ndarray,
    ):
        self.item_id = item_id
        self.length = len(words)
        self.width = -(-3 * len(words) // 2)
        self._places: dict[int, int] = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position
        self._answer = {word: float(weights[word]) for word in answer or words}
        self._answer_weight = sum(self._answer.values())

    def evidence_in(
        self, region: list[int], search: LeakSearchConfig
    ) -> tuple[float, float, bool] | None:
        """Return `(lcs_share, answer_share, verbatim)` for the region's best window, or None if there is no leak."""
        min_lcs_length = max(search.min_words, search.min_lcs * self.length)
        ngram_size = max(search.min_words, min(search.run_words, self.length))
        if self.common_subsequence(region) < min(min_lcs_length, ngram_size):
            return None
        verbatim = self.has_run(region, ngram_size)
        if not verbatim and self.answer_share(region) < search.min_answer:
            return None
        stride = max(self.length // 8, 1)
        windows = [
            region[start : start + self.width]
            for start in range(0, max(len(region) - self.length, 1), stride)
        ]
        scores = [
            (self.common_subsequence(window), self.answer_share(window))
            for window in windows
        ]
        matches = [
            score
            for score in scores
            if verbatim or score[0] >= min_lcs_length and score[1] >= search.min_answer
        ]
        return (
            (max(matches)[0] / self.length, round(max(matches)[1], 6), verbatim)
            if matches
            else None
        )

    def common_subsequence(self, words: list[int]) -> int:
        """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001)."""
        unmatched = full_mask = (1 << self.length) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matched = unmatched & position_mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return self.length - unmatched.bit_count()

    def has_run(self, words: list[int], length: int) -> bool:
        """Return whether `words` contains `length` consecutive words of the item."""
        end_masks = position_masks = [self._places.get(word, 0) for word in words]
        for shift in range(1, length):
            end_masks = [
                end_mask << 1 & next_mask
                for end_mask, next_mask in zip(end_masks, position_masks[shift:])
            ]
            if not any(end_masks):
                return False
        return any(end_masks)

    def answer_share(self, words: list[int]) -> float:
        return (
            sum(map(self._answer.get, self._answer.keys() & words))
            / self._answer_weight
        )
