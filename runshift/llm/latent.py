"""Latent semantic analysis of short passages using distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

Texts are encoded as `terms`: one unsigned 32-bit ID per word, with 0 for out-of-vocabulary words. Each passage is an
L2-normalised TF-IDF vector with binary term frequencies. The passage-term matrix is never materialised: each pass
recomputes its rows on the executors, and only a vocabulary-by-rank matrix is aggregated and collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runshift.llm.arrays import (
    lengths_to_offsets,
    get_lengths,
    segment_ids,
    concat_ranges,
)
from runshift.llm.frames import chunks, broadcast_with_code, sum_arrays

_OVERSAMPLING = 16
_ROWS_PER_SUM = 64


@dataclass(frozen=True)
class PassageMatrix:
    """A sparse passage-term matrix. `texts`, `starts` and `ends` give each passage's text index and word offsets."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, bounds: np.ndarray, size: int, half_offset: bool = False
    ) -> PassageMatrix:
        """Split each text evenly into passages of up to `size` words.

        With `half_offset`, use the spans between the midpoints of consecutive passages instead.
        """
        lengths = np.diff(bounds)
        num_splits = -(-lengths // size)
        passage_counts = np.maximum(num_splits - half_offset, 0)
        text_ids = segment_ids(passage_counts)
        half_steps = 2 * concat_ranges(0, passage_counts) + half_offset
        starts, ends = (
            bounds[text_ids] + steps * lengths[text_ids] // (2 * num_splits[text_ids])
            for steps in (half_steps, half_steps + 2)
        )
        term_ids = terms[concat_ranges(starts, ends - starts)] if half_offset else terms
        return cls(
            text_ids,
            starts,
            ends,
            *_distinct_pairs(
                segment_ids(ends - starts)[term_ids > 0], term_ids[term_ids > 0]
            ),
        )

    def scales(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 normalisation factor for each TF-IDF row."""
        squared_norms = np.bincount(self.rows, (idf**2)[self.columns], len(self.texts))
        return (np.maximum(squared_norms, 1e-12) ** -0.5).astype(np.float32)[:, None]

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply this binary matrix by `term_vectors`, summing the vectors of each passage's terms."""
        return _sum_rows(
            term_vectors,
            self.columns,
            np.bincount(self.rows, minlength=len(self.texts)),
        )

    def gram_times(self, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Compute `A.T @ A @ basis`, where `A` is the TF-IDF matrix of these passages."""
        projected = self.times(basis * idf[:, None]) * self.scales(idf) ** 2
        columns, rows = _distinct_pairs(self.columns, self.rows)
        return (
            _sum_rows(projected, rows, np.bincount(columns, minlength=len(idf)))
            * idf[:, None]
        )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: each term's IDF over passages and IDF-weighted row of the top right singular vectors."""

    idf: np.ndarray
    by_term: np.ndarray

    def embed(self, passages: PassageMatrix) -> np.ndarray:
        """Return a unit-length embedding for each passage, or a zero vector if it has no terms."""
        vectors = passages.times(self.by_term)
        return (
            vectors
            / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-12))[
                :, None
            ]
        )


def fit_latent_space(
    corpus: DataFrame,
    queries: PassageMatrix,
    *,
    vocabulary: int,
    size: int,
    rank: int,
    passes: int = 2,
) -> LatentSpace:
    """Fit a latent space on all passages of `corpus` together with the `queries`.

    The queries are scaled to the same total weight as the corpus, which would otherwise dominate the directions that
    distinguish them. Every pass except the last is a power iteration.
    """

    def iter_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[PassageMatrix]:
        return (
            PassageMatrix.of(*read_terms(chunk), size)
            for chunk in chunks(batches, column="terms")
        )

    def count_doc_freqs(matrix: PassageMatrix) -> np.ndarray:
        """Count the passages containing each term. Index 0, otherwise unused, holds the total number of passages."""
        return np.append(
            len(matrix.texts), np.bincount(matrix.columns, minlength=vocabulary + 1)[1:]
        )

    doc_freqs = sum_arrays(
        corpus,
        lambda batches: map(count_doc_freqs, iter_passages(batches)),
        (vocabulary + 1,),
    )
    idf = np.log1p((doc_freqs[0] + 1) / (doc_freqs + 1)).astype(np.float32)

    def compute_gram_product(basis: np.ndarray) -> np.ndarray:
        broadcast_basis = broadcast_with_code(corpus.sparkSession, basis)
        corpus_product = sum_arrays(
            corpus,
            lambda batches: (
                matrix.gram_times(idf, broadcast_basis.value)
                for matrix in iter_passages(batches)
            ),
            basis.shape,
        )
        broadcast_basis.unpersist()
        return corpus_product * len(queries.texts) / max(
            doc_freqs[0], 1
        ) + queries.gram_times(idf, basis)

    product = np.random.default_rng(0).standard_normal(
        (vocabulary + 1, rank + _OVERSAMPLING)
    )
    for _ in range(passes):
        basis = np.ascontiguousarray(np.linalg.qr(product).Q, np.float32)
        product = compute_gram_product(basis)
    components = np.linalg.svd(product, full_matrices=False).U[:, :rank]
    return LatentSpace(idf, np.ascontiguousarray(components * idf[:, None], np.float32))


def read_terms(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's `terms` as a flat array, along with each text's offsets into it."""
    texts = chunk["terms"].to_pylist()
    return (
        np.frombuffer(b"".join(texts), np.uint32),
        lengths_to_offsets(get_lengths(texts)) // 4,
    )


def _distinct_pairs(
    major_idx: np.ndarray, minor_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shift = int(minor_idx.max(initial=0)).bit_length()
    pairs = (major_idx << shift) | minor_idx
    pairs = np.sort(pairs.astype(np.min_scalar_type(pairs.max(initial=0))))
    pairs = np.append(pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]]).astype(np.intp)
    return pairs >> shift, pairs & ((1 << shift) - 1)


def _sum_rows(
    dense: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows of `dense` selected by each segment of `indices`, vectorised over segments sorted longest first."""
    max_length = lengths.max(initial=0)
    if max_length > _ROWS_PER_SUM:
        num_splits = -(-lengths // _ROWS_PER_SUM)
        split_lengths = np.minimum(
            np.repeat(lengths, num_splits)
            - _ROWS_PER_SUM * concat_ranges(0, num_splits),
            _ROWS_PER_SUM,
        )
        return _sum_rows(
            _sum_rows(dense, indices, split_lengths),
            np.arange(len(split_lengths)),
            num_splits,
        )
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    totals = np.zeros((len(lengths), dense.shape[1]), dense.dtype)
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(max_length))
    ):
        totals[:num_active] += dense.take(indices[starts[:num_active] + step], axis=0)
    return totals.take(np.argsort(order), axis=0)
