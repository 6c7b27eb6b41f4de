"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1 values. An n-gram vector is the product of its letter vectors, each
rotated by its position. A text profile is the sum of its n-gram vectors, and a language profile is the sum of its text
profiles. All sums are integers, so results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.arrays import segment_ids, mix64
from runshift.llm.frames import (
    chunks,
    doc_id,
    map_texts,
    decode_texts,
    sum_arrays,
    text_bytes,
)
from runshift.llm.words import CodePointBuffer, lower_case

UNDETERMINED = "und"
# Limits the size of the broadcast prototypes. Training on more labels than this raises an error.
MAX_LANGUAGES = 4_096
_CHUNK_BYTES = 1 << 18
_TEXT_BATCH_SIZE = 1_024
_NGRAM_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as profile vectors. Case is ignored, and each run of non-letters is collapsed to one space."""

    dimensions: int = 1_024
    gram_letters: int = 3
    seed: int = 0

    def profiles(
        self, texts: Sequence[str], group_ids: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield text profiles in batches. With `group_ids`, each batch's profiles are summed into one row per group."""
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch_slice = slice(start, start + _TEXT_BATCH_SIZE)
            yield self._bundle(
                texts[batch_slice],
                (
                    np.arange(len(texts[batch_slice]))
                    if group_ids is None
                    else group_ids[batch_slice]
                ),
            )

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one vector per code point. Vectors are derived by hashing, so no fixed or stored alphabet is needed."""
        seeds = mix64(code_points + (self.seed << 21) + 1)[:, None] + np.arange(
            -(-self.dimensions // 64), dtype=np.uint64
        )
        bits = np.unpackbits(mix64(seeds).view(np.uint8), axis=1)[:, : self.dimensions]
        return bits.astype(np.int8) * 2 - 1

    def _bundle(self, texts: Sequence[str], group_ids: np.ndarray) -> np.ndarray:
        alphabet, ngrams, ngram_ids, rows, counts = self._count_grams(texts)
        # Square-root weighting prevents one frequently repeated word from determining a text's language.
        weights = np.ceil(np.sqrt(counts))
        rows = group_ids[rows]
        num_groups = group_ids.max() + 1
        letter_vectors = self.letter_vectors(alphabet)
        rotated = [
            np.roll(letter_vectors, pos, axis=1) for pos in range(self.gram_letters)
        ]
        total = np.zeros((num_groups, self.dimensions))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch = ngrams[start : start + _NGRAM_BATCH_SIZE]
            ngram_vectors = rotated[0][batch[:, 0]]
            for pos in range(1, self.gram_letters):
                ngram_vectors *= rotated[pos][batch[:, pos]]
            batch_slice = slice(
                *np.searchsorted(ngram_ids, [start, start + len(batch)])
            )
            group_weights = np.bincount(
                rows[batch_slice] * len(batch) + ngram_ids[batch_slice] - start,
                weights[batch_slice],
                num_groups * len(batch),
            )
            total += group_weights.reshape(num_groups, -1).astype(
                np.float32
            ) @ ngram_vectors.astype(np.float32)
        return total

    def _count_grams(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Count the character n-grams in each text.

        Returns the alphabet, the distinct n-grams as alphabet indices, and parallel `(n-gram, text, count)` arrays
        sorted by n-gram.
        """
        padding = self.gram_letters - 1
        chars = CodePointBuffer(
            [f"{' ' * padding}{text}{' ' * padding}" for text in texts]
        )
        alphabet, letter_lookup = np.unique(
            chars.table(lambda char: char.isalpha() and lower_case(char)),
            return_inverse=True,
        )
        letters = letter_lookup.take(chars.codes)
        keep_mask = letters > 0
        keep_mask |= np.roll(keep_mask, 1)
        for pos in range(padding):
            keep_mask[chars.bounds[:-1] + pos] = keep_mask[
                chars.bounds[1:] - 1 - pos
            ] = True
        letters = letters[keep_mask]
        text_ids = segment_ids(np.diff(chars.bounds))[keep_mask]
        shape = (len(alphabet),) * self.gram_letters
        num_ngrams = len(letters) - padding
        if len(alphabet) ** self.gram_letters * len(texts) >= 1 << 63:
            raise ValueError(
                f"N-grams of {self.gram_letters} are too long for an alphabet of {len(alphabet)} letters"
            )
        ngram_codes = letters[:num_ngrams]
        for pos in range(1, self.gram_letters):
            ngram_codes = ngram_codes * len(alphabet) + letters[pos : pos + num_ngrams]
        keys = (ngram_codes * len(texts) + text_ids[:num_ngrams])[ngram_codes > 0]
        keys, counts = np.unique(
            keys.astype(np.min_scalar_type(keys.max(initial=0))), return_counts=True
        )
        ngram_codes, text_ids = np.divmod(keys.astype(np.int64), len(texts))
        unique_codes, doc_freqs = np.unique(ngram_codes, return_counts=True)
        return (
            alphabet,
            np.column_stack(np.unravel_index(unique_codes, shape)),
            segment_ids(doc_freqs),
            text_ids,
            counts,
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier with one prototype vector per language."""

    encoder: ProfileEncoder
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
    ) -> LanguageProfiles:
        """Fit one prototype per `lang` by summing its text profiles.

        Rows with a null language or no letters are ignored. Duplicate rows are counted each time they occur.
        """
        labelled_df = docs.select(F.col("lang").cast("string"), text_bytes()).where(
            F.isnotnull("lang")
        )
        labels = sorted(
            row.lang
            for row in labelled_df.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
        shape = (len(labels), encoder.dimensions)

        def sum_profiles_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for chunk in chunks(batches, _CHUNK_BYTES):
                label_ids = pc.index_in(chunk["lang"], pa.array(labels)).to_numpy()
                for partial_sums in encoder.profiles(decode_texts(chunk), label_ids):
                    yield np.pad(
                        partial_sums, [(0, len(labels) - len(partial_sums)), (0, 0)]
                    )

        totals = sum_arrays(labelled_df, sum_profiles_by_language, shape)
        nonzero_idx = np.flatnonzero(totals.any(axis=1))
        return cls(
            encoder,
            [labels[index] for index in nonzero_idx],
            _normalize_rows(totals[nonzero_idx]),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, nearest language (`lang_pred`) and cosine similarity from 0 to 1 (`score`).

        Predictions use only the text. Texts that are null or have no letters get `und` with a score of 0, as do all
        texts if no language was learned. Ties go to the language that sorts first.
        """
        encoder = self.encoder
        labels = np.array([*self.languages, UNDETERMINED], object)
        broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(self.prototypes)

        def predict_chunk(chunk: pa.RecordBatch) -> list:
            label_ids, scores = [], []
            for profiles in encoder.profiles(decode_texts(chunk)):
                undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
                similarities = _normalize_rows(profiles) @ broadcast_prototypes.value.T
                label_ids.append(
                    np.column_stack([similarities, undetermined_scores]).argmax(axis=1)
                )
                scores.append(similarities.max(axis=1, initial=0))
            return [
                chunk["doc_id"],
                labels[np.concatenate(label_ids)],
                np.concatenate(scores).round(9),
            ]

        texts_df = docs.select(doc_id(), text_bytes())
        return map_texts(
            texts_df,
            predict_chunk,
            "doc_id long, lang_pred string, score double",
            _CHUNK_BYTES,
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
