"""Text metrics for quality rules, computed lazily and vectorized over a chunk."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SYMBOL_PATTERN = "[#*$%&|<>]"


class TextMetrics:
    """Metrics with one value per text. Words are split on ASCII whitespace and lines on `\\n`."""

    def __init__(self, texts: pa.StringArray):
        self.texts = texts

    def __len__(self) -> int:
        return len(self.texts)

    def where(self, mask: np.ndarray) -> TextMetrics:
        """Filter the texts by `mask`, preserving any metrics already cached."""
        subset = TextMetrics(self.texts.filter(mask))
        vars(subset).update(
            {
                name: value[mask]
                for name, value in vars(self).items()
                if isinstance(value, np.ndarray)
            }
        )
        return subset

    def count(self, pattern: str) -> np.ndarray:
        """Count the matches of an RE2 pattern in each text."""
        return pc.count_substring_regex(self.texts, pattern).to_numpy().astype(np.int64)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._per_text(self._words[1])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The total length of all words, in code points."""
        words, rows = self._words
        return self._per_text(rows, pc.utf8_length(words))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(SYMBOL_PATTERN)

    @cached_property
    def n_lettered_words(self) -> np.ndarray:
        words, rows = self._words
        encoded = words.dictionary_encode()
        return self._per_text(
            rows,
            pc.match_substring_regex(encoded.dictionary, r"\pL").take(encoded.indices),
        )

    @cached_property
    def n_capital_words(self) -> np.ndarray:
        """The number of words with at least one uppercase letter and no lowercase letters."""
        words, rows = self._words
        return self._per_text(rows, pc.utf8_is_upper(words))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by a trigram that repeats within the text, including its first occurrence."""
        words, rows = self._words
        word_ids = _factorize(words)
        starts = np.flatnonzero(rows[:-2] == rows[2:])
        ngram_ids = rows[starts]
        for offset in range(3):
            ngram_ids = _factorize(ngram_ids * len(words) + word_ids[starts + offset])
        is_covered = np.zeros(len(words), bool)
        is_covered[
            starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)
        ] = True
        return self._per_text(rows, is_covered)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """The number of non-blank lines."""
        return self._per_text(self._lines[1])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line."""
        _, rows, is_dup = self._lines
        return self._per_text(rows, is_dup)

    @cached_property
    def dup_line_chars(self) -> np.ndarray:
        lines, rows, is_dup = self._lines
        return self._per_text(rows, is_dup * pc.utf8_length(lines).to_numpy())

    @cached_property
    def n_chars(self) -> np.ndarray:
        return pc.utf8_length(self.texts).to_numpy().astype(np.int64)

    @cached_property
    def _words(self) -> tuple[pa.StringArray, np.ndarray]:
        parts = pc.ascii_split_whitespace(self.texts)
        return _flatten_non_empty(parts, pc.binary_length(parts.flatten()))

    @cached_property
    def _lines(self) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        parts = pc.split_pattern(self.texts, "\n")
        lines, rows = _flatten_non_empty(
            parts, pc.binary_length(pc.ascii_trim_whitespace(parts.flatten()))
        )
        is_dup = np.ones(len(lines), bool)
        is_dup[
            np.unique(rows * len(lines) + _factorize(lines), return_index=True)[1]
        ] = False
        return lines, rows, is_dup

    def _per_text(
        self, rows: np.ndarray, weights: np.ndarray | pa.Array | None = None
    ) -> np.ndarray:
        return np.bincount(
            rows, None if weights is None else np.asarray(weights), len(self)
        ).astype(np.int64)


def _flatten_non_empty(
    parts: pa.ListArray, lengths: pa.Array
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened parts with non-zero `lengths`, and their parent row indices."""
    non_empty = lengths.to_numpy() > 0
    return (
        parts.flatten().filter(non_empty),
        parts.value_parent_indices().to_numpy()[non_empty],
    )


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
