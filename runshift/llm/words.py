"""Vectorized word tokenization and hashing for a chunk of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from runshift.llm.arrays import lengths_to_offsets, hash_ranges, get_lengths, mix64

# Character classes: separator, part of a word, or single-character word.
GAP, PART, WHOLE = range(3)


def between_spaces(char: str) -> int:
    """Classify a character for whitespace tokenization."""
    return GAP if char.isspace() else PART


def alphanumeric(char: str) -> int:
    """Classify letters, marks and digits as word characters, and wide East Asian letters as single-character words."""
    category = unicodedata.category(char)
    if category[0] not in "LMN":
        return GAP
    return (
        WHOLE
        if category == "Lo" and unicodedata.east_asian_width(char) == "W"
        else PART
    )


def lower_case(char: str) -> int:
    """Return the character's case-folded code point."""
    return ord(char.casefold()[0] if len(char.casefold()) == 1 else char.lower()[0])


@dataclass(frozen=True)
class WordBatch:
    """The hash and character span of each word in a chunk. `bounds` holds each text's offsets into these arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class CodePointBuffer:
    """The code points of multiple texts in a single array, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.bounds = lengths_to_offsets(get_lengths(texts) + 1)
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def table(self, func: Callable[[str], int], dtype: type = np.int64) -> np.ndarray:
        """Build a lookup table indexed by code point, calling `func` once per distinct character."""
        table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        table[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        return table

    def words(
        self,
        classify: Callable[[str], int],
        normalize: Callable[[str], int] = lower_case,
    ) -> WordBatch:
        char_classes = self.table(classify, np.uint8).take(self.codes)
        in_word = char_classes != GAP
        is_part = char_classes == PART
        continues = is_part & np.roll(is_part, 1)
        starts = np.flatnonzero(in_word & ~continues)
        ends = np.flatnonzero(in_word & ~np.roll(continues, -1)) + 1
        char_hashes = mix64(self.table(normalize) + 1).take(self.codes)
        return WordBatch(
            hash_ranges(char_hashes, starts, ends),
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
        )
