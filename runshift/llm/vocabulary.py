"""Language model tokenization. Each word or symbol is identified by its 64-bit hash, so no id table is needed."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from runshift.llm.arrays import segment_ids
from runshift.llm.words import GAP, WHOLE, CodePointBuffer, alphanumeric

BEGIN, END, STUCK, FIRST_WORD = range(1, 5)
# N-gram models don't penalize repeating a frequent word, so consecutive occurrences beyond this count become `STUCK`.
STUCK_AFTER = 8


def encode(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return case-sensitive word and symbol ids with `END` after each text, and token counts (excluding `END`)."""
    chars = CodePointBuffer(texts)
    tokens = chars.words(_classify_char, ord)
    ids = np.maximum(tokens.hashes, FIRST_WORD).view(np.int64)
    lengths = np.diff(tokens.bounds)

    word_positions = np.flatnonzero(
        chars.table(alphanumeric)[chars.codes[tokens.starts]] != GAP
    )
    word_keys = ids[word_positions] + segment_ids(lengths)[word_positions]
    indices = np.arange(len(word_keys))
    run_starts = np.maximum.accumulate(
        np.where(word_keys != np.roll(word_keys, 1), indices, 0)
    )
    ids[word_positions[indices - run_starts >= STUCK_AFTER]] = STUCK
    return np.insert(ids, tokens.bounds[1:], END), lengths


def _classify_char(char: str) -> int:
    return GAP if char.isspace() else alphanumeric(char) or WHOLE
