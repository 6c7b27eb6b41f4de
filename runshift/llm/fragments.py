"""Cached tokenization that encodes each distinct word once.

Text is split into fragments at boundaries that no token can cross. Most fragments are frequent words, and a text's
token ids are the concatenation of its fragments' ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Hashable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from runshift.llm.arrays import lengths_to_offsets, get_lengths

MEMO_ENTRIES = 1_000_000
MAX_CACHE_KEY_LENGTH = 64


def get_tokenizer_path(name: str) -> str:
    """Return the path of `name` under `$TOKENIZER_DIR`. The file does not need to exist on executors."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Give the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)


class BoundedCache(dict):
    """Memoization cache that bounds memory by skipping long keys and evicting all entries when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class FragmentEncoder:
    """Tokenize texts by fragment. `find_boundaries` marks bytes that must start a token; `encode` encodes a fragment."""

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[str], Iterable[int]],
    ):
        self._find_cuts = find_boundaries
        self._ids = BoundedCache(
            lambda fragment: array(
                "I", encode(fragment.decode(errors="replace"))
            ).tobytes()
        )

    def encode(
        self, texts: Sequence[bytes], unsplit_indices: Iterable[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts at `unsplit_indices` are encoded whole."""
        data = b"".join(texts)
        bounds = lengths_to_offsets(get_lengths(texts))
        is_boundary = np.append(self._find_cuts(np.frombuffer(data, np.uint8)), True)
        for index in unsplit_indices:
            is_boundary[bounds[index] : bounds[index + 1]] = False
        # Never split before a text's last byte, since that boundary could depend on the next text in the buffer.
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            list(map(self._ids.__getitem__, distinct)), pa.large_binary()
        ).take(fragments.indices)
        _, id_offsets, ids = encoded.buffers()
        id_bounds = (
            np.frombuffer(id_offsets, np.int64, len(offsets))[
                np.searchsorted(offsets, bounds)
            ]
            // 4
        )
        return np.frombuffer(ids, np.uint32, id_bounds[-1]), id_bounds
