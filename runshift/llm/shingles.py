"""Word shingling and MinHash signatures for text spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from runshift.llm.arrays import lengths_to_offsets, hash_ranges, concat_ranges, mix64
from runshift.llm.frames import DOC_KEY_SCHEMA, decode_texts
from runshift.llm.words import CodePointBuffer, between_spaces

# A unit is a document span, in code points. Units with the same digest have the same words and signature.
UNIT_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, n_words int, digest binary, signature array<long>"


class ChunkWords:
    """The lowercased, whitespace-delimited words of a chunk. Spans are represented as word index ranges."""

    def __init__(self, chunk: pa.RecordBatch):
        self._docs = chunk["doc"]
        self.chars = CodePointBuffer(decode_texts(chunk))
        self.words = self.chars.words(between_spaces)

    def stretches(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the units' row indices and code point offsets to word index ranges."""
        start_idx, end_idx = (
            np.searchsorted(self.words.starts, self.chars.bounds[rows] + pos)
            for pos in (starts, ends)
        )
        return start_idx, end_idx

    def shingles(
        self, start_idx: np.ndarray, end_idx: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all `size`-word shingle hashes and each span's offsets into them. A shorter span is one shingle."""
        counts = np.maximum(end_idx - start_idx - size + 1, 1)
        starts = concat_ranges(start_idx, counts)
        ends = np.minimum(starts + size, np.repeat(end_idx, counts))
        return hash_ranges(self.words.hashes, starts, ends), lengths_to_offsets(counts)

    def units(
        self, start_idx: np.ndarray, end_idx: np.ndarray, signatures: np.ndarray
    ) -> list:
        """Build the `UNIT_SCHEMA` columns for the given word index ranges, which must be non-empty."""
        rows = np.searchsorted(self.words.bounds, start_idx, "right") - 1
        doc_offsets = self.chars.bounds[rows]
        hashes = self.words.hashes.tobytes()
        byte_ranges = zip((8 * start_idx).tolist(), (8 * end_idx).tolist())
        width = signatures.shape[1]
        return [
            self._docs.take(rows),
            self.words.starts[start_idx] - doc_offsets,
            self.words.ends[end_idx - 1] - doc_offsets,
            end_idx - start_idx,
            [
                xxhash.xxh3_128_digest(hashes[start:end], width)
                for start, end in byte_ranges
            ],
            pa.ListArray.from_arrays(
                np.arange(len(start_idx) + 1) * width, signatures.ravel().view(np.int64)
            ),
        ]


def minhash_prefix_keys(
    shingles: np.ndarray, offsets: np.ndarray, num_signatures: int, length: int
) -> np.ndarray:
    """Compute MinHash signatures for each set and return a key per prefix, indexed as `[set, signature, prefix]`.

    Two sets share a key if and only if their signatures match on that prefix.
    """
    values = (shingles >> 32).astype(np.uint32)
    multipliers = (mix64(np.arange(1, num_signatures * length + 1)) >> 32).astype(
        np.uint32
    ) | 1
    minhashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, minhash in zip(multipliers, minhashes):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[:-1], out=minhash
        )
    keys = np.empty((len(offsets) - 1, num_signatures, length), np.uint64)
    key = mix64(np.arange(1, num_signatures + 1))
    for position, minhash in enumerate(minhashes.reshape(length, num_signatures, -1)):
        key = keys[:, :, position] = mix64(key + minhash.T)
    return keys
