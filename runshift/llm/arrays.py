"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Sequence, Sized

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Returns the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_lengths(items: Sequence[Sized]) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Returns the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenates the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums the integers or booleans in each segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merges overlapping or adjacent spans within each row and returns them sorted by row and start."""
    if not len(rows):
        return rows, starts, ends
    order = np.lexsort([starts, rows])
    rows, starts = rows[order], starts[order]
    row_offsets = rows.astype(np.int64) << 32
    running_max_end = np.maximum.accumulate(ends[order] + row_offsets)
    is_new_span = np.append(True, (starts + row_offsets)[1:] > running_max_end[:-1])
    return (
        rows[is_new_span],
        starts[is_new_span],
        (running_max_end - row_offsets)[np.roll(is_new_span, -1)],
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Computes a stable `argsort` of non-negative integers.

    `sort` is several times faster than `argsort`, so each index is packed into the low bits of its sort key.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    keys = values.astype(
        np.uint64, copy=False
    ) >> dropped_bits << index_bits | np.arange(len(values), dtype=np.uint64)
    keys.sort()
    order = (keys & (1 << index_bits) - 1).view(np.int64)
    if dropped_bits and ((ordered := values.take(order))[1:] < ordered[:-1]).any():
        return order.take(np.argsort(ordered, kind="stable"))
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Hashes 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Computes a 64-bit polynomial hash of each range of unsigned values, independent of the range's offset."""
    base, size = 0x9E3779B97F4A7C15, len(values)
    powers = np.full(size + 1, base, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.multiply(values, powers[:size], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    aligned = (prefix_sums[ends] - prefix_sums[starts]) * powers[size - starts]
    return mix64(aligned * pow(base, -size, 1 << 64))


def compress_ints(values: np.ndarray) -> bytes:
    """Compresses small integers with zstd, one byte plane at a time because bytes of equal significance are similar."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return b"".join(
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    )


def decompress_ints(
    compressed: bytes, count: int, dtype: type[np.integer]
) -> np.ndarray:
    """Decompresses `count` integers from the output of `compress_ints`."""
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(
        pa.decompress(compressed, count * width, "zstd"), np.uint8
    ).reshape(width, count)
    return np.stack(planes, axis=1).ravel().view(dtype)
