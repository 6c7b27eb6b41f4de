"""An adaptive, context-mixing range coder for blocks of token ids.

Each id is coded with a mixture of three predictions: the frequencies of all ids so far (order 0), the id that last
followed the previous one (order 1), and the id that last followed the previous two (order 2). The mixing weights are
learned from each prediction's hit rate, conditioned on the order-1 and order-2 hit streaks.

A block is split into lanes that advance in lockstep and share one model, so each step takes a few vectorized
operations. The model is reset for every block, so blocks can be decoded independently. The block layout, in 32-bit
little-endian words, is:

* the header: the magic number, the number of ids, the CRC-32 of the ids, and the length of the tables in bytes
* the zlib-compressed tables: the sorted distinct ids, delta-encoded, followed by the number of digits in each lane
* the digits of each lane's code, most significant first
* the CRC-32 of all of the above
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from runshift.llm.arrays import lengths_to_offsets

MAGIC = b"TOK1"
LANE_IDS = 512
MAX_ID = (1 << 21) - 1

_HEADER = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_DIGIT = 1 << 32
_WEIGHT_BITS = 8
_ORDER_2_SLOTS = 1 << 17
_STREAKS = 4
_REFRESH_STEPS = 32


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids, each from 0 to `MAX_ID`, into a block."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"A block takes one or more ids from 0 to {MAX_ID}")
    is_used = np.zeros(int(ids.max()) + 1, bool)
    is_used[ids] = True
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
    symbols = (
        np.pad(symbols, (0, n_lanes * n_steps - len(ids)), "edge")
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    digits, lengths = _encode_lanes(symbols, _ContextModel(int(is_used.sum()), n_lanes))
    tables = zlib.compress(
        np.append(np.diff(np.flatnonzero(is_used), prepend=0), lengths).astype("<u4")
    )
    header = struct.pack(
        _HEADER, MAGIC, len(ids), zlib.crc32(ids.astype("<u4")), len(tables)
    )
    block = header + tables + digits.tobytes()
    return block + zlib.crc32(block).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block and return its token ids as little-endian unsigned 32-bit integers."""
    body = memoryview(block)[:-4]
    if (
        not block.startswith(MAGIC)
        or zlib.crc32(body).to_bytes(4, "little") != block[-4:]
    ):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum"
        )
    _, count, checksum, table_bytes = struct.unpack_from(_HEADER, body)
    n_lanes, n_steps = _lane_shape(count)
    tables = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES : _HEADER_BYTES + table_bytes]), "<u4"
    )
    alphabet = np.cumsum(tables[:-n_lanes], dtype="<u4")
    lengths = tables[-n_lanes:]
    digits = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + table_bytes)
    ids = alphabet[
        _decode_lanes(
            digits, lengths, n_steps, _ContextModel(len(alphabet), n_lanes)
        ).T.ravel()[:count]
    ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum")
    return ids


def _lane_shape(count: int) -> tuple[int, int]:
    n_lanes = -(-count // LANE_IDS)
    return n_lanes, -(-count // n_lanes)


class _ContextModel:
    """An adaptive model of each lane's next-symbol distribution, scaled to `2 ** bits`.

    It uses only integer arithmetic, so results are identical on all machines. Two-row arrays hold order 1 and order 2.
    A symbol's probability mass is its weighted frequency plus the weight of each order that predicts it.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._frequency_bits = min(n_symbols.bit_length() + 5, 22)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        self._hits = np.tile(np.array([6, 1, 1, 0]), (_STREAKS**2, 1))
        self._memory = np.zeros(n_symbols + _ORDER_2_SLOTS, np.int32)
        self._slots = np.zeros((2, n_lanes), np.intp)
        self._unseen: list[tuple[np.ndarray, np.ndarray]] = []
        self._step = 0
        self._refresh()
        self._predict()

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain the targets."""
        if self._by_frequency is None:
            self._by_frequency = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        starts = self._below.take(self._guesses) * self._weight
        swapped = self._guesses[0] > self._guesses[1]
        starts[0] += self._bonus[1] * swapped
        starts[1] += self._bonus[0] * ~swapped
        bonus_below = np.minimum(np.maximum(targets, starts) - starts, self._bonus)
        base_targets = targets - bonus_below[0] - bonus_below[1]
        return self._by_frequency.take(
            base_targets.view(np.uint32) // self._weight.view(np.uint32)
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's current interval, and update the model with the symbols."""
        indices = symbols.astype(np.intp)
        hits = symbols == self._guesses
        bonus_below = self._bonus * (symbols > self._guesses)
        hit_bonus = self._bonus * hits
        starts = (
            self._below.take(indices) * self._weight + bonus_below[0] + bonus_below[1]
        )
        sizes = (
            self._frequencies.take(indices) * self._weight + hit_bonus[0] + hit_bonus[1]
        )

        streaks = (self._streaks + (self._streaks < _STREAKS - 1)) * hits
        self._memory[self._slots.ravel()] = ((symbols << 2) | streaks).ravel()
        self._unseen.append(
            (indices, self._state * 4 + hits[0] + hits[1].view(np.uint8) * 2)
        )
        self._slots[1] = (
            (self._slots[0] * 40_503 + indices) & (_ORDER_2_SLOTS - 1)
        ) + len(self._counts)
        self._slots[0] = indices
        self._step += 1
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._refresh()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _predict(self) -> None:
        entries = self._memory.take(self._slots)
        self._guesses, self._streaks = entries >> 2, entries.astype(np.uint8) & (
            _STREAKS - 1
        )
        self._state = self._streaks[0] * _STREAKS + self._streaks[1]
        self._bonus = self._bonuses.take(self._state, axis=1)
        self._weight = (1 << _WEIGHT_BITS) - (
            (self._bonus[0] + self._bonus[1]) >> self._frequency_bits
        )

    def _refresh(self) -> None:
        """Recompute frequencies and mixing weights from the running counts. Every symbol keeps a nonzero frequency."""
        if self._unseen:
            symbols, outcomes = map(np.concatenate, zip(*self._unseen))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._hits += np.bincount(outcomes, minlength=self._hits.size).reshape(
                self._hits.shape
            )
            self._unseen.clear()
        total = 1 << self._frequency_bits
        self._frequencies = (
            self._counts * (total - len(self._counts)) // self._counts.sum() + 1
        ).astype(np.int32)
        self._below = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._by_frequency = None
        hits_by_order = np.stack(
            [self._hits[:, 1], self._hits[:, 2] + self._hits[:, 3]]
        )
        weights = hits_by_order * ((1 << _WEIGHT_BITS) - 1) // self._hits.sum(axis=1)
        self._bonuses = (weights * total).astype(np.int32)


def _encode_lanes(
    symbols: np.ndarray, model: _ContextModel
) -> tuple[np.ndarray, np.ndarray]:
    """Range-encode all lanes and return their concatenated digits and the digit count per lane.

    Carry propagation is deferred to the end; until then, each digit stores its carry into the preceding digit.
    """
    n_lanes = symbols.shape[1]
    low, width, carry = (
        np.zeros(n_lanes, np.uint64),
        np.full(n_lanes, 2**64 - 1, np.uint64),
        np.zeros(n_lanes, bool),
    )
    digit_lanes, digits = [], []

    def add_to_low(amount: np.ndarray | int) -> None:
        np.add(low, amount, out=low)
        np.logical_or(carry, low < amount, out=carry)

    def write_digits(lanes: np.ndarray) -> None:
        lows = low[lanes]
        digit_lanes.append(lanes)
        digits.append((lows >> 32) | (carry[lanes].astype(np.uint64) << 32))
        low[lanes], width[lanes], carry[lanes] = lows << 32, width[lanes] << 32, False

    for step_symbols in symbols:
        starts, sizes = model.advance(step_symbols)
        width >>= model.bits
        add_to_low(width * starts)
        width *= sizes
        write_digits(np.flatnonzero(width < _DIGIT))
    add_to_low(_DIGIT - 1)
    write_digits(np.arange(n_lanes))

    digit_lanes = np.concatenate(digit_lanes)
    code = np.concatenate(digits)[
        np.argsort(digit_lanes.astype(np.min_scalar_type(n_lanes)), kind="stable")
    ]
    while (carries := code >> 32).any():
        code &= _DIGIT - 1
        code[:-1] += carries[1:]
    return code.astype("<u4"), np.bincount(digit_lanes)


def _decode_lanes(
    digits: np.ndarray, lengths: np.ndarray, n_steps: int, model: _ContextModel
) -> np.ndarray:
    digits = np.insert(digits, lengths_to_offsets(lengths)[1:], 0).astype(np.uint64)
    cursor = lengths_to_offsets(lengths + 1)[:-1] + 1
    code = (digits[cursor - 1] << 32) | digits[cursor]
    width = np.full(len(lengths), 2**64 - 1, np.uint64)
    symbols = np.empty((n_steps, len(lengths)), np.int32)
    for step_symbols in symbols:
        width >>= model.bits
        step_symbols[:] = model.symbols_at((code // width).astype(np.int32))
        starts, sizes = model.advance(step_symbols)
        code -= width * starts
        width *= sizes
        lanes = np.flatnonzero(width < _DIGIT)
        cursor[lanes] = positions = cursor[lanes] + 1
        code[lanes], width[lanes] = (code[lanes] << 32) | digits[positions], width[
            lanes
        ] << 32
    return symbols
