"""An interpolated, modified Kneser-Ney trigram model (Chen and Goodman, 1998), trained and scored with joins.

Input texts are grouped into `blocks`: rows with a unique `block` ID and the `TOKENS_SCHEMA` columns for a batch of
complete texts.

The model stores five counts per n-gram: its own count and, as a context, the total count of its followers and the
number of followers with a count of 1, 2, and 3 or more. Lower orders use continuation counts (the number of distinct
preceding tokens). Counts are more compact than probabilities, and a training text's contribution can be subtracted
exactly.

N-grams of all three orders are sharded by 64-bit hash, so no process holds the full vocabulary. An n-gram's key is its
hash with the shard ID in the leading bits, so a single sort orders n-grams both by shard and within each shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise, zip_longest
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    compress_ints,
    mix64,
    stable_argsort,
    decompress_ints,
)
from runshift.llm.frames import map_batches, settle, sum_arrays
from runshift.llm.vocabulary import BEGIN, END
from runshift.operators.entries import union_all
from runshift.workspace import release_staged, get_parallelism, write_buckets

TOKENS_SCHEMA = "size long, words binary, tokens binary"
GRAMS_PER_SHARD = 250_000
GRAMS_PER_TASK = 8_000_000
PAIR_SHARDS_PER_WORD_SHARD = 6
SHARDS_PER_BUCKET = 16
# Shards are joined in this many passes, so only a fraction of the n-grams is shuffled at a time.
NUM_PASSES = 3
# Training adds a pass for each batch of this many tokens. The number of passes is capped to keep the work linear.
TOKENS_PER_TRAINING_TURN = 2_000_000
MAX_TRAINING_PASSES = 12
# A task aggregates its buffered n-grams each time this many have accumulated.
GRAMS_PER_PACK = 500_000
# Discounts for counts of 1, 2 and 3 or more, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Token IDs are offset and mixed on read, because the n-gram hash requires that they not be bit shifts of one another.
_HASH_OFFSET = np.uint64(0x9E3779B97F4A7C15)
_BEGIN, _END = mix64(np.array([BEGIN, END], np.uint64) + _HASH_OFFSET)
_NUM_COUNT_COLUMNS = 5
# Each count is stored as one byte in `small`. This sentinel means the actual count is the next value in `large`.
_OVERFLOW_MARKER = 255
_RECORDS_SCHEMA = "shard long, records binary"
_SHARD_SCHEMA = "shard long, n_grams long, gaps binary, small binary, large binary, spectra array<long>"
_PAIR_COUNTS_SCHEMA = f"{_SHARD_SCHEMA}, words array<struct<{_RECORDS_SCHEMA}>>"
_REQUEST_SCHEMA = f"{_RECORDS_SCHEMA}, salt long, block long"
_RESPONSE_SCHEMA = "block long, shard long, small binary, large binary"

# Per-token counts for one order: the count of the n-gram ending at the token, and its context's four follower counts.
_OrderCounts = tuple[np.ndarray, Sequence[np.ndarray | int]]
_ShardGroups = Iterator[tuple[int, Iterator[np.ndarray]]]


@dataclass(frozen=True)
class SmoothingParams:
    """The base token probability (`uniform`), per-order discounts (`taken`) and empty-context counts (`root`)."""

    uniform: float
    taken: tuple[tuple[float, ...], ...]
    root: tuple[int, ...]

    def log_probabilities(self, order_counts: Iterable[_OrderCounts]) -> np.ndarray:
        """Compute each token's log-probability from its counts at every order, given lowest order first."""
        probability = self.uniform
        for (count, (total, *followers)), order_discounts in zip(
            order_counts, self.taken
        ):
            # An unseen context has no counts, so it backs off entirely to the lower order.
            backoff_mass = sum(
                (discount * n for discount, n in zip(order_discounts, followers)),
                total == 0,
            )
            discounted_count = count - np.take(
                [0, *order_discounts], np.minimum(count, len(order_discounts))
            )
            probability = (discounted_count + backoff_mass * probability) / np.maximum(
                total, 1
            )
        return np.log(probability)


@dataclass(frozen=True)
class TrigramModel:
    """A trigram model stored in staged tables (`pieces`), with one row of n-grams and counts per shard.

    The first `shard_count` shards hold bigrams and the trigrams they prefix. The remaining shards hold unigrams.
    The tables are bucketed by shard, so scoring only shuffles them when several tasks need the same shard.
    Consecutive `edges` define each table's shard range.
    """

    smoothing: SmoothingParams
    pieces: tuple[DataFrame, ...]
    shard_count: int
    edges: tuple[int, ...]

    @classmethod
    def train(cls, blocks: DataFrame, vocab_size: int | None = None) -> TrigramModel:
        """Train a model on every n-gram in `blocks`. The input is scanned several times.

        All counts for a bigram can be derived from its neighbouring tokens, so bigrams are counted in passes, with only
        one pass's shuffle data on disk at a time. Unigram counts are aggregated from the bigram counts.

        Unigrams are interpolated with a uniform distribution over `vocab_size` tokens. This defaults to the number of
        distinct tokens seen, plus one for out-of-vocabulary tokens.
        """
        blocks = blocks.select("size", "words", "tokens")
        num_tokens = blocks.agg(F.sum("size")).first()[0] or 0
        num_passes = min(
            num_tokens // TOKENS_PER_TRAINING_TURN + 1, MAX_TRAINING_PASSES
        )
        shard_count = max(num_tokens // GRAMS_PER_SHARD + 1, num_passes)
        shard_dfs = []
        unigram_dfs = []
        num_buckets = max(
            shard_count // SHARDS_PER_BUCKET,
            min(shard_count + 1, blocks.sparkSession.sparkContext.defaultParallelism),
        )
        write_by_shard = partial(write_buckets, column="shard", count=num_buckets)
        shard_ranges = np.array_split(np.arange(shard_count), num_passes)
        for shards in shard_ranges:
            contexts_df = map_batches(
                blocks,
                partial(_count_pair_contexts, shards, shard_count),
                _RECORDS_SCHEMA,
            )
            counts_df = settle(
                _map_shards(
                    contexts_df,
                    5,
                    partial(_count_pairs, shard_count),
                    _PAIR_COUNTS_SCHEMA,
                )
            )
            shard_dfs.append(settle(counts_df.drop("words"), write_by_shard))
            partial_counts_df = union_all(
                [counts_df.select(F.inline("words")), *unigram_dfs]
            )
            unigram_df = settle(
                _map_shards(
                    partial_counts_df,
                    1 + _NUM_COUNT_COLUMNS,
                    _sum_word_counts,
                    _RECORDS_SCHEMA,
                )
            )
            release_staged(counts_df, *unigram_dfs)
            unigram_dfs = [unigram_df]
        shard_dfs.append(
            settle(
                _map_shards(
                    *unigram_dfs,
                    1 + _NUM_COUNT_COLUMNS,
                    partial(_build_word_shards, shard_count),
                    _SHARD_SCHEMA,
                ),
                write_by_shard,
            )
        )
        release_staged(*unigram_dfs)

        histograms = np.zeros((3, 6), np.int64)
        for pos, total in (
            union_all(shard_dfs)
            .select(F.posexplode("spectra"))
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            histograms.flat[pos] = total
        *unigram_hist, total = histograms[0].tolist()
        discounts_by_order = tuple(
            discounts(histogram[:4]) for histogram in histograms.tolist()
        )
        smoothing = SmoothingParams(
            1 / (vocab_size or sum(unigram_hist) + 1),
            discounts_by_order,
            (0, total, *unigram_hist[:2], sum(unigram_hist[2:])),
        )
        shard_bounds = (
            *(int(shards[0]) for shards in shard_ranges),
            shard_count,
            shard_count + _num_word_shards(shard_count),
        )
        return cls(smoothing, tuple(shard_dfs), shard_count, shard_bounds)

    def score(self, blocks: DataFrame, copies: str | None = None) -> DataFrame:
        """Return a staged copy of `blocks` with the token columns replaced by per-text `log_probabilities` (base e).

        Each shard is salted in proportion to its share of the corpus, so frequent n-grams do not cause skew.

        Args:
            copies: Name of a column giving the number of times each text occurred in the training data. Training texts
                also get `held_out` log-probabilities, computed from the counts of all other training texts with the
                same `SmoothingParams`.
        """
        shard_count = self.shard_count
        tokens_df = blocks.select("size", "words", "tokens", "block")

        def estimate_shard_loads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for (_, middle, last), row in _read_blocks(batches):
                bigram_loads = np.bincount(
                    _assign_shards(_hash([middle, last]), shard_count),
                    minlength=shard_count,
                )
                unigram_loads = np.bincount(
                    _assign_shards(row["words"], _num_word_shards(shard_count)),
                    minlength=_num_word_shards(shard_count),
                )
                yield np.append(2 * bigram_loads, unigram_loads)

        shard_loads = sum_arrays(
            tokens_df,
            estimate_shard_loads,
            (shard_count + _num_word_shards(shard_count),),
        )
        target_load = np.clip(
            shard_loads.sum() / get_parallelism(blocks.sparkSession),
            GRAMS_PER_SHARD,
            GRAMS_PER_TASK,
        )
        salt_counts = np.maximum(np.rint(shard_loads / target_load), 1).astype(np.int64)
        salt_counts_col = F.split(F.lit(",".join(map(str, salt_counts))), ",").cast(
            "array<long>"
        )
        salt = F.explode(F.sequence(F.lit(0), salt_counts_col[F.col("shard")] - 1))
        response_dfs = []
        for shards in np.array_split(
            np.arange(len(salt_counts)), min(NUM_PASSES, len(salt_counts))
        ):
            requests_df = map_batches(
                tokens_df,
                partial(_build_requests, shards, salt_counts, shard_count),
                _REQUEST_SCHEMA,
            )
            shard_df = self._shards_between(int(shards[0]), int(shards[-1]))
            join_keys = ["shard"]
            if salt_counts[shards].max() > 1:
                shard_df = shard_df.withColumn("salt", salt).repartition(
                    "shard", "salt"
                )
                join_keys = ["shard", "salt"]
            cogrouped_requests = requests_df.groupBy(join_keys).cogroup(
                shard_df.groupBy(join_keys)
            )
            response_dfs.append(
                settle(cogrouped_requests.applyInArrow(_answer, _RESPONSE_SCHEMA))
            )

        score_columns = ["log_probabilities", *(["held_out"] if copies else [])]
        null_array = F.lit(None).cast("array<double>")
        schema = (
            blocks.drop("size", "words", "tokens")
            .withColumns(dict.fromkeys(score_columns, null_array))
            .schema
        )
        cogrouped_blocks = blocks.groupBy("block").cogroup(
            union_all(response_dfs).groupBy("block")
        )
        scores_df = settle(
            cogrouped_blocks.applyInArrow(
                _make_scorer(self.smoothing, shard_count, copies), schema
            )
        )
        release_staged(*response_dfs)
        return scores_df

    def _shards_between(self, first: int, last: int) -> DataFrame:
        """Return the rows for shards `first` to `last` inclusive, pruning tables outside that range."""
        table_ranges = zip(self.pieces, pairwise(self.edges))
        shard_df = union_all(
            [df for df, (start, end) in table_ranges if start <= last and first < end]
        )
        # `shard` is never null, but a filter that excludes nulls makes Spark lose the union's bucketing.
        return shard_df.drop("spectra").where(
            F.col("shard").between(first, last) | F.isnull("shard")
        )


def pack_tokens(ids: np.ndarray) -> tuple[int, bytes, bytes]:
    """Dictionary-encode 64-bit IDs as `TOKENS_SCHEMA` values: token count, distinct IDs and compressed indices."""
    codes, unique_ids = pd.factorize(ids.astype(np.int64, copy=False))
    return (
        len(ids),
        unique_ids.tobytes(),
        compress_ints(codes.astype(np.min_scalar_type(len(unique_ids)))),
    )


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _num_word_shards(shard_count: int) -> int:
    return shard_count // PAIR_SHARDS_PER_WORD_SHARD + 1


def _assign_shards(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    """Assign shard IDs by splitting the unsigned hash space into equal ranges."""
    return ((hashes >> 33) * shard_count >> 31).view(np.int64)


def _hash_bits(shard_count: int) -> int:
    """Return the number of key bits left for the hash after the shard ID."""
    return 64 - (shard_count + _num_word_shards(shard_count)).bit_length()


def _build_keys(
    hashes: np.ndarray | int, shard_ids: np.ndarray | int, shard_count: int
) -> np.ndarray:
    bits = _hash_bits(shard_count)
    return (
        np.asarray(shard_ids, np.int64).view(np.uint64) << bits
        | hashes & (1 << bits) - 1
    )


def _hash(tokens: Iterable[np.ndarray]) -> np.ndarray:
    """Hash n-grams from their token columns with a cyclic polynomial hash (Cohen, 1997)."""
    return reduce(lambda acc, token: (acc << 1 | acc >> 63) ^ token, tokens)


def _read_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[np.ndarray, ...], dict]]:
    """Yield each block's trigrams (one ending at each token) and decoded row. Texts are prefixed with two `BEGIN`."""
    for batch in batches:
        for index in range(batch.num_rows):
            [row] = batch.slice(index, 1).to_pylist()
            row["words"] = mix64(np.frombuffer(row["words"], np.uint64) + _HASH_OFFSET)
            row["tokens"] = decompress_ints(
                row["tokens"], row["size"], np.min_scalar_type(len(row["words"]))
            )
            last = row["words"].take(row["tokens"])
            middle, first = np.roll(last, 1), np.roll(last, 2)
            starts = np.flatnonzero(middle == _END)
            middle[starts] = first[starts] = first[(starts + 1) % len(last)] = _BEGIN
            yield (first, middle, last), row


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _unique_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index for each distinct value, in ascending value order, and the inverse indices, as in `np.unique`."""
    order = stable_argsort(values)
    inverse = np.empty(len(values), np.intp)
    is_run_start = _run_start_mask(values.take(order))
    ranks = is_run_start.astype(np.intp)
    ranks[:1] = 0
    inverse[order] = np.cumsum(ranks, out=ranks)
    return order.compress(is_run_start), inverse


def _sum_by_ngram(width: int, *parts: np.ndarray) -> np.ndarray:
    """Group records by the n-gram in the first `width` columns and sum the rest. The result is sorted by hash."""
    records = np.concatenate(parts) if any(map(len, parts[:-1])) else parts[-1]
    hashes = _hash(records[:, :width].T)
    order = stable_argsort(hashes)
    ends = np.flatnonzero(np.roll(_run_start_mask(hashes.take(order)), -1))
    totals = records.take(order.take(ends), axis=0)
    for column in range(width, records.shape[1]):
        totals[:, column] = np.diff(
            np.cumsum(records[:, column].take(order)).take(ends), prepend=np.uint64(0)
        )
    return totals


def _rebatch_arrays(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    for first in parts:
        buffer, size = [first], len(first)
        while size < GRAMS_PER_PACK and (part := next(parts, None)) is not None:
            buffer.append(part)
            size += len(part)
        yield np.concatenate(buffer) if len(buffer) > 1 else first


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per slice of `values` between consecutive `bounds`."""
    offsets = bounds.astype(np.int64) * (values.nbytes // max(len(values), 1))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type[np.integer]
) -> np.ndarray:
    """Read a binary column as a flat array. Arrow stores the values contiguously, so a single chunk is zero-copy."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype)
    _, offsets, data = column.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)
    return np.frombuffer(data or b"", np.uint8)[
        bounds[column.offset] : bounds[-1]
    ].view(dtype)


def _argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )


def _partition_by_shard(records: np.ndarray, shard_ids: np.ndarray) -> list:
    """Partition records into `_RECORDS_SCHEMA` columns, with one row per non-empty shard."""
    sizes = np.bincount(shard_ids)
    return [
        np.flatnonzero(sizes),
        _to_binary_array(
            records.take(_argsort_by_shard(shard_ids), axis=0),
            lengths_to_offsets(sizes[sizes > 0]),
        ),
    ]


def _map_shards(
    df: DataFrame,
    width: int,
    work: Callable[[_ShardGroups], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Repartition by shard and apply `work` to each shard's records, streamed in batches with `width` columns."""

    def split_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(_run_start_mask(shards)), len(shards)]
            ):
                yield int(shards[start]), _from_binary_array(
                    batch["records"][start:end], np.uint64
                ).reshape(-1, width)

    def group_by_shard(batches: Iterator[pa.RecordBatch]) -> _ShardGroups:
        for shard, parts in groupby(split_by_shard(batches), itemgetter(0)):
            yield shard, _rebatch_arrays(records for _, records in parts)

    partitioned_df = df.repartition("shard").sortWithinPartitions("shard")
    return map_batches(
        partitioned_df, lambda batches: work(group_by_shard(batches)), schema
    )


def _to_follower_counts(count: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's contribution to its context's four follower counts."""
    return [
        count,
        *(mask.view(np.int8) for mask in (count == 1, count == 2, count >= 3)),
    ]


def _lower_order_counts(
    suffixes: np.ndarray, prefixes: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive (n-1)-grams and their counts from the `suffixes` of distinct n-grams and `prefixes` with their `count`."""
    tokens = np.concatenate([suffixes, prefixes])
    unique_idx, inverse = _unique_indices(_hash(tokens.T))
    counts = np.empty((_NUM_COUNT_COLUMNS, len(unique_idx)), np.int64)
    counts[0] = np.bincount(inverse[: len(suffixes)], minlength=len(unique_idx))
    for column, weights in zip(counts[1:], _to_follower_counts(count)):
        column[:] = np.bincount(inverse[len(suffixes) :], weights, len(unique_idx))
    return tokens.take(unique_idx, axis=0), counts.view(np.uint64).T


def _count_pair_contexts(
    shards: np.ndarray, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield (previous token, bigram, next token, count) records for the bigrams in `shards`."""

    def iter_windows() -> Iterator[np.ndarray]:
        for (first, middle, last), _ in _read_blocks(batches):
            initial_tokens = last[middle == _BEGIN]
            for tokens in (
                [first, middle, last, np.roll(last, -1)],
                [*[np.full_like(initial_tokens, _BEGIN)] * 3, initial_tokens],
            ):
                shard_ids = _assign_shards(_hash(tokens[1:3]), shard_count)
                indices = np.flatnonzero(
                    (shard_ids >= shards[0]) & (shard_ids <= shards[-1])
                )
                yield np.column_stack(
                    [
                        *(column[indices] for column in tokens),
                        np.ones(len(indices), np.uint64),
                    ]
                )

    for records in map(partial(_sum_by_ngram, 4), _rebatch_arrays(iter_windows())):
        yield _partition_by_shard(
            records, _assign_shards(_hash(records[:, 1:3].T), shard_count)
        )


def _count_pairs(shard_count: int, groups: _ShardGroups) -> Iterator[list]:
    """Yield each shard's row of bigram and trigram counts, with the partial unigram counts from its bigrams."""
    for shard, batches in groups:
        by_suffix = by_prefix = np.zeros((0, 4), np.uint64)
        for records in batches:
            by_suffix = _sum_by_ngram(
                3,
                by_suffix,
                records.compress(records[:, 2] != _BEGIN, axis=0).take(
                    [0, 1, 2, 4], axis=1
                ),
            )
            by_prefix = _sum_by_ngram(
                3, by_prefix, records[:, 1:].compress(records[:, 2] != _END, axis=0)
            )
        bigrams, bigram_counts = _lower_order_counts(
            by_suffix[:, 1:3], by_prefix[:, :2], by_prefix[:, 3]
        )
        keys = _build_keys(
            np.append(_hash(bigrams.T), _hash(by_prefix[:, :3].T)), shard, shard_count
        )
        counts = np.zeros((len(keys), _NUM_COUNT_COLUMNS), np.uint64)
        counts[: len(bigrams)], counts[len(bigrams) :, 0] = (
            bigram_counts,
            by_prefix[:, 3],
        )
        nonzero_idx = np.flatnonzero(bigram_counts[:, 0])
        bigrams = bigrams.take(nonzero_idx, axis=0)
        continuation_counts = bigram_counts[:, 0].take(nonzero_idx)
        unigram_records = np.hstack(
            _lower_order_counts(bigrams[:, 1:], bigrams[:, :1], continuation_counts)
        )
        shard_ids = shard_count + _assign_shards(
            unigram_records[:, 0], _num_word_shards(shard_count)
        )
        unigram_rows = pa.StructArray.from_arrays(
            _partition_by_shard(unigram_records, shard_ids), ["shard", "records"]
        )
        shard_row = _build_shard_row(
            shard, keys, counts, {2: continuation_counts, 3: by_prefix[:, 3]}
        )
        yield [
            *shard_row,
            pa.ListArray.from_arrays([0, len(unigram_rows)], unigram_rows),
        ]


def _sum_word_counts(groups: _ShardGroups) -> Iterator[list]:
    for shard, batches in groups:
        yield [
            [shard],
            [
                reduce(
                    partial(_sum_by_ngram, 1),
                    batches,
                    np.zeros((0, 1 + _NUM_COUNT_COLUMNS), np.uint64),
                ).tobytes()
            ],
        ]


def _build_word_shards(shard_count: int, groups: _ShardGroups) -> Iterator[list]:
    for shard, [records] in groups:
        yield _build_shard_row(
            shard,
            _build_keys(records[:, 0], shard, shard_count),
            records[:, 1:],
            {1: records[:, 1]},
        )


def _build_shard_row(
    shard: int,
    keys: np.ndarray,
    counts: np.ndarray,
    counts_by_order: dict[int, np.ndarray],
) -> list:
    """Build one `_SHARD_SCHEMA` row, with its keys sorted and delta-encoded.

    For each order, `spectra` holds a histogram of the counts (1, 2, 3, 4, and 5 or more) followed by their sum.
    """
    histograms = np.zeros((3, 6), np.int64)
    for order, count in counts_by_order.items():
        histogram = np.bincount(np.minimum(count, 5).astype(np.intp), minlength=6)
        histograms[order - 1] = [*histogram[1:], int(count.sum())]
    sort_idx = stable_argsort(keys - keys.min())
    deltas = compress_ints(np.diff(keys.take(sort_idx), prepend=np.uint64(0)))
    counts = counts.take(sort_idx, axis=0)
    small = counts.astype(np.uint8)
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    small.put(overflow_idx, _OVERFLOW_MARKER)
    return [
        [shard],
        [len(keys)],
        [deltas],
        [small.tobytes()],
        [counts.take(overflow_idx).tobytes()],
        [histograms.ravel()],
    ]


def _decode_counts(table: pa.Table) -> np.ndarray:
    """Decode the counts of all n-grams in `table` into an array with five rows and one column per n-gram."""
    small = _from_binary_array(table["small"], np.uint8)
    large = _from_binary_array(table["large"], np.int64)
    counts = small.reshape(-1, _NUM_COUNT_COLUMNS).T.astype(
        np.int64 if large.max(initial=0) >> 31 else np.int32, order="C"
    )
    ngram_idx, column_idx = np.divmod(
        np.flatnonzero(small == _OVERFLOW_MARKER), _NUM_COUNT_COLUMNS
    )
    counts[column_idx, ngram_idx] = large
    return counts


def _build_lookup_keys(
    tokens: Sequence[np.ndarray], words: np.ndarray, shard_count: int
) -> list[np.ndarray]:
    """Build the lookup keys for `words` and for each token's bigram and trigram.

    The unigram and bigram arrays each end with an extra key for the start-of-text context.
    """
    _, middle, last = tokens
    words = np.append(words, _BEGIN)
    bigrams = np.append(_hash([middle, last]), _hash([_BEGIN, _BEGIN]))
    contexts = np.roll(bigrams[:-1], 1)
    contexts[middle == _BEGIN] = bigrams[-1]
    return [
        _build_keys(
            words,
            shard_count + _assign_shards(words, _num_word_shards(shard_count)),
            shard_count,
        ),
        _build_keys(bigrams, _assign_shards(bigrams, shard_count), shard_count),
        _build_keys(
            _hash([contexts, last]), _assign_shards(contexts, shard_count), shard_count
        ),
    ]


def _build_requests(
    shards: np.ndarray,
    salts: np.ndarray,
    shard_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Yield one lookup request per block for each of the `shards` it needs, with the keys sorted and deduplicated."""
    key_bounds = _build_keys(0, np.append(shards, shards[-1] + 1), shard_count)
    for tokens, row in _read_blocks(batches):
        lookup_keys = _build_lookup_keys(tokens, row["words"], shard_count)
        keys = np.concatenate(
            [
                part.compress((part >= key_bounds[0]) & (part < key_bounds[-1]))
                for part in lookup_keys
            ]
        )
        keys.sort()
        keys = keys.compress(_run_start_mask(keys))
        sizes = np.diff(np.searchsorted(keys, key_bounds))
        shard_ids = shards[sizes > 0]
        records = _to_binary_array(keys, lengths_to_offsets(sizes[sizes > 0]))
        yield [
            shard_ids,
            records,
            row["block"] % 2_147_483_647 % salts[shard_ids],
            np.full(len(shard_ids), row["block"]),
        ]


def _make_key_lookup(sorted_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps keys to their indices in `sorted_keys`, or to `len(sorted_keys)` if missing.

    Hashes are uniformly distributed, so a key's leading bits give its approximate index and few need a binary search.
    """
    min_key, key_range = (
        (sorted_keys[0], int(sorted_keys[-1] - sorted_keys[0]))
        if len(sorted_keys)
        else (0, 0)
    )
    shift = max(key_range.bit_length() - len(sorted_keys).bit_length(), 1)
    bucket_offsets = lengths_to_offsets(
        np.bincount((sorted_keys - min_key >> shift).view(np.int64))
    )
    # No key has all bits set, so this sentinel keeps every search in bounds.
    padded = np.append(sorted_keys, ~np.uint64(0))

    def find_indices(keys: np.ndarray) -> np.ndarray:
        indices = bucket_offsets.take(
            (keys - min_key >> shift).view(np.int64), mode="clip"
        )
        for _ in range(2):
            indices += padded.take(indices) < keys
        unresolved = np.flatnonzero(padded.take(indices) < keys)
        indices[unresolved] = np.searchsorted(sorted_keys, keys.take(unresolved))
        return np.maximum(indices, (padded.take(indices) != keys) * len(sorted_keys))

    return find_indices


def _answer(requests: pa.Table, piece: pa.Table) -> pa.Table:
    """Look up each request's n-gram counts in one shard (`piece`). Unseen n-grams get zero counts."""
    deltas = [
        decompress_ints(row["gaps"], row["n_grams"], np.uint64)
        for row in piece.select(["gaps", "n_grams"]).to_pylist()
    ]
    find_indices = _make_key_lookup(np.cumsum(deltas, dtype=np.uint64))
    small = []
    large = []
    counts = np.append(
        _from_binary_array(piece["small"], np.uint8),
        np.zeros(_NUM_COUNT_COLUMNS, np.uint8),
    ).reshape(-1, _NUM_COUNT_COLUMNS)
    overflow_idx = np.flatnonzero(counts == _OVERFLOW_MARKER)
    large_counts = _from_binary_array(piece["large"], np.int64)
    for batch in requests.to_batches(
        max(requests.num_rows * GRAMS_PER_PACK // max(requests.nbytes, 1), 1)
    ):
        keys = _from_binary_array(batch["records"], np.uint64)
        indices = find_indices(keys)
        bounds = (
            lengths_to_offsets(pc.binary_length(batch["records"]).to_numpy())
            // keys.itemsize
        )
        batch_counts = counts.take(indices, axis=0)
        ngram_idx, column_idx = np.divmod(
            np.flatnonzero(batch_counts == _OVERFLOW_MARKER), _NUM_COUNT_COLUMNS
        )
        large_idx = np.searchsorted(
            overflow_idx, indices.take(ngram_idx) * _NUM_COUNT_COLUMNS + column_idx
        )
        small.append(_to_binary_array(batch_counts, bounds))
        large.append(
            _to_binary_array(
                large_counts.take(large_idx), np.searchsorted(ngram_idx, bounds)
            )
        )
    column_idx = {
        "small": pa.chunked_array(small, pa.binary()),
        "large": pa.chunked_array(large, pa.binary()),
    }
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], **column_idx}
    )


def _make_scorer(smoothing: SmoothingParams, shard_count: int, copies: str | None):
    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        [(tokens, row)] = _read_blocks(
            block.select(["size", "words", "tokens"]).to_batches()
        )
        num_tokens = row["size"]
        counts = _decode_counts(responses.sort_by("shard"))
        _, inverse = _unique_indices(
            np.concatenate(_build_lookup_keys(tokens, row["words"], shard_count))
        )
        unigram_idx, bigram_idx, trigram_idx = np.split(
            inverse, [-2 * num_tokens - 1, -num_tokens]
        )
        bounds = np.append(0, np.flatnonzero(tokens[2] == _END) + 1)
        text_ids = segment_ids(np.diff(bounds))
        num_texts = len(bounds) - 1
        ngrams = [unigram_idx.take(row["tokens"]), bigram_idx[:-1], trigram_idx]
        contexts = [np.roll(ngram_idx, 1) for ngram_idx in ngrams[:2]]
        contexts[0][bounds[:-1]], contexts[1][bounds[:-1]] = (
            unigram_idx[-1],
            bigram_idx[-1],
        )

        def sum_log_probs_by_text(
            token_text_ids: np.ndarray, order_counts: Iterable[_OrderCounts]
        ) -> pa.Array:
            return pa.array(
                [
                    np.bincount(
                        token_text_ids,
                        smoothing.log_probabilities(order_counts),
                        num_texts,
                    ).astype(float)
                ]
            )

        followers = [
            smoothing.root[1:],
            *(counts[1:].take(context_idx, axis=1) for context_idx in contexts),
        ]
        order_counts = zip(map(counts[0].take, ngrams), followers)
        scores = block.drop_columns(["size", "words", "tokens"])
        scores = scores.append_column(
            "log_probabilities", sum_log_probs_by_text(text_ids, order_counts)
        )
        if not copies:
            return scores
        copy_counts = np.array(block[copies][0].as_py())[text_ids]
        train_idx = np.flatnonzero(copy_counts)
        ngrams, contexts = (
            [column.take(train_idx) for column in columns]
            for columns in (ngrams, contexts)
        )
        order_counts = _leave_one_out_counts(
            counts,
            smoothing.root[1:],
            ngrams,
            contexts,
            text_ids[train_idx],
            copy_counts[train_idx],
        )
        return scores.append_column(
            "held_out", sum_log_probs_by_text(text_ids[train_idx], order_counts)
        )

    return score_block


def _leave_one_out_counts(
    counts: np.ndarray,
    root: Sequence[int],
    ngrams: Sequence[np.ndarray],
    contexts: Sequence[np.ndarray],
    text_ids: np.ndarray,
    decrements: np.ndarray,
) -> list[_OrderCounts]:
    """Return each token's counts with its own text excluded from the training data.

    `decrements` gives, per token, the number of times its text occurred in training. An n-gram unique to that text
    drops to zero, which decrements its suffix's continuation count at the next lower order. Unigrams have no
    `contexts` and use the empty-context counts in `root`.
    """
    order_counts = []
    offsets = text_ids * counts.shape[1]
    for ngram_idx, context_idx in zip_longest(ngrams[::-1], contexts[::-1]):
        unique_idx, inverse = _unique_indices(offsets + ngram_idx)
        full_counts = counts[0].take(ngram_idx.take(unique_idx))
        remaining_counts = full_counts - np.bincount(inverse, decrements).astype(
            np.int64
        )
        if context_idx is None:
            groups, followers = text_ids, root
        else:
            groups, followers = _unique_indices(offsets + context_idx)[1], counts[
                1:
            ].take(context_idx, axis=1)
        ngram_groups, deltas = groups.take(unique_idx), map(
            np.subtract,
            _to_follower_counts(full_counts),
            _to_follower_counts(remaining_counts),
        )
        followers = [
            count - np.bincount(ngram_groups, delta).take(groups)
            for count, delta in zip(followers, deltas)
        ]
        order_counts.append((remaining_counts.take(inverse), followers))
        decrements = np.zeros(len(ngram_idx))
        decrements[unique_idx] = remaining_counts == 0
    return order_counts[::-1]
