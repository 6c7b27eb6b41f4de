"""Filter rows by run id at scan time to avoid shuffling unneeded rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.model import Tables
from runshift.operators.skew import salted_join
from runshift.sizes import is_broadcastable

# Caps the broadcast Bloom filter at this many rows of two longs, regardless of the number of runs.
MAX_WORDS = 1 << 21
BITS_PER_RUN = 3
# This many runs per 64-bit word gives a false positive rate of about 1%.
RUNS_PER_WORD = 4
# Above this, the false positive rate exceeds 50% and the filter is not worth broadcasting.
MAX_RUNS_PER_WORD = 32


class RunFilter:
    """A membership filter for a set of run ids that is safe to broadcast.

    Ids that fit within Spark's broadcast threshold are matched exactly. Larger sets use a Bloom filter, which allows
    some false positives. If the set exceeds the Bloom filter's capacity, all runs pass. There are no false negatives,
    so the filter affects only the shuffle size, never the result.

    Args:
        runs: The runs in the set. They are read more than once, so they should be materialized or cheap to compute.
        id_column: The id column of `runs`. The DataFrames being filtered always use run_id.
    """

    def __init__(self, runs: DataFrame, id_column: str = "run_id"):
        self._ids = runs.select(F.col(id_column).alias("run_id"))
        self._is_exact = is_broadcastable(self._ids)
        self._probe: tuple[DataFrame, Column] | None = None
        if self._is_exact:
            self._probe = self._ids.toDF("_member"), F.col("run_id") == F.col("_member")
        elif (run_count := self._ids.count()) <= MAX_WORDS * MAX_RUNS_PER_WORD:
            self._probe = _build_bloom_filter(
                self._ids, words=min(run_count // RUNS_PER_WORD + 1, MAX_WORDS)
            )

    @staticmethod
    def roomy_size() -> int:
        """Return the maximum number of runs for which the false positive rate stays low."""
        return MAX_WORDS * RUNS_PER_WORD

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose run may be in the set, including any false positives."""
        return df.join(*self._probe, "left_semi") if self._probe else df

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the complement of `passing`: rows whose run is definitely not in the set."""
        return df.join(*self._probe, "left_anti") if self._probe else df.limit(0)

    def narrow(self, tables: Tables) -> Tables:
        """Prefilter every table except experiments with `passing`."""
        return Tables(
            lambda name: (
                tables[name] if name == "experiments" else self.passing(tables[name])
            )
        )

    def members(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return exactly the rows whose run is in the set, with no false positives.

        Args:
            aggregate: A per-run aggregation, applied after the prefilter and before any join to remove false positives.
        """
        candidates = aggregate(self.passing(df))
        return (
            candidates
            if self._is_exact
            else candidates.join(self._ids, "run_id", "left_semi").select(
                *candidates.columns
            )
        )

    def distinct_entries(self, entries: DataFrame) -> DataFrame:
        """Return the deduplicated `members` of tags or params in one shuffle. Only runs with many keys are salted."""
        candidates = self.passing(entries)
        if self._is_exact:
            return candidates.distinct()
        return salted_join(
            candidates, self._ids, "run_id", "left_semi", spread_by="key", distinct=True
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose run is not in the set. Only rows that pass the prefilter need an exact join."""
        if self._is_exact:
            return self.rejected(df)
        return self.rejected(df).unionByName(
            self.passing(df).join(self._ids, "run_id", "left_anti")
        )


def _build_bloom_filter(ids: DataFrame, words: int) -> tuple[DataFrame, Column]:
    """Return a Bloom filter as a table of words, and the join condition to probe it. A run's bits share one word."""
    word_index = F.pmod(F.xxhash64("run_id"), F.lit(words))
    bit_positions = [
        F.shiftright(F.hash("run_id"), 6 * index).bitwiseAND(63)
        for index in range(BITS_PER_RUN)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions))
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return F.broadcast(bloom_filter), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)
