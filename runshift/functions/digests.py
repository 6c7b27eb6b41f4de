"""Order-independent 128-bit digests of sets.

A set's digest is the XOR of its element hashes. It uses partial aggregation, so a set is never collected on one node,
and the result is the same whether the set is stored as rows or as an array. Elements must be distinct. The digest
detects accidental differences and is not cryptographically secure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_SEEDS = (0, 1)


def set_digest(*fields: str) -> Column:
    """Aggregates the `fields` of a group's rows into a 32-character hex digest."""
    columns = [F.col(field) for field in fields]
    return _to_hex([F.bit_xor(_hash_fields(seed, columns)) for seed in _HASH_SEEDS])


def multiset_digest(*fields: str) -> Column:
    """Aggregates rows into four sums, one per 32-bit chunk of their hashes. Every duplicate row is counted."""
    hashes = [
        _hash_fields(seed, [F.col(field) for field in fields]) for seed in _HASH_SEEDS
    ]
    return F.array(
        *[
            F.sum(F.shiftright(F.shiftleft(row_hash, shift), 32))
            for row_hash in hashes
            for shift in (0, 32)
        ]
    )


def array_digest(elements: Column, *fields: str) -> Column:
    """Returns the digest of an array of structs, treating a null array as empty."""

    def merge(acc: Column, element: Column) -> Column:
        values = [element[field] for field in fields]
        return F.array(
            *[acc[seed].bitwiseXOR(_hash_fields(seed, values)) for seed in _HASH_SEEDS]
        )

    initial = F.lit([0 for _ in _HASH_SEEDS]).cast("array<long>")
    return coalesce_digest(
        F.aggregate(
            elements,
            initial,
            merge,
            lambda acc: _to_hex([acc[seed] for seed in _HASH_SEEDS]),
        )
    )


def coalesce_digest(digest: Column | str) -> Column:
    """Replaces a null digest, such as from an unmatched outer join row, with the digest of the empty set."""
    return F.coalesce(digest, F.lit("0" * 32))


def _hash_fields(seed: int, fields: Sequence[Column]) -> Column:
    # Spark's hash skips nulls, so include null flags. It already normalizes NaNs and signed zeros.
    return F.xxhash64(F.lit(seed), *fields, *[field.isNull() for field in fields])


def _to_hex(hash_parts: Sequence[Column]) -> Column:
    return F.concat(
        *[F.lpad(F.hex(F.coalesce(part, F.lit(0))), 16, "0") for part in hash_parts]
    )
