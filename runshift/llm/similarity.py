"""Cluster near-duplicate text from signature collisions. Used for both documents and paragraphs.

1. `deduplicate_sets` collapses units with identical words into one set, so exact duplicates add no further work.
2. `find_bucket_collisions` keeps the buckets with multiple sets. A bucket's leader is its minimum set ID.
3. `cluster_similar_sets` verifies each candidate pair by exact Jaccard similarity and finds the connected components.

Candidate pairs are never materialized as rows. Buckets with the same leader form a cell, and large cells are split into
tiles of bounded size. A task counts the links (similar pairs) in a tile and emits one row per linked member, mapping it
to the minimum set ID reachable within the tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runshift.llm.arrays import get_lengths, segment_ids
from runshift.llm.frames import doc_key, map_texts, settle, text_bytes
from runshift.llm.shingles import ChunkWords
from runshift.operators.graph import connected_components
from runshift.operators.skew import salted_join
from runshift.sources.tasks import map_rows
from runshift.workspace import release_staged

# Approximate maximum number of members and words on each of a tile's two sides.
TILE_MEMBERS = 256
TILE_WORDS = 250_000

_MEMBER_SCHEMA = (
    "set_id long, copies long, cells array<long>, leaders binary, shingles binary"
)
_LINKS_SCHEMA = (
    StructType().add("set_id", "long").add("links", "long").add("reaches", "long")
)
_NO_BUCKET = -1


def deduplicate_sets(units: DataFrame) -> DataFrame:
    """Deduplicate `shingles.UNIT_SCHEMA` rows by digest and stage them, dropping unique units with no signature.

    Output columns are `digest`, `copies`, the `first` unit by ID and offset, `n_words`, `signature` and a new `set_id`.
    """
    sets = units.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("doc", "start", "end")).alias("first"),
        F.first("n_words").alias("n_words"),
        F.first("signature").alias("signature"),
    )
    comparable = sets.where((F.col("copies") > 1) | (F.size("signature") > 0))
    return settle(comparable.withColumn("set_id", F.monotonically_increasing_id()))


def find_bucket_collisions(
    entries: DataFrame, wanted: Column | None = None
) -> DataFrame:
    """Return the `entries` (`set_id`, `bucket`, ...) that share a bucket, adding its set `count` and `leader`.

    If `wanted` is given, at least one entry in the bucket must satisfy that predicate.
    """
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.min("set_id").alias("leader"),
        (F.lit(True) if wanted is None else F.bool_or(wanted)).alias("wanted"),
    )
    collision_buckets = settle(buckets.where("count > 1 AND wanted").drop("wanted"))
    return salted_join(
        entries,
        collision_buckets,
        "bucket",
        spread_by="set_id",
        counts=collision_buckets,
    )


def cluster_similar_sets(
    docs: DataFrame,
    sets: DataFrame,
    collisions: DataFrame,
    *,
    slots: int,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    """Cluster similar sets, returning one staged row for each set with an exact or near duplicate.

    Args:
        collisions: `set_id`, `slot` and `leader`. Two sets collide if they share a leader in any of the `slots`.

    Returns:
        The set's `digest`, its unit `count`, `links` (the number of other units similar to each of its units),
        `class_size` (the number of units in its cluster) and `keeper` (the cluster's first unit).
    """
    verified = _verify_candidates(
        docs, sets, collisions, slots, threshold, shingle_words
    )
    components = connected_components(
        verified.select(F.col("set_id").alias("node"), F.col("reaches").alias("next"))
    )
    members = settle(
        sets.join(
            verified.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .where("copies > 1 OR links > 0")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            "digest",
            "first",
            F.col("copies").alias("count"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "set_id").alias("component"),
        )
    )
    aggregations = [F.sum("count").alias("class_size"), F.min("first").alias("keeper")]
    cluster_stats = settle(members.groupBy("component").agg(*aggregations))
    clusters = settle(
        salted_join(members, cluster_stats, "component", spread_by="digest").drop(
            "component", "first"
        )
    )
    release_staged(verified, members, cluster_stats)
    return clusters


def _verify_candidates(
    docs: DataFrame,
    sets: DataFrame,
    collisions: DataFrame,
    slots: int,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    buckets_by_set = collisions.groupBy("set_id").agg(
        F.collect_list(F.struct("slot", "leader")).alias("buckets"),
        F.collect_set("leader").alias("cells"),
    )
    candidates = settle(
        sets.select("set_id", "copies", "n_words", "first.*").join(
            buckets_by_set, "set_id"
        )
    )
    sides = F.ceil(
        F.greatest(
            F.count("*") / TILE_MEMBERS,
            F.least(F.sum("n_words") / TILE_WORDS, F.count("*") / 2),
        )
    )
    large_cells = settle(
        candidates.select(F.explode("cells").alias("cell"), "n_words")
        .groupBy("cell")
        .agg(F.count("*").alias("count"), sides.alias("sides"))
        .where("sides > 1")
    )

    doc_candidates = F.collect_list(
        F.struct("set_id", "copies", "cells", "buckets", "start", "end")
    ).alias("wanted")
    texts = docs.select(doc_key(), text_bytes()).join(
        candidates.groupBy("doc").agg(doc_candidates), "doc"
    )
    members = map_texts(
        texts.dropDuplicates(["doc"]),
        partial(_read_members, slots, shingle_words),
        _MEMBER_SCHEMA,
    )
    members = members.withColumn("cell", F.explode("cells"))

    side_count = F.coalesce("sides", F.lit(1))
    tile_keys = ["cell", "low_side", "high_side"]
    tiles = (
        salted_join(
            members, large_cells, "cell", "left", spread_by="set_id", counts=large_cells
        )
        .withColumn("side", F.pmod(F.xxhash64("set_id"), side_count))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), side_count - 1)))
        .withColumns(
            {
                "low_side": F.least("side", "facing"),
                "high_side": F.greatest("side", "facing"),
            }
        )
        .select(*tile_keys, "side", "set_id", "copies", "leaders", "shingles")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "side")
    )
    verified = settle(
        map_rows(tiles, partial(_verify_candidate_pairs, threshold), _LINKS_SCHEMA)
    )
    release_staged(candidates, large_cells)
    return verified


def _read_members(slots: int, shingle_words: int, chunk: pa.RecordBatch) -> list:
    """Return each candidate set with its distinct shingles and its bucket leader for every slot."""
    words = ChunkWords(chunk)
    set_ids, copies, cells, buckets, starts, ends = chunk["wanted"].flatten().flatten()
    rows = segment_ids(chunk["wanted"].value_lengths().to_numpy())
    shingles, offsets = words.shingles(
        *words.stretches(rows, starts.to_numpy(), ends.to_numpy()), shingle_words
    )
    bucket_slots, bucket_leaders = map(np.asarray, buckets.flatten().flatten())
    leaders = np.full((len(rows), slots), _NO_BUCKET)
    leaders[segment_ids(buckets.value_lengths().to_numpy()), bucket_slots] = (
        bucket_leaders
    )
    distinct_shingles = []
    for start, end in pairwise(offsets.tolist()):
        ordered = np.sort(shingles[start:end])
        distinct_shingles.append(
            ordered[:1].tobytes() + ordered[1:][ordered[1:] != ordered[:-1]].tobytes()
        )
    return [
        set_ids,
        copies,
        cells,
        [row.tobytes() for row in leaders],
        distinct_shingles,
    ]


def _verify_candidate_pairs(threshold: float, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Verify pairs by Jaccard similarity. Each pair is counted once, in the cell of its first colliding slot."""
    for (cell, low_side, high_side), members in groupby(rows, key=lambda row: row[:3]):
        sides, set_ids, copies, leaders, shingles = zip(
            *(member[3:] for member in members)
        )
        count, copies, components = len(set_ids), np.array(copies), np.array(set_ids)
        leaders = np.frombuffer(b"".join(leaders), np.int64).reshape(count, -1)
        probes = np.where(leaders == _NO_BUCKET, _NO_BUCKET - 1, leaders)
        sizes, bitsets = _to_bitsets(shingles)
        link_counts = np.zeros(count, np.int64)
        high_side_start = 0 if low_side == high_side else sides.count(low_side)
        for member in range(min(sides.count(low_side), count - 1)):
            start = max(high_side_start, member + 1)
            collides = leaders[start:] == probes[member]
            others = start + np.flatnonzero(
                collides.any(axis=1) & (probes[member][collides.argmax(axis=1)] == cell)
            )
            intersection = np.bitwise_count(bitsets[others] & bitsets[member]).sum(
                axis=1, dtype=np.int64
            )
            similar = others[
                intersection / (sizes[others] + sizes[member] - intersection)
                >= threshold
            ]
            link_counts[member] += copies[similar].sum()
            link_counts[similar] += copies[member]
            if (components[similar] != components[member]).any():
                to_merge = np.append(components[similar], components[member])
                components[np.isin(components, to_merge, kind="sort")] = to_merge.min()
        yield from (
            row
            for row in zip(set_ids, link_counts.tolist(), components.tolist())
            if row[1]
        )


def _to_bitsets(shingles: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's size and bitset. The bitsets only cover shingles that occur in more than one set."""
    sizes = get_lengths(shingles) // 8
    _, codes, counts = np.unique(
        np.frombuffer(b"".join(shingles), np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = (counts > 1)[codes]
    columns = np.cumsum(counts > 1)[codes[is_shared]]
    bitsets = np.zeros((len(sizes), columns.max(initial=0) // 64 + 1), np.int64)
    np.add.at(
        bitsets.ravel(),
        segment_ids(sizes)[is_shared] * bitsets.shape[1] + (columns >> 6),
        1 << (columns & 63),
    )
    return sizes, bitsets.view(np.uint64)
