"""Self-join documents on the Jaccard similarity of word n-grams using a MinHash LSH forest (Bawa et al., 2005).

Each tree is a prefix trie over one MinHash signature per document. The tries are stored as a table with one row per
document and prefix, so a node is a contiguous range of rows when sorted by prefix. Only large nodes are expanded.

Each document starts with its full signature in every tree, then repeatedly shortens the prefix that adds the fewest
candidates until its probability of colliding with any given similar document reaches the target recall. This lets it
skip nodes where unrelated documents collide on boilerplate. Every candidate is verified exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runshift.llm.frames import doc_key, map_texts, settle, text_bytes, without
from runshift.llm.shingles import UNIT_SCHEMA, ChunkWords, minhash_prefix_keys
from runshift.llm.similarity import (
    deduplicate_sets,
    find_bucket_collisions,
    cluster_similar_sets,
)
from runshift.operators.skew import salted_join
from runshift.workspace import release_staged


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold, target recall and index settings for the LSH forest.

    Attributes:
        recall: Minimum probability of finding a pair exactly at the threshold. Recall rises steeply above it.
        prefixes: Prefix lengths at which the tries branch, from the shortest to the full signature.
        roomy: Nodes with at most this many documents are probed even if the target recall does not require it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    prefixes: tuple[int, ...] = (4, 6, 8)
    roomy: int = 32

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.recall_with(0) < self.recall:
            raise ValueError(
                "The recall needs more trees or a shorter prefix at this threshold"
            )

    def recall_with(self, n_skipped: int) -> float:
        """Return a worst-case lower bound on recall when `n_skipped` trees are not probed at the shortest prefix.

        A pair is missed only if its shortest prefix matches in at most that many trees and its full signature in none.
        """
        p_short = self.threshold ** self.prefixes[0]
        p_full = self.threshold ** self.prefixes[-1]
        return 1 - sum(
            comb(self.trees, n_matches)
            * (p_short - p_full) ** n_matches
            * (1 - p_short) ** (self.trees - n_matches)
            for n_matches in range(n_skipped + 1)
        )

    @property
    def spare_trees(self) -> int:
        """Maximum number of trees in which a document can skip the shortest prefix and still meet the target recall."""
        return max(
            count
            for count in range(self.trees + 1)
            if self.recall_with(count) >= self.recall
        )


def jaccard_join(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Link documents whose word n-gram similarity meets the threshold, and cluster them into connected components.

    Words are whitespace-delimited and case-insensitive. A text shorter than one n-gram is treated as a single n-gram.
    Texts with no words are never linked. Duplicate rows are linked like any other exact duplicates.

    Returns:
        One row per input row, with `doc_id`, `class_id` (the minimum id in its cluster), `class_size` and `n_links`
        (the number of other rows it is directly similar to).
    """
    rows = docs.select(doc_key()).join(
        _link_similar_documents(docs, forest), "doc", "left"
    )
    return rows.select(
        "doc.doc_id",
        F.coalesce("keeper", "doc")["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the row with the lowest (id, text hash) in each `jaccard_join` cluster. Duplicate rows are also dropped."""
    return without(
        docs,
        _link_similar_documents(docs, forest).where("doc != keeper"),
        drop_repeats=True,
    )


def _link_similar_documents(docs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    units = settle(
        map_texts(
            docs.select(doc_key(), text_bytes()),
            partial(_compute_signatures, forest),
            UNIT_SCHEMA,
        )
    )
    sets = deduplicate_sets(units)
    roots = _build_root_nodes(sets, forest)
    clusters = cluster_similar_sets(
        docs,
        sets,
        _select_candidate_nodes(roots, forest),
        slots=forest.trees * len(forest.prefixes),
        threshold=forest.threshold,
        shingle_words=forest.shingle_words,
    )
    linked = salted_join(
        units.select("doc", "digest").distinct(),
        clusters,
        "digest",
        spread_by="doc",
        counts=clusters,
    )
    linked = settle(
        linked.select("doc", F.col("keeper.doc").alias("keeper"), "class_size", "links")
    )
    release_staged(units, sets, roots, clusters)
    return linked


def _compute_signatures(forest: LSHForestConfig, chunk: pa.RecordBatch) -> list:
    """Return one unit per text, whose signature lists node keys ordered by prefix length and then by tree."""
    tokenized = ChunkWords(chunk)
    bounds = np.unique(tokenized.words.bounds)
    shingles = tokenized.shingles(bounds[:-1], bounds[1:], forest.shingle_words)
    nodes = minhash_prefix_keys(*shingles, forest.trees, forest.prefixes[-1])
    return tokenized.units(
        bounds[:-1],
        bounds[1:],
        np.hstack([nodes[:, :, length - 1] for length in forest.prefixes]),
    )


def _build_root_nodes(sets: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each set's shared shortest-prefix nodes, the descendants on its path (`below`) and its `reach`.

    Shortening the cheapest prefix first probes nodes in order of size, so only the node size at which the target recall
    is met (`reach`) is needed. Of two sets, the one with the larger `reach` probes every shared node the other does.
    """
    entries = sets.select(
        "set_id",
        F.posexplode(F.slice("signature", 1, forest.trees)).alias("slot", "bucket"),
    )
    node_sizes = F.sort_array(
        F.collect_list("count").over(Window.partitionBy("set_id")), asc=False
    )
    max_node_size = F.greatest(
        F.get(node_sizes, forest.spare_trees), F.lit(forest.roomy)
    )
    roots = find_bucket_collisions(entries).withColumn("reach", max_node_size)
    path = [
        F.col("signature")[F.col("slot") + level * forest.trees]
        for level in range(1, len(forest.prefixes))
    ]
    descendants = F.when(
        F.col("count") > forest.roomy, F.array(*path).cast("array<long>")
    )
    paths = roots.join(sets.select("set_id", "signature"), "set_id")
    return settle(
        paths.select(
            "set_id", "slot", "leader", "count", "reach", descendants.alias("below")
        )
    )


def _select_candidate_nodes(roots: DataFrame, forest: LSHForestConfig) -> DataFrame:
    within_size_limit = F.col("count") <= F.col("reach")
    entries = roots.select("*", F.posexplode("below").alias("level", "bucket")).select(
        "set_id",
        "bucket",
        "reach",
        (F.col("slot") + (F.col("level") + 1) * forest.trees).alias("slot"),
        (~within_size_limit).alias("stops_early"),
    )
    is_leaf = F.col("slot") >= forest.trees * (len(forest.prefixes) - 1)
    columns = ["set_id", "slot", "leader", "count", "reach"]
    nodes = roots.select(columns).union(
        find_bucket_collisions(entries, wanted=F.col("stops_early")).select(columns)
    )
    return nodes.where(within_size_limit | is_leaf)
