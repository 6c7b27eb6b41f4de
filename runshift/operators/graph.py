"""Graph algorithms implemented as iterative joins over `edges` directed from `node` to `next`.

There is no depth limit. Each algorithm shortcuts chains, so the number of iterations is logarithmic in chain length.
State is staged after every iteration, so executor loss recomputes at most one. Earlier iterations are released.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runshift.operators.skew import salted_join
from runshift.workspace import run_concurrently, release_staged, stage_and_count

# Cap on shortcut length, which could otherwise double forever on a cycle. Longer paths use multiple shortcuts.
MAX_SHORTCUT = 1 << 24
# Paths are compressed through a node only if it has at most this many open edges, which bounds join fan-out.
MAX_FORKS = 8
# Broadcast search frontiers of up to this many nodes to avoid shuffling the edges.
SMALL_FRONTIER = 100_000


def find_longest_paths(edges: DataFrame) -> DataFrame:
    """Return the `length` and `end` node of the longest path from each node that has an outgoing edge.

    Both are null for a node that is on a cycle or leads to one.

    Uses rake and compress (Miller and Reif, 1985). Each iteration doubles an open (unresolved) edge by extending it
    with all paths from its destination, unless that node has more than `MAX_FORKS` open edges. An edge closes when its
    destination has none. If an iteration closes no edge or fully resolves no new node, all open edges lead to cycles.
    """
    paths = edges.select(
        "node",
        "next",
        F.lit(1).alias("length"),
        F.lit(None).cast("string").alias("end"),
    )
    prev_staged, prev_num_finished = [], -1
    while True:
        conditions = [F.isnotnull("next"), F.col("closed"), F.col("finished")]
        paths, [num_open, num_closed, num_finished] = stage_and_count(
            _extend_paths(paths), *conditions
        )
        release_staged(*prev_staged)
        if not (num_open and num_closed and num_finished > prev_num_finished):
            break
        prev_staged = [paths]
        prev_num_finished = num_finished
    longest = F.when(F.count("next") == 0, F.max(F.struct("length", "end"))).alias(
        "longest"
    )
    return paths.groupBy("node").agg(longest).select("node", "longest.*")


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, *, backwards: bool = False
) -> DataFrame:
    """Return each `node` reachable from `seeds`, with its nearest `seed` and the distance in `hops`.

    Ties go to the smallest seed. With `backwards`, edges are traversed from `next` to `node`.

    Uses breadth-first search with pointer jumping: each node's lowest-`rank` edge doubles in length every iteration.
    Each shortcut represents a real path with its true length, so it speeds up the search without changing the result.
    """
    src_col, dst_col = ("next", "node") if backwards else ("node", "next")
    weighted_edges = edges.select("node", "next", F.lit(1).alias("length"))
    jumps = edges.groupBy("node").agg(
        F.min(F.struct("rank", "next"))["next"].alias("next"), F.lit(1).alias("length")
    )
    labels = seeds.select(
        "node",
        F.lit(0).alias("hops"),
        F.col("node").alias("seed"),
        F.lit(True).alias("changed"),
    )
    initial_labels = labels
    frontier = labels
    num_changed = True
    num_jumps = True
    while num_changed:
        candidate_labels = weighted_edges.join(
            frontier.withColumnRenamed("node", src_col), src_col
        ).select(
            F.col(dst_col).alias("node"),
            (F.col("hops") + F.col("length")).alias("hops"),
            "seed",
        )
        relax_edges = partial(
            stage_and_count, _update_labels(labels, candidate_labels), F.col("changed")
        )
        prev_labels = labels
        if num_jumps:
            double = partial(stage_and_count, _double_jumps(jumps), F.lit(True))
            (labels, [num_changed]), (jumps, [num_jumps]) = run_concurrently(
                edges.sparkSession, relax_edges, double
            )
            weighted_edges = weighted_edges.unionByName(jumps)
        else:
            labels, [num_changed] = relax_edges()
        if prev_labels is not initial_labels:
            release_staged(prev_labels)
        frontier = labels.where("changed")
        if num_changed <= SMALL_FRONTIER:
            frontier = F.broadcast(frontier)
    return labels.drop("changed")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its connected `component`, omitting that smallest node itself.

    Edges are treated as undirected. Alternates large-star and small-star steps (Kiveris et al., 2014), which reconnect
    edges to smaller nodes until each component is a star.
    """
    high = F.greatest("node", "next").alias("high")
    low = F.least("node", "next").alias("low")
    stars, [num_moved] = stage_and_count(
        edges.where("node != next").select(high, low).distinct(), F.lit(True)
    )
    while num_moved:
        prev_stars = stars
        stars, [num_moved] = stage_and_count(
            _small_star(_large_star(prev_stars)), F.col("moved")
        )
        release_staged(prev_stars)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Run one rake-and-compress iteration.

    Each node has one row per open edge, plus one for its longest closed path, with `end` set and `next` null.
    """
    row_num = F.row_number().over(Window.partitionBy("node").orderBy("next"))
    outgoing_paths = F.collect_list(F.struct("next", "length", "end")).alias("onward")
    nodes = (
        paths.withColumn("place", row_num)
        .where(F.col("place") <= MAX_FORKS + 2)
        .groupBy("node")
    )
    nodes = nodes.agg(outgoing_paths, F.count("next").alias("forks"))

    def zero_length_path(next_node: Column, end: Column) -> Column:
        return F.struct(
            next_node.alias("next"), F.lit(0).alias("length"), end.alias("end")
        )

    dst_node = F.col("next")
    null_node = F.lit(None).cast("string")
    closed_paths = F.filter("onward", lambda path: path["next"].isNull())
    steps = (
        F.when(F.isnull("forks"), F.array(zero_length_path(null_node, dst_node)))
        .when(
            F.col("forks") > MAX_FORKS,
            F.array_append(closed_paths, zero_length_path(dst_node, null_node)),
        )
        .otherwise(F.col("onward"))
    )
    open_edges = paths.where("next IS NOT NULL").select(
        "node", "next", F.col("length").alias("so_far")
    )
    joined = salted_join(
        open_edges,
        nodes.withColumnRenamed("node", "next"),
        "next",
        "left",
        spread_by="node",
    )
    # Lengths on a cycle are meaningless and double indefinitely, so let them overflow to null.
    extended = joined.select(
        "node",
        "so_far",
        (F.coalesce("forks", F.lit(0)) == 0).alias("closed"),
        F.inline(steps),
    )
    extended = extended.withColumns(
        {"length": F.try_add("so_far", "length"), "finished": F.lit(False)}
    ).drop("so_far")
    flags = [F.lit(False).alias("closed"), (F.col("forks") == 0).alias("finished")]
    return (
        extended.unionByName(nodes.select("node", *flags, F.inline(closed_paths)))
        .groupBy("node", "next")
        .agg(F.max(F.struct("length", "end")), F.max("closed"), F.max("finished"))
        .toDF("node", "next", "best", "closed", "finished")
        .select("node", "next", "best.*", "closed", "finished")
    )


def _update_labels(labels: DataFrame, candidate_labels: DataFrame) -> DataFrame:
    label = F.struct("hops", "seed")
    return (
        labels.unionByName(candidate_labels, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min(label).alias("best"),
            F.min(F.when(F.isnotnull("changed"), label)).alias("held"),
        )
        .select(
            "node",
            "best.*",
            (~F.col("best").eqNullSafe(F.col("held"))).alias("changed"),
        )
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    successors = jumps.select(F.col("node").alias("next"), F.col("next").alias("after"))
    extendable = jumps.where(F.col("length") < MAX_SHORTCUT)
    doubled = salted_join(extendable, successors, "next", spread_by="node").where(
        "after != node"
    )
    return doubled.select(
        "node", F.col("after").alias("next"), (F.col("length") * 2).alias("length")
    )


def _get_min_neighbours(stars: DataFrame) -> DataFrame:
    return stars.groupBy("high").agg(F.min("low").alias("lowest"))


def _merged(stars: DataFrame) -> DataFrame:
    return stars.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def _large_star(stars: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(stars).withColumnRenamed("high", "low")
    joined = salted_join(stars, min_neighbours, "low", "left", spread_by="high")
    return _merged(
        joined.select(
            "high",
            F.coalesce("lowest", "low").alias("low"),
            F.isnotnull("lowest").alias("moved"),
        )
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(stars, _get_min_neighbours(stars), "high", spread_by="low")
    is_min_neighbour = F.col("low") == F.col("lowest")
    high = F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low"))
    return _merged(
        joined.select(high, "lowest", F.col("moved") | ~is_min_neighbour).toDF(
            "high", "low", "moved"
        )
    )
