"""Links target runs to their source runs, even if a copy was renamed, truncated or lost its start time.

Implements the record linkage model of Fellegi and Sunter (1969). Runs are blocked by experiment name and compared on a
few fields, with match weights learned from known copies. The computation is exact and scales linearly with the number
of runs, even when many have the same values:

* Training needs only the number of agreeing pairs, which is a sum of products of group sizes.
* A value unique to one source run identifies that run, so a target run has at most one such candidate per field.
* All other candidates share only non-unique values with the target run, and are looked up by each combination of
  fields that exceeds the match threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.learning.linear import LinearModel, logistic
from runshift.model import ENTRY_KINDS, Tables
from runshift.operators.entries import ENTRY_FIELDS, to_long_entries, strip_tag_entries
from runshift.operators.experiments import with_experiment_name
from runshift.operators.skew import salted_join
from runshift.policy import RUN_NAME_TAG, TOLERANT, Policy
from runshift.workspace import stage

MATCH_FIELDS = ("start_time", "status", "name", "tags", "params", "metrics")

# Priors for the m- and u-probabilities: a field agrees in 90% of matches and in 1% of non-matches.
PRIOR_KEPT = 0.9
PRIOR_SHARED = 0.01
PRIOR_WEIGHT = 2

_SINGLE_FIELD_SUBSETS = [(field,) for field in MATCH_FIELDS]
_JOIN_KEYS = ["experiment_name", "subset", "key"]


def build_match_fields(
    tables: Tables, entries: DataFrame | None = None, policy: Policy = TOLERANT
) -> DataFrame:
    """Returns run_id, experiment_name and a value or hash per match field, for runs in known experiments.

    Empty fields are null.

    Args:
        entries: Precomputed `to_long_entries` output for the store, if the caller can provide it more cheaply.
        policy: Defines the store's reserved tag names.
    """
    entries = to_long_entries(tables) if entries is None else entries
    is_name = (F.col("kind") == "tag") & (F.col("key") == policy.tag(RUN_NAME_TAG))
    filters = {
        name: (F.col("kind") == kind) & ~is_name for name, kind in ENTRY_KINDS.items()
    }
    filters["name"] = is_name & F.isnotnull("text_value")
    hashes = [
        F.bit_xor(F.when(cond, F.xxhash64(*ENTRY_FIELDS))).alias(field)
        for field, cond in filters.items()
    ]
    entry_hashes = (
        strip_tag_entries(entries, policy.dropped_tags).groupBy("run_id").agg(*hashes)
    )
    runs = with_experiment_name(tables.runs, tables.experiments)
    return runs.join(entry_hashes, "run_id", "left").select(
        "run_id", "experiment_name", *MATCH_FIELDS
    )


def build_labeled_pairs(
    ledger: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Returns per-field agreement flags for ledger pairs whose runs both exist and share an experiment name."""
    ledger_pairs = ledger.select(
        F.col("target_run_id").alias("run_id"), "source_run_id", "copied_at"
    ).distinct()
    return _compare_pairs(ledger_pairs, sources, targets)


def fit_linkage_model(
    pairs: DataFrame, sources: DataFrame, targets: DataFrame
) -> LinearModel:
    """Fits the log odds of a match as a linear function of the per-field agreement flags.

    Matches come from `build_labeled_pairs`. Every other source run in a known copy's experiment is a non-match.
    """
    num_matches, *agreement_counts = pairs.agg(
        F.count("*"), *[F.count_if(field) for field in MATCH_FIELDS]
    ).first()
    subsets = [(), *_SINGLE_FIELD_SUBSETS]
    key_counts = (
        _build_lookup_keys(targets.join(pairs, "run_id", "left_semi"), subsets)
        .groupBy(*_JOIN_KEYS)
        .count()
    )
    num_pairs = F.sum(F.col("count").cast("double") * F.col("ties"))
    pair_counts = dict(
        key_counts.join(_build_source_index(sources, subsets), _JOIN_KEYS)
        .groupBy("subset")
        .agg(num_pairs)
        .collect()
    )

    num_non_matches = pair_counts.get(0, 0) - num_matches
    intercept = math.log((num_matches + 1) / (num_non_matches + 1))
    weights = {}
    for index, (field, agreements) in enumerate(
        zip(MATCH_FIELDS, agreement_counts), start=1
    ):
        m_prob = (agreements + PRIOR_WEIGHT * PRIOR_KEPT) / (num_matches + PRIOR_WEIGHT)
        u_prob = (
            pair_counts.get(index, 0) - agreements + PRIOR_WEIGHT * PRIOR_SHARED
        ) / (num_non_matches + PRIOR_WEIGHT)
        u_prob = min(u_prob, m_prob)
        disagreement_weight = math.log((1 - m_prob) / (1 - u_prob))
        intercept += disagreement_weight
        weights[field] = math.log(m_prob / u_prob) - disagreement_weight
    return LinearModel(intercept, weights)


def link_runs(model: LinearModel, sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Returns run_id, the best-matching source_run_id and a `score` from 0 to 1 for each likely copy in the target.

    If several sources agree on the same fields, the score is divided among them and the smallest id is returned.
    """
    source_index = stage(_build_source_index(sources, _SINGLE_FIELD_SUBSETS))
    unique_value_pairs = _lookup_candidates(
        targets, _SINGLE_FIELD_SUBSETS, source_index.where("ties = 1")
    ).select("run_id", "source_run_id", "ties")
    by_unique_value = _compare_pairs(
        unique_value_pairs.distinct(), sources, targets
    ).withColumn("log_odds", model.apply())

    match_subsets = _select_match_subsets(model)
    masked_sources, masked_targets = [
        stage(_mask_unmatched_fields(df, source_index.where("ties > 1")))
        for df in (sources, targets)
    ]
    by_common_values = _lookup_candidates(
        masked_targets,
        list(match_subsets),
        _build_source_index(masked_sources, list(match_subsets)),
    ).withColumn(
        "log_odds", F.get(F.lit(list(match_subsets.values())), F.col("subset"))
    )

    candidates = by_unique_value.unionByName(
        by_common_values, allowMissingColumns=True
    ).where("log_odds > 0")
    score = (logistic(F.col("log_odds")) / F.col("ties")).alias("score")
    best = F.min(F.struct(-F.col("log_odds"), "source_run_id", score))
    return (
        candidates.groupBy("run_id")
        .agg(best.alias("best"))
        .select("run_id", "best.source_run_id", "best.score")
    )


def _select_match_subsets(model: LinearModel) -> dict[tuple[str, ...], float]:
    """Maps field subsets to their match log odds, keeping the full set and all subsets with positive log odds."""
    subsets = [
        subset
        for size in range(1, len(MATCH_FIELDS) + 1)
        for subset in combinations(MATCH_FIELDS, size)
    ]
    log_odds = {
        subset: float(model.intercept + sum(model.weights[field] for field in subset))
        for subset in subsets
    }
    return {
        subset: logit
        for subset, logit in log_odds.items()
        if logit > 0 or subset == MATCH_FIELDS
    }


def _compare_pairs(
    pairs: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Keeps the (run_id, source_run_id) pairs that share an experiment name and adds an agreement flag per field."""
    fields = F.struct("experiment_name", *MATCH_FIELDS)
    source_fields = sources.select(
        F.col("run_id").alias("source_run_id"), fields.alias("source")
    )
    return (
        salted_join(pairs, source_fields, "source_run_id", spread_by="run_id")
        .join(targets.select("run_id", fields.alias("target")), "run_id")
        .where("source.experiment_name = target.experiment_name")
        .select(
            *pairs.columns,
            *[
                F.expr(f"source.{field} = target.{field} IS TRUE").alias(field)
                for field in MATCH_FIELDS
            ],
        )
    )


def _build_source_index(
    sources: DataFrame, subsets: Sequence[Sequence[str]]
) -> DataFrame:
    """Returns the smallest source_run_id and the run count (`ties`) per experiment name, field subset and key."""
    keys = _build_lookup_keys(sources, subsets)
    return keys.groupBy(*_JOIN_KEYS).agg(
        F.min("run_id").alias("source_run_id"), F.count("*").alias("ties")
    )


def _lookup_candidates(
    runs: DataFrame, subsets: Sequence[Sequence[str]], source_index: DataFrame
) -> DataFrame:
    return salted_join(
        _build_lookup_keys(runs, subsets), source_index, _JOIN_KEYS, spread_by="run_id"
    )


def _mask_unmatched_fields(runs: DataFrame, source_index: DataFrame) -> DataFrame:
    """Replaces each field with its hash if the value is in the single-field `source_index`, and with null otherwise."""
    fields = [
        F.max(F.when(F.col("subset") == index, F.col("key"))).alias(field)
        for index, field in enumerate(MATCH_FIELDS)
    ]
    return (
        _lookup_candidates(runs, _SINGLE_FIELD_SUBSETS, source_index)
        .groupBy("run_id", "experiment_name")
        .agg(*fields)
    )


def _build_lookup_keys(runs: DataFrame, subsets: Sequence[Sequence[str]]) -> DataFrame:
    """Returns one row per run and field subset without nulls, with the subset's index and a hash of its values."""
    bits = {field: 1 << index for index, field in enumerate(MATCH_FIELDS)}
    masks = F.lit([sum(bits[field] for field in subset) for subset in subsets])
    membership = {
        field: F.col("mask").bitwiseAND(bit) != 0 for field, bit in bits.items()
    }
    all_non_null = reduce(
        and_,
        [~in_subset | F.isnotnull(field) for field, in_subset in membership.items()],
    )
    key = F.xxhash64(
        *[F.when(in_subset, F.col(field)) for field, in_subset in membership.items()]
    )
    exploded = runs.select("*", F.posexplode(masks).alias("subset", "mask")).where(
        all_non_null
    )
    return exploded.select("run_id", "experiment_name", "subset", key.alias("key"))
