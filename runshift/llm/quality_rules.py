"""Heuristic quality rules, applied as a cascade that short-circuits on a document's first failure.

Each rule is first profiled on a sample to estimate its cost and selectivity. The rules then run in descending order of
rejections per second, each only on the documents that passed all earlier rules. The order never affects which
documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.frames import (
    chunks,
    doc_id,
    map_texts,
    decode_texts,
    sum_arrays,
    text_bytes,
)
from runshift.llm.text_measures import TextMetrics

_SAMPLE_ROWS_PER_TASK = 500


@dataclass(frozen=True)
class Rule:
    """A named quality rule. `rejects` returns a boolean mask of the texts in a chunk that fail it."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


# Thresholds follow the filters of Rae et al. (2021), excluding the language-specific ones.
RULES = (
    Rule("too_short", lambda text: text.n_words < 50),
    Rule("repeated_words", lambda text: 100 * text.n_repeat_words > 50 * text.n_words),
    Rule(
        "odd_word_length",
        lambda text: (text.word_chars < 3 * text.n_words)
        | (text.word_chars > 10 * text.n_words),
    ),
    Rule("many_symbols", lambda text: text.n_symbols > 0.1 * text.n_words),
    Rule("few_letters", lambda text: text.n_lettered_words < 0.8 * text.n_words),
    Rule("mostly_capitals", lambda text: text.n_capital_words > 0.5 * text.n_words),
    Rule("repeated_lines", lambda text: text.dup_line_chars > 0.3 * text.n_chars),
    Rule(
        "mostly_bullets",
        lambda text: text.count(r"(?:^|\n)[ \t]*[-*•‣◦][^\n]*") > 0.9 * text.n_lines,
    ),
    Rule(
        "trailing_ellipses",
        lambda text: text.count(r"(?m)(?:\.\.\.|…)[ \t\r]*$") > 0.3 * text.n_lines,
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's estimated cost (CPU seconds per document) and selectivity (fraction of documents rejected)."""

    rule: Rule
    cost: float
    selectivity: float

    @property
    def rejections_per_second(self) -> float:
        return self.selectivity / self.cost if self.cost else 0.0


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> list[RuleEstimate]:
    """Profile the rules on about `sample_rows` rows and return their estimates by descending rejections per second.

    Ties are broken by lower cost, then by input order. `measures` names the metrics that are computed for every
    document anyway, so they are excluded from each rule's cost.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in chunks(batches):
            metrics = _compute_measures(chunk, measures)
            results = []
            for rule in rules:
                metrics_copy = metrics.where(np.ones(len(metrics), bool))
                start_time = time.thread_time()
                n_rejected = rule.rejects(metrics_copy).sum()
                results.append(
                    [time.thread_time() - start_time, n_rejected, len(metrics_copy)]
                )
            yield np.reshape(results, (len(rules), 3))

    texts = docs.select(text_bytes())
    sample = texts.sample(min(sample_rows / max(texts.count(), 1), 1.0), seed=0)
    # Consolidate the sample, since timing a few rows at a time would only measure per-call overhead.
    repartitioned = sample.repartition(sample_rows // _SAMPLE_ROWS_PER_TASK + 1)
    estimates = [
        RuleEstimate(rule, seconds / max(n_rows, 1), n_rejected / max(n_rows, 1))
        for rule, (seconds, n_rejected, n_rows) in zip(
            rules, sum_arrays(repartitioned, profile_rules, (len(rules), 3)).tolist()
        )
    ]
    return sorted(
        estimates, key=lambda estimate: (-estimate.rejections_per_second, estimate.cost)
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Evaluate the quality rules on each document.

    If a text fails several rules, the first in cascade order is reported, which may differ between runs. All metrics
    are zero for a null or empty text, so it fails as too short. Duplicate rows get the same result.

    Returns:
        One row per input row: `doc_id`, the `TextMetrics` values named in `measures`, the `failed_rule` if any, and
        whether the row is `kept`.
    """
    cascade = [
        estimate.rule for estimate in plan_cascade(docs, rules, measures, sample_rows)
    ]

    def evaluate_chunk(chunk: pa.RecordBatch) -> list:
        metrics = remaining = _compute_measures(chunk, measures)
        row_indices = np.arange(len(metrics))
        failed_rules = np.full(len(metrics), None)
        for rule in cascade:
            if len(row_indices) and (rejected := rule.rejects(remaining)).any():
                failed_rules[row_indices[rejected]] = rule.name
                row_indices = row_indices[~rejected]
                remaining = remaining.where(~rejected)
        return [
            chunk["doc_id"],
            *(getattr(metrics, name) for name in measures),
            failed_rules,
        ]

    schema = ", ".join(
        ["doc_id long", *(f"{name} long" for name in measures), "failed_rule string"]
    )
    return map_texts(
        docs.select(doc_id(), text_bytes()), evaluate_chunk, schema
    ).withColumn("kept", F.isnull("failed_rule"))


def _compute_measures(chunk: pa.RecordBatch, measures: Sequence[str]) -> TextMetrics:
    metrics = TextMetrics(pa.array(decode_texts(chunk), pa.string()))
    for name in measures:
        getattr(metrics, name)
    return metrics
