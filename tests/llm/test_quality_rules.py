import random
import re
import time
from collections import Counter

import numpy as np

from runshift.llm.quality_rules import RULES, Rule, apply_rules, plan_cascade
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import assert_rows_equal

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = [*"ab  \n\n\t\r\x0b\x0c\x1c\xa0é😀#|<", "a b c "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    rows = [
        *enumerate([*texts, "x x x x", TextGenerator(1).text(300_000)]),
        *EDGE_CASE_ROWS,
    ]
    result = apply_rules(documents(spark, rows), measures=METRIC_COLUMNS)
    assert_rows_equal(
        result.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *compute_reference_metrics(text or "")) for doc_id, text in rows],
    )
    assert not result.where("n_words < 50 AND kept").collect()


def test_each_rule_rejects_low_quality_text_and_keeps_prose(spark):
    generator = TextGenerator(2)
    # Synthetic texts, deliberately corrupted to trigger each rule.
    cases = {
        None: generator.prose(20),
        "too_short": generator.text(49),
        "repeated_words": f"{generator.text(10)} " * 9,
        "odd_word_length": " ".join(word * 5 for word in generator.words(80)),
        "many_symbols": "## ".join(generator.words(80)),
        "few_letters": " ".join(
            f"{word} {1000 + index}" for index, word in enumerate(generator.words(80))
        ),
        "mostly_capitals": generator.text(80).upper(),
        "repeated_lines": "\n".join(
            f"{generator.text(2)}\nsubscribe" for _ in range(30)
        ),
        "mostly_bullets": "\n".join(f"- {generator.text(9)}" for _ in range(9)),
        "trailing_ellipses": "...\n".join(generator.text(9) for _ in range(9)),
    }
    assert cases.keys() == {None, *(rule.name for rule in RULES)}
    result = apply_rules(documents(spark, enumerate(cases.values())))
    assert_rows_equal(
        result, [(index, name, name is None) for index, name in enumerate(cases)]
    )


def test_rules_are_ordered_by_rejections_per_cost_and_skip_rejected_rows(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def slow_predicate(batch):
        rows_evaluated.add(len(batch))
        deadline = time.thread_time() + 0.002 * len(batch)
        while time.thread_time() < deadline:
            pass
        return batch.n_chars <= 95

    rules = [
        Rule("never", lambda batch: np.zeros(len(batch), bool)),
        Rule("slow", slow_predicate),
    ]
    rules.append(Rule("quick", lambda batch: batch.n_chars <= 80))
    docs = documents(spark, [(length, "x" * length) for length in range(1, 101)])
    plan = plan_cascade(docs, rules, measures=["n_chars"])
    assert [(step.rule.name, step.selectivity) for step in plan] == [
        ("quick", 0.8),
        ("slow", 0.95),
        ("never", 0),
    ]

    result = apply_rules(docs, rules, measures=["n_chars"])
    rows_evaluated.value = 0
    assert Counter(row.failed_rule for row in result.collect()) == {
        "quick": 80,
        "slow": 15,
        None: 5,
    }
    assert rows_evaluated.value == 20


def test_empty_table(spark):
    assert apply_rules(documents(spark, []), measures=METRIC_COLUMNS).collect() == []
