"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import base64
import math
import random
import re
import string
from collections import Counter
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from runshift.llm.randomness import (
    LEVELS_PER_DECADE,
    randomness_p_values,
    length_bucket,
    compute_rejection_levels,
    surprisal_level,
)
from runshift.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    TextGenerator,
    documents,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
NON_SECRET_STRINGS = [
    "internationalizations",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "AbstractSingletonProxyFactoryBean",
    "the_longest_variable_name_so_far",
    "/usr/local/share/documentation",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZghijklmnopqrstuvwxyz0123456789",
    "Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7",
    "-" * 70,
]


def find_regex_spans(text):
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_keys(count):
    rng = random.Random(1)
    return [
        base64.b64encode(rng.randbytes(rng.choice([18, 24, 30, 48]))).decode()
        for _ in range(count)
    ]


def test_pattern_spans_match_reference_regexes(spark):
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "Passwd",
        *"\"':= \n😀é",
        " = ",
        "AKIA",
        "0123456",
        "abcdef01",
        "XYZ7XYZ",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        "token: secret: abcdefghijklmnop",
        "AKIA" + "1" * 13,
        "AKIA" + "1" * 16,
        "é 0123456789abcdef" * 20_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = scan_secrets(documents(spark, rows))
    pattern_spans_df = result.select(
        "doc_id", F.filter("spans", lambda span: span.kind != "random")
    )
    assert_rows_equal(
        pattern_spans_df, [(doc_id, find_regex_spans(text)) for doc_id, text in rows]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_detects_random_tokens_and_ignores_non_secrets(spark):
    keys = generate_fake_keys(200)
    tokens = [*keys, *NON_SECRET_STRINGS * 25]
    result = scan_secrets(
        documents(
            spark, [(index, f"see {token} here") for index, token in enumerate(tokens)]
        )
    )
    flagged_ids = {
        row.doc_id
        for row in result.collect()
        if ("random", 4, 4 + len(tokens[row.doc_id])) in row.spans
    }
    assert max(flagged_ids) < len(keys)
    assert len(flagged_ids) >= 0.93 * len(keys)


def test_randomness_p_values_match_reference_formulas(spark):
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    token = "Zq7hhT0aPbx9LmWWc3kkYe5Rzd"
    centered = [alphabet.index(char) - 30.5 for char in token]
    length = len(token)
    normal_cdf = NormalDist().cdf
    lag_products = [left * right for left, right in zip(centered, centered[1:])]
    symbol_chi2 = sum(
        (token.count(char) - length / 62) ** 2 / (length / 62) for char in alphabet
    )
    class_sizes = {str.isdigit: 10, str.isupper: 26, str.islower: 26}
    class_counts = [
        (sum(map(predicate, token)), length * size / 62)
        for predicate, size in class_sizes.items()
    ]
    expected = (
        normal_cdf(-((symbol_chi2 / 61) ** (1 / 3) - 1 + 2 / 549) / (2 / 549) ** 0.5),
        math.exp(
            -sum((observed - mean) ** 2 / mean for observed, mean in class_counts) / 2
        ),
        2
        * normal_cdf(
            -abs(sum(math.copysign(1, product) for product in lag_products))
            / (length - 1) ** 0.5
        ),
        2
        * normal_cdf(
            -abs(sum(lag_products)) / ((62**2 - 1) / 12) / (length - 1) ** 0.5
        ),
    )
    [[actual]] = (
        make_df(spark, "token string", [(token,)])
        .select(randomness_p_values(F.col("token")))
        .collect()
    )
    assert tuple(actual) == pytest.approx(expected, abs=0.02)


def test_thresholds_match_benjamini_hochberg_per_length_bucket(spark):
    tokens_df = make_df(
        spark,
        "token string",
        [(token,) for token in [*generate_fake_keys(150), *NON_SECRET_STRINGS * 3]],
    )
    scored = tokens_df.select(
        length_bucket(F.col("token")), surprisal_level(F.col("token"))
    ).collect()
    expected = {}
    for bucket, size in Counter(bucket for bucket, _ in scored).items():
        for rank, level in enumerate(
            sorted(
                (level for token_bucket, level in scored if token_bucket == bucket),
                reverse=True,
            ),
            1,
        ):
            if 10 ** (-level / LEVELS_PER_DECADE) <= 0.2 * rank / size:
                expected[bucket] = level
    assert compute_rejection_levels(tokens_df, 0.2) == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    prose = TextGenerator(1).prose(3_000)
    cases = [
        (f'😀 token = "{key}" é', '😀 [REDACTED]" é'),
        (f"{key}\ufeff and {key}", "[REDACTED]\ufeff and [REDACTED]"),
        (f"{prose} {key} " * 5, f"{prose} [REDACTED] " * 5),
    ]
    result = redact_secrets(
        documents(
            spark,
            [
                *((index, text) for index, (text, _) in enumerate(cases)),
                *EDGE_CASE_ROWS,
            ],
        )
    )
    expected = [
        *((index, text) for index, (_, text) in enumerate(cases)),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        result,
        [(*row, None, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
