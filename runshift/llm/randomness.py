"""Statistical randomness tests, as native Spark expressions, that distinguish generated keys from words and names.

The null hypothesis is that a token was drawn uniformly from its encoding's alphabet. It is rejected for words,
identifiers and counters; any other token is a likely key. The error to control is therefore rejecting a real key, and
the Benjamini-Hochberg procedure bounds that false discovery rate. It runs separately for each length bucket, because
the tests have far less power on short tokens and because keys come in a few typical lengths.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runshift.llm.expressions import let

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Regex and alphabet for each encoding. The first match is used; single-case encodings are tested in uppercase.
ENCODINGS = {
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", string.digits + "ABCDEF"),
    "base32": ("^(?=.*[2-7])([a-z2-7]+|[A-Z2-7]+)$", "234567" + string.ascii_uppercase),
    "base36": (
        "^(?=.*[0-9])([a-z0-9]+|[A-Z0-9]+)$",
        string.digits + string.ascii_uppercase,
    ),
    "base62": ("^[A-Za-z0-9]+$", _BASE62),
    "base64": ("", _BASE62 + "+/"),
}

# P-values are rounded up to discrete log-scale levels to bound the size of their histogram.
LEVELS_PER_DECADE = 16
MAX_LEVEL = 12 * LEVELS_PER_DECADE


def randomness_p_values(token: Column) -> Column:
    """Return a struct of p-values (`symbols`, `classes`, `runs`, `serial`) for a token of two or more characters.

    `symbols` and `classes` are chi-squared uniformity tests over the alphabet and over character classes (digits,
    uppercase and other). `runs` tests runs above and below the alphabet's midpoint, and `serial` tests the correlation
    between adjacent characters.
    """
    detected_alphabet = F.coalesce(
        *[
            F.when(token.rlike(pattern), alphabet)
            for pattern, alphabet in ENCODINGS.values()
        ]
    )

    def run_tests(alphabet: Column) -> Column:
        normalized = F.when(
            F.length(alphabet) < len(_BASE62), F.upper(token)
        ).otherwise(F.translate(token, "-_", "+/"))
        values = F.transform(
            F.regexp_extract_all(normalized, F.lit("."), 0),
            lambda char: F.position(char, alphabet) - 1,
        )
        return let(
            values, lambda bound_values: _compute_p_values(bound_values, alphabet)
        )

    return let(detected_alphabet, run_tests)


def surprisal_level(token: Column) -> Column:
    """Return the Bonferroni-corrected p-value of the tests as a discrete level.

    A p-value of 1 is level 0, and each tenfold decrease adds `LEVELS_PER_DECADE`, up to `MAX_LEVEL`.
    """
    min_p_value = let(
        randomness_p_values(token),
        lambda tests: F.least(tests.symbols, tests.classes, tests.runs, tests.serial),
    )
    p_value = F.least(F.greatest(4 * min_p_value, F.lit(1e-300)), F.lit(1.0))
    return F.least(F.floor(-LEVELS_PER_DECADE * F.log10(p_value)), F.lit(MAX_LEVEL))


def length_bucket(token: Column) -> Column:
    """Return the token's length bucket. There are two buckets per doubling of the length, so at most 62."""
    return F.floor(2 * F.log2(F.length(token)))


def compute_rejection_levels(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Map each `length_bucket` of the `token` column to the minimum `surprisal_level` that is rejected as non-random.

    All tokens are included in the calculation. Buckets with no rejections are omitted.
    """
    token = F.col("token")
    histogram = tokens.groupBy(
        length_bucket(token).alias("class"), surprisal_level(token).alias("level")
    ).count()
    bucket_window = Window.partitionBy("class")
    rank_fraction = F.sum("count").over(bucket_window.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(bucket_window)
    rejected = histogram.withColumn(
        "bound", false_discovery_rate * rank_fraction
    ).where(F.pow(10.0, -F.col("level") / LEVELS_PER_DECADE) <= F.col("bound"))
    return dict(rejected.groupBy("class").agg(F.min("level")).collect())


def looks_random(token: Column, rejection_levels: Mapping[int, int]) -> Column:
    """Return whether a token's surprisal level is below its corpus threshold from `compute_rejection_levels`."""
    thresholds = F.lit(
        [rejection_levels.get(bucket, MAX_LEVEL + 1) for bucket in range(63)]
    )
    return surprisal_level(token) < thresholds[length_bucket(token)]


def _compute_p_values(values: Column, alphabet: Column) -> Column:
    length, base = F.size(values), F.length(alphabet)
    midpoint = (base - 1) / 2

    def count_if(predicate) -> Column:
        return F.size(F.filter(values, predicate)).cast("double")

    def chi_squared_term(observed: Column, width: Column | int) -> Column:
        return F.coalesce(
            F.try_divide(
                F.pow(observed - length / base * width, 2), length / base * width
            ),
            F.lit(0.0),
        )

    symbol_statistic = F.aggregate(
        F.sequence(F.lit(0), base - 1),
        F.lit(0.0),
        lambda acc, symbol: acc
        + chi_squared_term(count_if(lambda value: value == symbol), 1),
    )
    digits_end = F.instr(alphabet, "A") - 1
    upper_end = F.least(base, digits_end + 26)
    class_statistic = (
        chi_squared_term(count_if(lambda value: value < digits_end), digits_end)
        + chi_squared_term(
            count_if(lambda value: (value >= digits_end) & (value < upper_end)),
            upper_end - digits_end,
        )
        + chi_squared_term(count_if(lambda value: value >= upper_end), base - upper_end)
    )

    def lag1_z_score(term_fn) -> Column:
        products = F.zip_with(
            F.slice(values, 1, length - 1),
            F.slice(values, 2, length - 1),
            lambda a, b: (a - midpoint) * (b - midpoint),
        )
        return F.aggregate(
            products, F.lit(0.0), lambda acc, product: acc + term_fn(product)
        ) / F.sqrt(length - 1)

    variance = (base * base - 1) / 12
    return F.struct(
        _chi_squared_tail(symbol_statistic, base - 1).alias("symbols"),
        _chi_squared_tail(
            class_statistic, F.when(base > upper_end, 2).otherwise(1)
        ).alias("classes"),
        (2 * _normal_tail(F.abs(lag1_z_score(F.signum)))).alias("runs"),
        (
            2 * _normal_tail(F.abs(lag1_z_score(lambda product: product / variance)))
        ).alias("serial"),
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper-tail probability using the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability.

    Uses the formula and constants of Börjesson and Sundberg; the relative error is under 0.3%.
    """

    def upper_tail(z: Column) -> Column:
        probability = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, probability).otherwise(1 - probability)

    return let(z_score, upper_tail)
