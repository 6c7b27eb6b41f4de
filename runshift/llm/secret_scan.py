"""Detect and redact credentials using only native Spark expressions.

Three regex patterns match known secret formats. Any other long token is flagged if the `randomness` tests cannot
distinguish it from a generated key. The test thresholds need one aggregation over the corpus; the scan has no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.llm.expressions import find_all, let, running
from runshift.llm.frames import doc_id
from runshift.llm.randomness import looks_random, compute_rejection_levels

# Regex for each span kind. The order breaks ties between spans with the same start offset.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "random": r"(?<![\w+/-])[\w+/-]{20,}",
}
KINDS = list(PATTERNS)
MIN_ASSIGNED_LENGTH = 12


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return the `doc_id` and detected secret `spans` for each row.

    Each span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are sorted by start and then kind,
    and spans of different kinds may overlap. An assignment span covers both name and value. Null or empty text has no
    spans. Duplicate rows each count towards the thresholds.

    Args:
        false_discovery_rate: Upper bound on the fraction of truly random tokens among those rejected as non-random.
    """
    return docs.select(
        doc_id(), _find_secret_spans(docs, false_discovery_rate).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace each merged secret span in `text` with `marker`. All other data, including null text, is unchanged."""
    text = F.col("text")
    spans = _find_secret_spans(docs, false_discovery_rate)
    return docs.withColumn(
        "text",
        let(
            spans,
            lambda found: F.when(
                F.size(found) > 0, _replace_spans(text, found, marker)
            ).otherwise(text),
        ),
    )


def _find_secret_spans(docs: DataFrame, false_discovery_rate: float) -> Column:
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = docs.select(
        F.explode(F.regexp_extract_all(text, F.lit(PATTERNS["random"]), 0)).alias(
            "token"
        )
    )
    rejection_levels = compute_rejection_levels(tokens, false_discovery_rate)
    validators = {
        "assign": lambda match: F.length(
            F.regexp_extract(match.value, PATTERNS["assign"], 2)
        )
        >= MIN_ASSIGNED_LENGTH,
        "random": lambda match: looks_random(match.value, rejection_levels),
    }

    def find_spans(kind: str) -> Column:
        matches = find_all(text, PATTERNS[kind])
        rank = F.lit(KINDS.index(kind)).alias("rank")
        return F.transform(
            F.filter(matches, validators[kind]) if kind in validators else matches,
            lambda match: F.struct(
                match.start.alias("start"), rank, match.end.alias("end")
            ),
        )

    return F.transform(
        F.sort_array(F.concat(*map(find_spans, KINDS))),
        lambda span: F.struct(
            F.lit(KINDS)[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans with `marker`, slicing the text as UTF-32 for constant-time access by offset."""

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), segment), "UTF-32"
            )

        def redact_span(span: Column, index: Column) -> Column:
            cursor = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                (index == 0) | (span.start > cursor),
                F.concat(slice_text(cursor, span.start), F.lit(marker)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    running_max_ends = running(F.transform(spans, lambda span: span.end), F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(running_max_ends, lambda max_ends: redact(utf32, max_ends)),
    )
