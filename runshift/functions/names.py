"""Column expressions for names, such as experiment and error names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Normalizes a name to Unicode NFC, trims surrounding spaces and applies locale-independent lowercasing.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """
    return F.pandas_udf(
        lambda names: names.str.normalize("NFC").str.strip(" ").str.lower(), "string"
    )(name)


def lower_case(text: Column) -> Column:
    """Lowercases like Spark's `lower`, with an ASCII fast path that avoids loading case tables (seconds per JVM)."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))
