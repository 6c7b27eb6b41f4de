"""Fallback parsing for the rare run documents that exceed Spark's JSON parser limits on keys, values or nesting."""

from __future__ import annotations

import json
import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from runshift.functions.documents import DOCUMENT_SCHEMA, NON_FINITE

# The parser allows 50,000 characters per key, 1,000 digits per number (integer, fraction and exponent combined) and
# 1,000 nesting levels. A body below all three thresholds is safely within those limits.
SAFE_BYTES = 40_000
SAFE_DIGITS = 300
SAFE_BRACKETS = 900

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def may_exceed_parser_limits(body: Column) -> Column:
    """Checks whether `body` could exceed any of Spark's JSON parser limits."""
    num_bytes = F.octet_length(body)
    num_brackets = F.regexp_count(body, F.lit(r"[\[{]"))
    may_exceed_depth = (num_bytes >= SAFE_BRACKETS) & (num_brackets >= SAFE_BRACKETS)
    return (
        (num_bytes >= SAFE_BYTES)
        | may_exceed_depth
        | body.rlike(rf"\d{{{SAFE_DIGITS}}}")
    )


def with_long_document_fallback(document: Column, body: Column) -> Column:
    """Returns `document`, falling back to Python parsing when it is null and `body` may exceed Spark's parser limits.

    Only those bodies are sent to the UDF. Malformed bodies still yield null.
    """
    schema = to_arrow_type(DOCUMENT_SCHEMA)

    def parse(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [body and _try_parse_json(body, schema) for body in bodies.to_pylist()],
            schema,
        )

    fallback_body = F.when(
        document.isNull() & may_exceed_parser_limits(body), body.cast("binary")
    )
    return F.coalesce(document, F.arrow_udf(parse, DOCUMENT_SCHEMA)(fallback_body))


def _try_parse_json(body: bytes, schema: pa.StructType) -> dict | None:
    try:
        return _conform_to_type(
            json.loads(
                body.decode(),
                parse_constant=_reject_value,
                object_pairs_hook=_to_unique_key_dict,
            ),
            schema,
        )
    except (ValueError, OverflowError, RecursionError):
        return None


def _reject_value(value: Any) -> None:
    raise ValueError(f"Unexpected {type(value).__name__}")


def _to_unique_key_dict(members: list[tuple[str, Any]]) -> dict:
    return (
        dict(members) if len(dict(members)) == len(members) else _reject_value(members)
    )


def _conform_to_type(value: Any, dtype: pa.DataType) -> Any:
    """Converts a JSON value to `dtype`, dropping unknown fields. Raises `ValueError` on a type mismatch."""
    if value is None:
        return None
    if pa.types.is_struct(dtype) and type(value) is dict:
        return {
            field.name: _conform_to_type(value.get(field.name), field.type)
            for field in dtype
        }
    if pa.types.is_map(dtype) and type(value) is dict:
        return [
            (
                _conform_to_type(key, dtype.key_type),
                _conform_to_type(item, dtype.item_type),
            )
            for key, item in value.items()
        ]
    if pa.types.is_string(dtype) and type(value) is str:
        return value.encode(errors="replace")
    if (
        pa.types.is_integer(dtype)
        and type(value) is int
        and -(1 << 63) <= value < 1 << 63
    ):
        return value
    if pa.types.is_floating(dtype) and (
        type(value) in (int, float) or value in NON_FINITE
    ):
        return float(value)
    return _reject_value(value)
