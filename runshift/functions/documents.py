"""Column expressions for run documents, which store the full state of a run as one JSON line.

{"info": {run columns}, "data": {"tags": {KEY: string}, "params": {KEY: string}, "metrics": {KEY: number}}}
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from runshift.model import DOUBLE, ENTRY_KINDS, RUN_COLUMNS, SCHEMAS, TEXT, struct_of

DOCUMENT_SCHEMA = struct_of(
    info=SCHEMAS["runs"],
    data=struct_of(
        tags=MapType(TEXT, TEXT),
        params=MapType(TEXT, TEXT),
        metrics=MapType(TEXT, DOUBLE),
    ),
)

# String encodings of the non-finite floats, which JSON cannot represent as numbers.
NON_FINITE = ("NaN", "Infinity", "-Infinity")


def serialize_document() -> Column:
    """Serializes a nested run as one JSON line. Null tag values are preserved as JSON null."""
    data = F.struct(*[F.map_from_entries(name).alias(name) for name in ENTRY_KINDS])
    return F.to_json(F.struct(F.struct(*RUN_COLUMNS).alias("info"), data.alias("data")))


def parse_document(body: Column) -> Column:
    """Parses `body` using `DOCUMENT_SCHEMA`. The result is only reliable if `body` passes `is_well_formed`."""
    return F.from_json(body, DOCUMENT_SCHEMA)


def matches_serialized_document(body: Column, document: Column) -> Column:
    """Checks whether `body` equals the `serialize_document` output for `document`; a fast path for `is_well_formed`."""
    key_arrays = [F.map_keys(document["data"][name]) for name in ENTRY_KINDS]
    checks = [
        F.to_json(document) == body,
        *[F.size(F.array_distinct(keys)) == F.size(keys) for keys in key_arrays],
    ]
    return F.coalesce(reduce(and_, checks), F.lit(False))


def is_blank(body: Column) -> Column:
    """Checks whether `body` is null or contains only spaces, tabs and line breaks."""
    return body.isNull() | ~body.rlike(r"[^ \t\r\n]")


def is_well_formed(body: Column) -> Column:
    """Checks whether `body` is exactly one JSON object whose known fields are null or match their schema types.

    `from_json` is too lenient: it coerces any value into a string field and ignores trailing content. Instead, the body
    is wrapped in an array with its own hash appended as a sentinel, then parsed as a variant. The sentinel is the
    second element only if the body is a single complete JSON value.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped_variant = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    )

    def is_valid(parsed: Column) -> Column:
        expected_types = {".info": "OBJECT", ".data": "OBJECT"}
        expected_types |= {
            f".info.{field.name}": field.dataType.simpleString().upper()
            for field in SCHEMAS["runs"]
        }
        checks = [
            F.try_variant_get(parsed, "$[1]", "string") == sentinel,
            body.rlike(r"^[ \t\r\n]*\{"),
            *[
                _is_null_or_type(_get_variant_field(parsed, path), dtype)
                for path, dtype in expected_types.items()
            ],
            _all_values_match(_get_variant_field(parsed, ".data.tags"), _is_text),
            _all_values_match(_get_variant_field(parsed, ".data.params"), _is_text),
            _all_values_match(_get_variant_field(parsed, ".data.metrics"), _is_number),
        ]
        return F.coalesce(reduce(and_, checks), F.lit(False))

    # Bind the variant to a lambda variable so the optimizer does not re-parse the JSON for every check.
    return F.exists(F.array(wrapped_variant), is_valid)


def _get_variant_field(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, f"$[0]{path}", "variant")


def _is_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _variant_to_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def _is_null_or_type(value: Column, dtype: str) -> Column:
    return _is_null(value) | (
        _variant_to_map(value).isNotNull()
        if dtype == "OBJECT"
        else F.schema_of_variant(value) == dtype
    )


def _all_values_match(value: Column, predicate: Callable[[Column], Column]) -> Column:
    return _is_null(value) | F.forall(F.map_values(_variant_to_map(value)), predicate)


def _is_text(value: Column) -> Column:
    return _is_null_or_type(value, "STRING")


def _is_number(value: Column) -> Column:
    is_numeric = F.schema_of_variant(value).rlike("^(VOID|BIGINT|DOUBLE|DECIMAL)")
    return (
        is_numeric
        | _is_null(value)
        | F.try_variant_get(value, "$", "string").isin(*NON_FINITE)
    )
