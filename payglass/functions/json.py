"""Strict JSON parsing. On its own, ``from_json`` ignores trailing content and partially parses malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    equal_null,
    from_json,
    get,
    lit,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value by verifying that the parser reaches an appended sentinel."""
    with_sentinel = concat(lit("["), text, lit(',"end of text"]'))
    return equal_null(
        get(extract_json_fields(with_sentinel, "array<string>"), 1), lit("end of text")
    )


def extract_json_fields(text: Column, schema: str) -> Column:
    """Parse JSON that is already known to be valid. Missing fields and type mismatches yield null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json(text: Column, schema: str) -> Column:
    """Parse the text with ``extract_json_fields``, or return null if it is not entirely valid JSON."""
    return when(is_json(text), extract_json_fields(text, schema))


def parse_json_array(text: Column, element_schema: str) -> Column:
    """Parse a JSON array into structs of ``element_schema``. Elements of other types keep their position."""
    return transform(
        parse_json(text, "array<string>"),
        lambda element: extract_json_fields(element, element_schema),
    )
