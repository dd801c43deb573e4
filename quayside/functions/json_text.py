"""Strict parsing of JSON documents stored as strings.

Nested values are first extracted as JSON strings and then parsed individually, so a schema mismatch
affects only that value. With a single nested schema, Spark would drop the entire enclosing array or map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, when, zip_with

# By default, Spark drops null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

_STRICT_OPTIONS_SQL = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_OBJECT_TYPE = "map<string, variant>"


def parse_json_fields(text: str, schema: str) -> Column:
    """Parse the fields in `schema` from a JSON object.

    Non-string values in fields declared as strings are returned as compact JSON.
    """
    return expr(f"from_json({text}, '{schema}', {_STRICT_OPTIONS_SQL})")


def parse_json_fields_strict(text: str, schema: str) -> Column:
    """Like `parse_json_fields`, but return null unless `text` is exactly one valid JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect this, the text is
    first wrapped in an array that ends with its own hash as a sentinel. The sentinel parses as the second
    element only if the text is not truncated and has no trailing content.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped = f"""'[' || {text} || ',{{"seal":' || {sentinel} || '}}]'"""
    parsed_sentinel = f"get(from_json({wrapped}, 'array<struct<seal: string>>', {_STRICT_OPTIONS_SQL}), 1).seal"
    return parse_json_fields(
        f"IF({parsed_sentinel} = {sentinel}, {text}, NULL)", schema
    )


def nullify_stringified_elements(elements: Column, document: str, field: str) -> Column:
    """Replace stringified objects with null in `elements`, the array parsed from the document's `field`.

    `parse_json_fields` returns the same text for an object and its stringified form, so the document is
    parsed again to distinguish them.
    """
    mask = expr(
        f"transform({_nested_objects_sql(document, field, f'array<{_OBJECT_TYPE}>')}, part -> part IS NULL)"
    )
    return zip_with(
        elements,
        coalesce(mask, array()),
        lambda text, masked: when(masked, None).otherwise(text),
    )


def nullify_stringified_values(value_map: str, document: str, field: str) -> Column:
    """Like `nullify_stringified_elements`, but for the values of the map parsed from `field`."""
    objects = _nested_objects_sql(document, field, f"map<string, {_OBJECT_TYPE}>")
    masked_map = f"map_zip_with({value_map}, {objects}, (name, text, part) -> IF(part IS NULL, NULL, text))"
    return expr(f"coalesce({masked_map}, {value_map})")


def _nested_objects_sql(document: str, field: str, container_type: str) -> str:
    """Build SQL to extract the objects in `field`. Null if the document has no escapes, as stringifying needs them."""
    objects = (
        f"try_variant_get(try_parse_json({document}), '$.{field}', '{container_type}')"
    )
    return f"IF(contains({document}, chr(92)), {objects}, NULL)"
