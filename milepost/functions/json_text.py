"""Strict JSON parsing and validation for cases where ``from_json`` alone is too lenient."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from milepost.functions.values import bind

# Whitespace and numbers as defined by the JSON grammar.
WHITESPACE = r"[ \t\r\n]*+"
NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
INTEGER = r"\A-?\d+\z"

CORRUPT_RECORD_FIELD = "_unparsed"
STRING_TAG = "s"

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}
_ITEM = f"{NUMBER}{WHITESPACE}"
_NUMBER_ARRAY = rf"\A{WHITESPACE}\[{WHITESPACE}(?:{_ITEM}(?:,{WHITESPACE}{_ITEM})*+)?\]{WHITESPACE}\z"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'


def parse_leading_object(text: Column, fields: Mapping[str, DataType]) -> Column:
    """Parse the given fields from the JSON object at the start of ``text``.

    The struct has an extra field, ``CORRUPT_RECORD_FIELD``, which is non-null if the text is not
    an object or a value does not match its type.
    """
    schema = [StructField(name, data_type) for name, data_type in fields.items()]
    return from_json(
        text,
        StructType([*schema, StructField(CORRUPT_RECORD_FIELD, StringType())]),
        _STRICT_JSON_OPTIONS,
    )


def starts_with_object(text: Column) -> Column:
    """Check whether ``text`` starts with a complete JSON object, ignoring trailing content."""
    valid_result = struct(lit(None).cast("string").alias(CORRUPT_RECORD_FIELD))
    return parse_leading_object(text, {}).eqNullSafe(valid_result)


def parse_single_object(text: Column, fields: Mapping[str, DataType]) -> Column:
    """Parse the given fields if ``text`` is exactly one JSON object; otherwise return null.

    A type mismatch also yields null. Spark's parsers stop after the first value, so to detect
    trailing content the text is wrapped in an array and followed by a random sentinel. The
    sentinel is parsed as the second element only if nothing else follows the object.
    """
    schema = [StructField(name, data_type) for name, data_type in fields.items()]
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL}":true}}]'))
    parsed = from_json(
        wrapped,
        ArrayType(StructType(schema).add(_SENTINEL, "boolean")),
        _STRICT_JSON_OPTIONS,
    )
    return bind(parsed, lambda items: when(get(items, 1)[_SENTINEL], get(items, 0)))


def is_number_array(text: Column) -> Column:
    """Check whether the entire text is a JSON array of numbers, possibly empty."""
    return text.rlike(_NUMBER_ARRAY)


def is_quoted(text: Column, field: str) -> Column:
    """Check whether a field of the object at the start of ``text`` is a JSON string."""
    return (
        schema_of_variant(parse_leading_object(text, {field: VariantType()})[field])
        == "STRING"
    )


def tag_strings(text: Column) -> Column:
    """Prefix every string in the JSON text, including keys, with ``STRING_TAG``.

    Any value can then be safely read as a string, and ``"1"`` is still distinguishable from ``1``.
    """
    return regexp_replace(text, _STRING_LITERAL, f'"{STRING_TAG}$1')


def untagged(value: Column) -> Column:
    """Strip ``STRING_TAG`` from a tagged JSON value, or return null if it was not a JSON string."""
    return when(value.startswith(STRING_TAG), substr(value, lit(len(STRING_TAG) + 1)))


def infer_field_types(text: Column) -> Column:
    """Return ``(field_name, json_kind)`` for each top-level field of the leading JSON object.

    Return null if ``text`` does not start with an object. For duplicate keys, the last is used.
    """
    tagged = tag_strings(text)
    reversed_entries = reverse(
        map_entries(from_json(tagged, "map<string,string>", _STRICT_JSON_OPTIONS))
    )

    def describe_fields(entries: Column) -> Column:
        keys = entries["key"]
        unique_entries = when(
            size(array_distinct(keys)) == size(keys), entries
        ).otherwise(
            F.filter(
                entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
            )
        )
        return transform(
            unique_entries,
            lambda entry: struct(
                untagged(entry["key"]).alias("field_name"),
                _infer_json_type(entry["value"]).alias("json_kind"),
            ),
        )

    return bind(reversed_entries, describe_fields)


def _infer_json_type(tagged_value: Column) -> Column:
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(STRING_TAG), "string")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike(INTEGER), "integer")
        .otherwise("float")
    )
