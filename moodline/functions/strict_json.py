"""Type-safe field extraction from untrusted JSON.

`from_json` alone cannot distinguish the string "5" from the number 5, or a type mismatch from
malformed JSON. Each record is therefore parsed once with a typed schema, and only the few ambiguous
records are parsed again with a tag prefixed to every string.

Schemas are declared as shapes: `{"id": INTEGER, "user": {"name": STRING}, "tags": [STRING]}`.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions import sql_text
from moodline.functions.arrays import once

INTEGER = "an integer literal within 64 bits"
STRING = "a string"
ANY = "the content of a string, or the JSON text of any other value"

Shape = str | list | dict

# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_BODY = r'(?:[^"\\]++|\\.)*+'

_CORRUPT_RECORD_COLUMN = "_unparsed"
_TAG = "s"
_NO_LIMIT = str(2**31 - 1)

# Regex patterns, quoted as SQL literals.
_STRING_LITERAL_PATTERN = sql_text.string(f'(?s)"({STRING_BODY}"?)')
_TAGGED_STRING_REPLACEMENT = sql_text.string(f'"{_TAG}$1')
_INTEGER_LITERAL_PATTERN = sql_text.string(r"\A-?\d+\z")
_NON_STRING_VALUE_PATTERN = sql_text.string(
    r'(?s)\A(?:\{.*\}|\[.*\]|-?\d[\d.eE+-]*|true|false|"-?Infinity")\z'
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def with_parsed_object(
    df: DataFrame, json_col: str, fields: dict[str, Shape], output_col: str
) -> DataFrame:
    """Parse `fields` from the leading JSON object in `json_col` into the struct `output_col`.

    The struct is null unless the text begins with a strictly valid object; trailing content is
    ignored. A field is null if it is missing or has the wrong type. For duplicate keys, the last
    value is used.
    """
    typed = _parse(
        f"`{json_col}`", {name: _shape_to_ddl(shape) for name, shape in fields.items()}
    )
    is_ambiguous = f"_typed.{_CORRUPT_RECORD_COLUMN} IS NOT NULL OR {_may_be_mistyped('_typed', fields)}"
    fast_path = sql_text.struct({name: f"_typed.`{name}`" for name in fields})
    tagged = f"regexp_replace(`{json_col}`, {_STRING_LITERAL_PATTERN}, {_TAGGED_STRING_REPLACEMENT})"
    fallback = _parse_tagged_value(f"trim(LEADING ' \t\n\r' FROM {tagged})", fields)
    parsed = F.expr(
        f"CASE WHEN {is_ambiguous} THEN {fallback} WHEN _typed IS NOT NULL THEN {fast_path} END"
    )
    return (
        df.withColumn("_typed", F.expr(typed))
        .withColumn(output_col, once(parsed))
        .drop("_typed")
    )


def may_contain_keys(json_text: Column, *keys: str) -> Column:
    """Build a cheap prefilter to skip parsing records that cannot contain any of `keys`.

    There are no false negatives: an ASCII key either appears verbatim or has an escaped character.
    """
    return reduce(
        operator.or_, (json_text.contains(substring) for substring in (*keys, "\\u00"))
    )


def _shape_to_ddl(shape: Shape) -> str:
    if isinstance(shape, dict):
        fields = ", ".join(
            f"`{name}`: {_shape_to_ddl(field)}" for name, field in shape.items()
        )
        return f"struct<{fields}>"
    if isinstance(shape, list):
        return f"array<{_shape_to_ddl(shape[0])}>"
    return "bigint" if shape == INTEGER else "string"


def _from_json(json_expr: str, schema: str) -> str:
    options = ", ".join(
        sql_text.string(part)
        for option in STRICT_JSON_OPTIONS.items()
        for part in option
    )
    return f"from_json({json_expr}, {sql_text.string(schema)}, map({options}))"


def _parse(json_expr: str, types: dict[str, str]) -> str:
    """Build SQL to parse an object, adding `_CORRUPT_RECORD_COLUMN` (null if it matches `types`)."""
    fields = (
        f"`{name}` {dtype}"
        for name, dtype in (types | {_CORRUPT_RECORD_COLUMN: "string"}).items()
    )
    return _from_json(json_expr, ", ".join(fields))


def _may_be_mistyped(value: str, shape: Shape) -> str:
    """Build SQL to check if a parsed string may have been a number, boolean, array or object."""
    if isinstance(shape, dict):
        checks = (
            _may_be_mistyped(f"{value}.`{name}`", field)
            for name, field in shape.items()
        )
        return " OR ".join(checks) or "false"
    if isinstance(shape, list):
        return f"exists({value}, item -> {_may_be_mistyped('item', shape[0])})"
    return f"{value} RLIKE {_NON_STRING_VALUE_PATTERN}" if shape == STRING else "false"


def _parse_tagged_value(raw: str, shape: Shape) -> str:
    """Build SQL to parse a value. All strings are tagged, so the first character gives its type."""

    def if_starts_with(prefix: str, value: str, otherwise: str = "NULL") -> str:
        return f"if(startswith({raw}, '{prefix}'), {value}, {otherwise})"

    if isinstance(shape, dict):
        parsed = _parse(raw, {_TAG + name: "string" for name in shape})
        fields = {
            n: _parse_tagged_value(f"parsed.`{_TAG}{n}`", field)
            for n, field in shape.items()
        }
        validated = f"if(parsed.{_CORRUPT_RECORD_COLUMN} IS NULL, {sql_text.struct(fields)}, NULL)"
        return if_starts_with("{", sql_text.let("parsed", parsed, validated))
    if isinstance(shape, list):
        items = _from_json(raw, "array<string>")
        return if_starts_with(
            "[", f"transform({items}, item -> {_parse_tagged_value('item', shape[0])})"
        )
    if shape == INTEGER:
        return f"if({raw} RLIKE {_INTEGER_LITERAL_PATTERN}, try_cast({raw} AS bigint), NULL)"
    return if_starts_with(_TAG, f"substr({raw}, 2)", "NULL" if shape == STRING else raw)
