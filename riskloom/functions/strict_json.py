"""Strict parsing of JSON objects.

``from_json`` reads 5 and "5" as the same string and ignores content after the first value.
To preserve JSON types, every string (key or value) is prefixed with a marker before parsing.
To detect trailing content, the input is wrapped in an array and followed by a sentinel object
with an unmarked key. The sentinel is the second element only if the input is a single value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = "~"
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse(text: Column, fields: Iterable[str]) -> Column:
    """Parse the given top-level JSON fields into a struct for ``is_object`` and ``field``."""
    marked_json = F.regexp_replace(
        text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1'
    )
    wrapped_json = F.concat(F.lit('{"items":['), marked_json, F.lit(',{"end":true}]}'))
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}` string" for name in fields)
    schema = f"items array<struct<{fields_ddl}, end boolean>>, damage string"
    return F.from_json(wrapped_json, schema, _JSON_OPTIONS)


def is_object(parsed: Column) -> Column:
    """Return whether the input was exactly one valid JSON object."""
    payload, sentinel = (F.get(parsed["items"], index) for index in (0, 1))
    return parsed["damage"].isNull() & payload.isNotNull() & sentinel["end"].isNotNull()


def field(parsed: Column, name: str) -> Column:
    """Extract a field for ``as_*``; null if missing or JSON null. The last duplicate key wins."""
    return F.get(parsed["items"], 0)[_STRING_MARKER + name]


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def as_code(value: Column, allowed: Iterable[str]) -> Column:
    """Return the value of a JSON string if it is in ``allowed``, otherwise null."""
    return F.when(
        value.isin([_STRING_MARKER + code for code in allowed]), as_string(value)
    )


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return value.try_cast("double")


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return F.when(value.isin("true", "false"), value == "true")


def as_strings(value: Column) -> Column:
    """Return the elements of a JSON array if they are all strings, otherwise null."""
    string_pattern = rf'\s*+"{_STRING_TAIL_PATTERN}\s*+'
    is_string_array = value.rlike(rf"\A\[(?:{string_pattern},?)*+\s*\]")
    return F.when(
        is_string_array, F.from_json(_strip_string_markers(value), "array<string>")
    )


def as_text(value: Column) -> Column:
    """Return the value of a JSON string, or the serialized JSON for any other type."""
    return F.coalesce(as_string(value), _strip_string_markers(value))


def _strip_string_markers(marked_json: Column) -> Column:
    return F.regexp_replace(
        marked_json, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1'
    )
