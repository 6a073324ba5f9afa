"""Strict number and CSV parsing for cases where Spark's built-in readers are too permissive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"

# A quoted or unquoted CSV field. Possessive quantifiers avoid regex stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_CSV_FIELD_PATTERN = rf'{_QUOTED_FIELD_PATTERN}|[^",]*+'


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def decimal_number(text: Column) -> Column:
    """Strictly parse a decimal string with an optional exponent as a double; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Strictly parse a string as a 32-bit integer; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if a quote is unclosed or misplaced."""
    terminated_line = F.concat(line, F.lit(","))
    is_well_formed = terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z")
    return F.when(
        is_well_formed,
        F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )


def split_csv_line_lenient(line: Column) -> Column:
    """Split like ``split_csv_line``, treating quotes as literal unless they enclose a field."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the first line of a CSV record ends inside a quoted field."""
    leading_fields_pattern = rf'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+'
    return line.contains('"') & line.rlike(
        rf'\A{leading_fields_pattern}"(?:[^"]++|"")*+\z'
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field from ``split_csv_line``; null if the result is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def concat_ws_or_default(separator: str, columns: list[Column], default: str) -> Column:
    """Concatenate non-null values with ``separator``, or return ``default`` for an empty result.

    A regex replacement evaluates the columns once; a check for emptiness would do so twice.
    """
    return F.regexp_replace(F.concat_ws(separator, *columns), r"\A\z", default)
