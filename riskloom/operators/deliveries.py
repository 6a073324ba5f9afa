"""Parse, validate and deduplicate incoming CSV lines for the bronze layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.text import (
    split_csv_line,
    unquote_csv_field,
    decimal_number,
    whole_number,
)
from riskloom.functions.times import parse_instant
from riskloom.operators.frames import with_column_evaluated_once
from riskloom.operators.layers import transaction_bronze
from riskloom.operators.skew import last_per_key

_NUMBER_PARSERS = {"amount": decimal_number, "label": whole_number}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the transaction columns and ``malformed``, skipping headers and blanks.

    A line is malformed if it has invalid quoting, the wrong number of fields, or an unparseable
    number. Fields that can still be parsed are kept.
    """
    column_names = schemas.TRANSACTIONS.names
    data_lines = lines.filter((F.col("line_no") != 1) & (F.trim("line") != ""))
    with_fields = with_column_evaluated_once(
        data_lines, "_fields", split_csv_line(F.col("line"))
    )
    unquoted = with_fields.withColumns(
        {
            name: unquote_csv_field(F.get("_fields", index))
            for index, name in enumerate(column_names)
        }
    )
    numeric_cols = {
        name: parser(F.trim(name)) for name, parser in _NUMBER_PARSERS.items()
    }
    is_malformed = ~F.array_size("_fields").eqNullSafe(len(column_names))
    for name, parsed_value in numeric_cols.items():
        is_malformed |= F.isnotnull(name) & parsed_value.isNull()
    return unquoted.withColumns({**numeric_cols, "malformed": is_malformed}).drop(
        "_fields"
    )


def rejection_reason() -> Column:
    """Return the reason a parsed line is rejected from bronze, or null if it is valid."""
    return (
        F.when(F.col("malformed"), "malformed")
        .when(F.isnull("transaction_id"), "no transaction_id")
        .when(parse_instant(F.col("timestamp")).isNull(), "unreadable timestamp")
    )


def get_latest_versions(parsed: DataFrame) -> DataFrame:
    """Return the last valid line for each transaction as a bronze row."""
    bronze_df = transaction_bronze(
        parsed.filter(rejection_reason().isNull()), F.col("source_file")
    )
    return last_per_key(bronze_df, ["transaction_id"], ["line_id"])
