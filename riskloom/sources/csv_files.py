"""Read and write card and transaction CSV files with headers, and export in timestamp order."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.text import (
    split_csv_line,
    unquote_csv_field,
    has_unclosed_quote,
    split_csv_line_lenient,
)
from riskloom.functions.times import UTC_TIMESTAMP_OPTIONS
from riskloom.operators.frames import with_column_evaluated_once
from riskloom.operators.quality import QualityError
from riskloom.operators.running import SUM, with_preceding_aggregates
from riskloom.operators.skew import broadcast_if_small, lookup_join
from riskloom.parallel import run_concurrently
from riskloom.sources.scratch import checkpoint_dataframe
from riskloom.sources.text_lines import with_line_numbers, read_lines

# RFC 4180 quoting with whitespace preserved. The read fails if the header differs from the schema.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_HEADER_PATTERN = ",".join(f'"?{name}"?' for name in schemas.TRANSACTIONS.names)
_FILE_KEY = ["source_file"]
_MAX_RECORD_LENGTH = 64 * 2**20

_ROWS_PER_FILE = 500_000
# Spark's part file names only sort correctly while the task and file counters fit their padding.
_MOST_TASKS, _MOST_FILES_PER_TASK = 100_000, 1000


def read_card_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a card extract from a file or directory using its fixed 31-column schema."""
    return spark.read.schema(schemas.CARD_ROWS).options(**_CSV_OPTIONS).csv(path)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a payment file or directory with ``parse_transactions``, raising on malformed files."""
    parsed_df, malformed_files = parse_transactions(read_lines(spark.read, path))
    if sample_errors := malformed_files.take(3):
        raise QualityError(
            "; ".join(f"{file} has {fault}" for file, fault in sample_errors)
        )
    return parsed_df.drop(*_FILE_KEY)


def parse_transactions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse payment CSV lines, returning the rows and each malformed ``source_file``'s ``fault``.

    Rows have the 12 fixed columns, with the timestamp as a string, plus ``source_file``. Records
    end at an unquoted LF or CRLF, and blank records are skipped. Missing fields and unparseable
    numbers become null. A file is malformed if it lacks the header, or has a multiline quoted field
    with unbalanced quotes. Such a file yields no rows because its record boundaries are ambiguous.
    """
    line = F.col("line")
    file_flags = lines.groupBy(*_FILE_KEY).agg(
        F.bool_or(_is_header(line)).alias("has_header"),
        F.bool_and(_is_blank(line)).alias("is_blank"),
        F.bool_or(has_unclosed_quote(line)).alias("wraps"),
    )
    flagged_files = checkpoint_dataframe(
        file_flags.filter("wraps OR NOT (has_header OR is_blank)")
    )
    headerless_files = flagged_files.filter("NOT has_header")
    malformed_files = headerless_files.select(
        *_FILE_KEY, F.lit("no matching header").alias("fault")
    )
    records = lines.select(*_FILE_KEY, "line")
    if not flagged_files.isEmpty():
        merged_records, misquoted_files = _merge_multiline_records(
            with_line_numbers(lines, flagged_files.filter("has_header"))
        )
        malformed_files = malformed_files.union(
            misquoted_files.withColumn("fault", F.lit("an unclosed or stray quote"))
        )
        records = _exclude_files(records, flagged_files).unionByName(
            _exclude_files(merged_records, misquoted_files)
        )

    data_records = records.filter(~_is_header(line) & ~_is_blank(line))
    fields_df = with_column_evaluated_once(
        data_records, "fields", split_csv_line_lenient(_strip_trailing_cr(line))
    )
    typed_columns = (
        unquote_csv_field(F.get("fields", index))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(schemas.TRANSACTIONS)
    )
    return fields_df.select(*typed_columns, *_FILE_KEY), malformed_files


def _is_header(line: Column) -> Column:
    return line.rlike(rf"(?i)\A{_HEADER_PATTERN}\r?\z")


def _is_blank(line: Column) -> Column:
    return F.trim(line).isin("", "\r")


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _exclude_files(records: DataFrame, excluded_files: DataFrame) -> DataFrame:
    return lookup_join(
        records,
        broadcast_if_small(excluded_files.select(*_FILE_KEY)),
        _FILE_KEY,
        "left_anti",
    )


def _merge_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge numbered lines within open quotes, returning the records and any misquoted files."""
    order_columns = ["block", "line_no"]
    record_key = [*_FILE_KEY, "ends_before"]
    quote_counts = lines.withColumn("quotes", F.regexp_count("line", F.lit('"')))
    running_counts = with_preceding_aggregates(
        quote_counts, _FILE_KEY, order_columns, ["quotes"], SUM
    )
    record_end_flag = 1 - (F.zeroifnull("quotes_before") + F.col("quotes")) % 2
    flagged_lines = checkpoint_dataframe(
        running_counts.withColumn("ends", record_end_flag)
    )
    keyed_lines = checkpoint_dataframe(
        with_preceding_aggregates(
            flagged_lines, _FILE_KEY, order_columns, ["ends"], SUM
        ).fillna(0)
    )

    is_unclosed_or_oversized = (F.max("ends") == 0) | (
        F.sum(F.octet_length("line")) > _MAX_RECORD_LENGTH
    )
    record_flags = keyed_lines.groupBy(*record_key).agg(
        is_unclosed_or_oversized.alias("runs_away")
    )
    unclosed_quote_files = record_flags.filter("runs_away").select(*_FILE_KEY)
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    record_groups = _exclude_files(keyed_lines, unclosed_quote_files).groupBy(
        *record_key
    )
    merged_records = record_groups.agg(record_text.alias("line")).drop("ends_before")
    line = F.col("line")
    misquoted_records = merged_records.filter(
        line.contains("\n") & split_csv_line(_strip_trailing_cr(line)).isNull()
    )
    return merged_records, checkpoint_dataframe(
        unclosed_quote_files.union(misquoted_records.select(*_FILE_KEY)).distinct()
    )


def write_csv(
    rows: DataFrame,
    folder: str,
    mode: str = "overwrite",
    rows_per_file: int = _ROWS_PER_FILE,
) -> None:
    """Write CSV files capped at ``rows_per_file`` that round-trip through this module's readers."""
    writer = rows.write.options(
        **_CSV_OPTIONS, **UTC_TIMESTAMP_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(folder, mode=mode)


def export_in_time_order(
    transactions: DataFrame,
    csv_folder: str,
    parquet_folder: str,
    rows_per_file: int = _ROWS_PER_FILE,
) -> None:
    """Overwrite both directories with files globally sorted by ``timestamp`` in file name order.

    Both formats share one distributed sort. Row IDs break ties, so even heavy skew on a single
    timestamp is spread across several files. Files exceed ``rows_per_file`` only when their names
    would otherwise sort incorrectly.
    """
    spark = transactions.sparkSession
    indexed_df = checkpoint_dataframe(
        transactions.withColumn("_tie", F.monotonically_increasing_id())
    )
    num_partitions = max(
        indexed_df.count() // _ROWS_PER_FILE + 1, spark.sparkContext.defaultParallelism
    )
    partitioned_df = indexed_df.repartitionByRange(
        min(num_partitions, _MOST_TASKS), "timestamp", "_tie"
    )
    sorted_df = checkpoint_dataframe(
        partitioned_df.sortWithinPartitions("timestamp", "_tie").drop("_tie")
    )
    max_partition_rows = (
        sorted_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        or 0
    )
    rows_per_file = max(
        rows_per_file, math.ceil(max_partition_rows / _MOST_FILES_PER_TASK)
    )
    parquet_writer = sorted_df.write.option("maxRecordsPerFile", rows_per_file)
    run_concurrently(
        spark,
        lambda: write_csv(sorted_df, csv_folder, rows_per_file=rows_per_file),
        lambda: parquet_writer.parquet(parquet_folder, mode="overwrite"),
    )
