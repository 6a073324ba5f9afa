"""Data profiling and quality checks run before loading a source. Each scans the source once."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import schemas

# A card extract with a row count at or below this threshold is incomplete.
CARD_ROW_COUNT_THRESHOLD = 280_000

REQUIRED_CARD_COLUMNS = ("time", "amount", "class")
REQUIRED_TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "amount",
    "timestamp",
    "label",
    "scenario_type",
    "dataset_source",
)


class QualityError(RuntimeError):
    """Raised when a source fails a quality check required for loading."""


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its null and NaN counts and the table-level totals."""
    double_columns = {
        field.name for field in df.schema if field.dataType == schemas.DOUBLE
    }
    null_counts = {name: F.count_if(F.isnull(name)) for name in df.columns}
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            null_count.alias("null_count"),
            F.count_if(F.isnan(name) if name in double_columns else F.lit(False)).alias(
                "nan_count"
            ),
        )
        for name, null_count in null_counts.items()
    )
    profile = df.agg(
        F.array(*column_stats).alias("columns"),
        reduce(add, null_counts.values()).alias("table_null_count"),
    )
    return profile.select(
        F.lit(table_name).alias("table_name"), F.inline("columns"), "table_null_count"
    )


def run_quality_checks(
    df: DataFrame,
    table_name: str,
    required_columns: Sequence[str],
    row_count_threshold: int = 0,
) -> DataFrame:
    """Return one row per check: row count above the threshold, no nulls in each required column."""
    checks = [("min_rows", F.count("*"), F.count("*") > row_count_threshold)]
    for name in required_columns:
        null_count = F.count_if(F.isnull(name))
        checks.append((f"not_null:{name}", null_count, null_count == 0))
    results = F.array(
        *(
            F.struct(
                F.lit(name).alias("check_name"),
                observed.alias("observed"),
                passed.alias("passed"),
            )
            for name, observed, passed in checks
        )
    )
    return df.agg(results.alias("checks")).select(
        F.lit(table_name).alias("table_name"),
        F.inline("checks"),
        F.array_min("checks.passed").alias("table_passed"),
    )


def enforce_quality_checks(checks: DataFrame) -> None:
    """Raise a ``QualityError`` listing the failed checks, if there are any."""
    failed = checks.filter(~F.col("passed")).collect()
    if failed:
        messages = (
            f"{row.table_name} {row.check_name} (observed {row.observed})"
            for row in failed
        )
        raise QualityError("Failed checks: " + ", ".join(sorted(messages)))


def class_balance(df: DataFrame, label_column: str) -> DataFrame:
    """Return the row count for each class alongside the total row count."""
    counts = df.groupBy(label_column).agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy())
    )


def duplicate_key_stats(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the total row, distinct value and collision counts for ``key``."""
    counts = df.agg(
        F.count("*").alias("total_rows"), F.count_distinct(key).alias("distinct_ids")
    )
    return counts.withColumn("collisions", F.col("total_rows") - F.col("distinct_ids"))
