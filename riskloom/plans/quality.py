"""Data quality checks on the raw sources and gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import quality
from riskloom.operators.frames import union_all
from riskloom.plans import inputs
from riskloom.sources.tables import read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in every column of both raw sources."""
    return union_all(
        quality.null_profile(read_table(spark, data_dir, name), name)
        for name in ("card_rows", "raw_transactions")
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    card_row_floor: int = quality.CARD_ROW_COUNT_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Check that each raw source has enough rows and no nulls in its required columns.

    Returns the check results. If ``strict``, failures raise an error listing the failed checks.
    """
    requirements = {
        "card_rows": (quality.REQUIRED_CARD_COLUMNS, card_row_floor),
        "raw_transactions": (quality.REQUIRED_TRANSACTION_COLUMNS, 0),
    }
    checks = union_all(
        quality.run_quality_checks(
            read_table(spark, data_dir, name), name, required_cols, row_floor
        )
        for name, (required_cols, row_floor) in requirements.items()
    )
    if strict:
        quality.enforce_quality_checks(checks)
    return checks


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ``transaction_id`` statistics for each gold table."""
    return union_all(
        quality.duplicate_key_stats(gold, "transaction_id").select(
            F.lit(name).alias("gold_table"), "*"
        )
        for name, gold in inputs.gold_tables(spark, data_dir).items()
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label in each gold table to show class imbalance in the training data."""
    return union_all(
        quality.class_balance(gold, "label").select(
            F.lit(name).alias("gold_table"), "*"
        )
        for name, gold in inputs.gold_tables(spark, data_dir).items()
    )
