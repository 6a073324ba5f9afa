"""Reports on the gold tables, model runs and data retention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import utc_date
from riskloom.operators import reports
from riskloom.operators.frames import union_all
from riskloom.plans import inputs
from riskloom.sources.tables import read_table
from riskloom.vocabulary import CARD_SOURCE


def fraud_rate(
    spark: SparkSession, data_dir: str, source: str = CARD_SOURCE
) -> DataFrame:
    """Return the overall fraud rate of the card source."""
    return reports.fraud_rate(inputs.card_gold(spark, data_dir), source)


def amount_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraudulent and legitimate card payment amounts, including the exact median."""
    return reports.amount_stats_by_label(inputs.card_gold(spark, data_dir))


def hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card volume and fraud rate by hour of day."""
    return reports.hourly_fraud(inputs.card_gold(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card volume and fraud count per day."""
    return reports.daily_volume(inputs.card_gold(spark, data_dir))


def card_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature means and date range per label, to verify the silver and gold layers."""
    return reports.label_summary(inputs.card_gold(spark, data_dir))


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and amount statistics for each labelled attack scenario."""
    return reports.scenario_summary(inputs.transaction_gold(spark, data_dir))


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded model evaluations, newest first."""
    return reports.model_history(inputs.model_runs(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 amounts per gold table and label."""
    amounts_df = union_all(
        gold_df.select(F.lit(name).alias("gold_table"), "label", "amount")
        for name, gold_df in inputs.gold_tables(spark, data_dir).items()
    )
    quantiles = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
    return amounts_df.groupBy("gold_table", "label").agg(
        F.count("*").alias("row_count"),
        *reports.approximate_quantiles("amount", quantiles)
    )


def approx_daily_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of customers, merchants and devices, daily and overall."""
    return reports.daily_cardinality(inputs.transaction_gold(spark, data_dir))


def retention_tiers(
    spark: SparkSession,
    data_dir: str,
    as_of: Sequence[date] = (date(2024, 4, 15), date(2031, 1, 15)),
) -> DataFrame:
    """Count the raw, audit and case records that are hot, archivable or expired as of each date."""
    datasets = {
        "raw": (inputs.transaction_bronze(spark, data_dir), F.col("transaction_date")),
        "audit": (read_table(spark, data_dir, "audit_lines"), F.col("log_date")),
        "cases": (read_table(spark, data_dir, "review_cases"), utc_date("created_at")),
    }
    records_df = union_all(
        df.select(F.lit(data_kind).alias("data_kind"), date_col.alias("record_date"))
        for data_kind, (df, date_col) in datasets.items()
    )
    return reports.retention_tiers(records_df, as_of)
