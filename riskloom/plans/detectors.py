"""Fraud pattern detection on the gold transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import detectors, linkage
from riskloom.plans import inputs
from riskloom.plans.history import ROW_KEY_COLUMNS


def detect_card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sequences of very small charges at several merchants, used to test a stolen card."""
    probes = detectors.card_testing(_read_payments(spark, data_dir))
    return probes.select(*ROW_KEY_COLUMNS, "probe_count", "merchant_count")


def detect_account_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repeated large purchases where both country and device are new to the customer."""
    purchases = detectors.account_takeover(_read_payments(spark, data_dir))
    return purchases.select(
        *ROW_KEY_COLUMNS, "country", "device_id", "suspect_count", "suspect_amount"
    )


def detect_velocity_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of ten or more transactions by a customer in two minutes."""
    return detectors.detect_velocity_bursts(_read_payments(spark, data_dir))


def detect_refund_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect merchants that refund more than half of their charges."""
    return detectors.refund_abuse(_read_payments(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses, keeping unmatched refunds."""
    return detectors.matched_refunds(_read_payments(spark, data_dir))


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the four detectors against the scenario labels."""
    return detectors.evaluate_detectors(_read_payments(spark, data_dir))


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers transitively by shared devices to show one attacker's potential reach."""
    groups = linkage.shared_device_groups(inputs.transaction_gold(spark, data_dir))
    return groups.select("customer_id", "group_id", "group_size", "group_fraud_rows")


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = inputs.transaction_gold(spark, data_dir)
    return gold.select(
        *ROW_KEY_COLUMNS,
        "merchant_id",
        "amount",
        "country",
        "device_id",
        "scenario_type"
    )
