"""Paths and schemas of the stores, logs and quarantine tables under an output directory."""

from functools import partial

from pyspark.sql import SparkSession

from riskloom import schemas
from riskloom.operators.requests import latest_loads
from riskloom.operators.skew import last_per_key
from riskloom.schemas import (
    DATE,
    DOUBLE,
    DOUBLE_ARRAY,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    build_schema,
)
from riskloom.sources.dated import DatePartitionedTable
from riskloom.sources.rolling import MergeOnReadTable
from riskloom.sources.stores import AppendLog, SnapshotTable

_LINES_PER_WEEKLY_FILE = 1_000_000


def feature_store(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    """Return the table holding the latest feature load for each transaction."""
    path = f"{output_dir}/feature_store"
    return MergeOnReadTable(
        spark, path, schemas.STORED_FEATURES, "transaction_id", latest_loads
    )


def live_profiles(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    """Return the table of streaming customer profiles, as of each customer's latest payment."""
    schema = build_schema(
        *schemas.CUSTOMER_PROFILES, last_seen=TIMESTAMP, batch_id=LONG
    )
    get_latest_profiles = partial(
        last_per_key, keys=["customer_id"], order=["batch_id"]
    )
    return MergeOnReadTable(
        spark,
        f"{output_dir}/live_profiles/profiles",
        schema,
        "customer_id",
        get_latest_profiles,
    )


def profile_store(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the customer profile table. ``added_at`` is set on profiles added by a refresh."""
    schema = build_schema(*schemas.CUSTOMER_PROFILES, added_at=TIMESTAMP)
    return SnapshotTable(spark, f"{output_dir}/profile_store", schema)


def baseline_models(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the baseline model table: one row of coefficients and amount scaling per version."""
    schema = build_schema(
        terms=STRING_ARRAY,
        coefficients=DOUBLE_ARRAY,
        intercept=DOUBLE,
        fraud_weight=DOUBLE,
        mean=DOUBLE,
        deviation=DOUBLE,
    )
    return SnapshotTable(spark, f"{output_dir}/models/baseline", schema)


def bronze_archive(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    """Return the table of transactions archived from the hot bronze table, with their lineage."""
    path = f"{output_dir}/archive/synthetic_transactions"
    return DatePartitionedTable(
        spark, path, schemas.TRANSACTION_BRONZE, "transaction_date"
    )


def daily_results(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    """Return the table of row-level replay results, partitioned by transaction date."""
    schema = build_schema(*schemas.REPLAY_RESULTS, transaction_date=DATE)
    return DatePartitionedTable(
        spark, f"{output_dir}/results/daily_decisions", schema, "transaction_date"
    )


def review_calls(spark: SparkSession, output_dir: str) -> AppendLog:
    """Return the language model call log, which has verdicts and prompt hashes but no prompts."""
    schema = build_schema(
        *schemas.MODEL_REPLIES, decision=STRING, confidence=DOUBLE, reasoning=STRING
    )
    return AppendLog(spark, f"{output_dir}/review_calls", schema)


def audit_events(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    """Return the table of parsed audit events, partitioned by the date of their log file."""
    return DatePartitionedTable(
        spark, f"{output_dir}/audit_events", schemas.AUDIT_EVENTS, "log_date"
    )


def audit_load_metadata_path(output_dir: str) -> str:
    """Return the path of the file recording the last audit load's source and completion status."""
    return f"{output_dir}/audit_loads/_last"


def loaded_audit_files(spark: SparkSession, output_dir: str) -> AppendLog:
    """Return the manifest of loaded daily log files, with each file's size at load time."""
    schema = build_schema(source_file=STRING, source_bytes=LONG)
    return AppendLog(spark, f"{output_dir}/audit_loads/files", schema)


def weekly_audit_log(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    """Return the compacted audit log: every raw line with its date and source file."""
    schema = build_schema(
        line=STRING,
        log_date=DATE,
        source_file=STRING,
        source_bytes=LONG,
        week_start=DATE,
    )
    return DatePartitionedTable(
        spark, f"{output_dir}/audit_weeks", schema, "week_start", _LINES_PER_WEEKLY_FILE
    )


def quarantined_audit_lines(spark: SparkSession, output_dir: str) -> AppendLog:
    """Return the quarantine log of invalid audit lines and their ``violations``."""
    schema = build_schema(
        *schemas.AUDIT_LINES, source_file=STRING, line_no=LONG, violations=STRING_ARRAY
    )
    return AppendLog(spark, f"{output_dir}/quarantine/audit_lines", schema)


def quarantined_delivery_lines(spark: SparkSession, output_dir: str) -> AppendLog:
    """Return the log of rejected delivery lines with file, line number and reason (``refusal``)."""
    schema = build_schema(*schemas.DELIVERY_LINES, refusal=STRING)
    return AppendLog(spark, f"{output_dir}/quarantine/delivery_lines", schema)


def quarantined_landing_files(spark: SparkSession, output_dir: str) -> AppendLog:
    """Return the log of landing files that failed to parse as payment CSV, with their ``fault``."""
    schema = build_schema(source_file=STRING, fault=STRING)
    return AppendLog(spark, f"{output_dir}/quarantine/landed_files", schema)
