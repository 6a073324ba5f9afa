"""Audit log ingestion, compaction and compliance reports."""

import logging
from operator import lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import week_start
from riskloom.operators import audit, reports
from riskloom.operators.quality import QualityError
from riskloom.operators.skew import lookup_join
from riskloom.operators.upserts import upsert_by_line
from riskloom.plans import inputs
from riskloom.plans.analysis import DecisionRecords, decide_request_table
from riskloom.settings import DEFAULT_LIMITS, ReviewLimits
from riskloom.sources import files, layout
from riskloom.sources.audit_log import list_daily_files, read_daily_lines
from riskloom.sources.dated import (
    DatePartitionedTable,
    distinct_dates,
    date_partition_filter,
)
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.tables import read_table
from riskloom.sources.text_lines import with_line_numbers, with_byte_order_marks

log = logging.getLogger(__name__)

_LINE_IDS_PER_DAY = 2**40


def load_lines(
    lines: DataFrame, folder: str, table_version: str | None = None
) -> DataFrame:
    """Idempotently upsert log lines into the events table and return the table.

    The load metadata tells readers whether the load has finished and which version of the audit
    lines table it read, if that table was the source.
    """
    spark = lines.sparkSession
    metadata_path = layout.audit_load_metadata_path(folder)
    files.write_metadata(
        spark, metadata_path, {"table": table_version, "finished": False}
    )
    is_invalid = ~F.col("is_good")
    line_if_invalid = F.when(is_invalid, F.col("line"))
    parsed = checkpoint_dataframe(
        audit.parse_lines(lines).withColumn("line", line_if_invalid)
    )
    quarantine = layout.quarantined_audit_lines(spark, folder)
    quarantine.append_new(parsed.filter(is_invalid), "line_id", "source_file")
    events = layout.audit_events(spark, folder)
    upsert_by_line(events, audit.extract_valid_events(parsed), "event_id", beats=lt)
    files.write_metadata(
        spark, metadata_path, {"table": table_version, "finished": True}
    )
    return events.read()


def load_daily_folders(spark: SparkSession, daily_root: str, folder: str) -> DataFrame:
    """Incrementally load daily log files that are new or have grown, and return all events.

    Events are deduplicated by earliest date and line, keeping that ``source_file`` and
    ``line_no``. Invalid lines are quarantined with theirs. The log files are not modified.
    """
    manifest = layout.loaded_audit_files(spark, folder)
    daily_files = list_daily_files(spark, daily_root)
    pending_files = checkpoint_dataframe(
        daily_files.join(manifest.read(), manifest.schema.names, "left_anti")
    )
    date_filter = date_partition_filter(
        "log_date", distinct_dates(pending_files, "log_date")
    )
    lines = with_line_numbers(
        read_daily_lines(spark, daily_root).filter(date_filter), pending_files
    )
    line_id = F.unix_date("log_date").cast("long") * _LINE_IDS_PER_DAY + F.col(
        "line_no"
    )
    events = load_lines(lines.withColumn("line_id", line_id), folder)
    manifest.append(pending_files)
    return events


def compact_audit_log(daily_root: str, weekly_table: DatePartitionedTable) -> list[str]:
    """Compact the daily files into weekly partitions and return the weeks written.

    A week is marked done once its line count is verified, and is only reprocessed if one of its
    daily files is new or has grown. The daily files are not modified, and compacted lines are
    retained after their daily file expires.
    """
    spark = weekly_table.spark
    week_col = weekly_table.date_column
    weekly_table.finish_changes()
    stored = weekly_table.read()
    daily_files = list_daily_files(spark, daily_root).withColumn(
        week_col, week_start(F.col("log_date"))
    )
    version_cols = ["source_file", "source_bytes"]
    compacted_files = (
        stored.filter(date_partition_filter(week_col, weekly_table.done_dates()))
        .select(*version_cols)
        .distinct()
    )
    pending_weeks = distinct_dates(
        daily_files.join(compacted_files, version_cols, "left_anti"), week_col
    )
    if not pending_weeks:
        return []

    def count_lines_by_week(df: DataFrame) -> dict[str, int]:
        counts = (
            df.filter(date_partition_filter(week_col, pending_weeks))
            .groupBy(F.col(week_col).cast("string"))
            .count()
        )
        return dict.fromkeys(pending_weeks, 0) | dict(counts.collect())

    current = read_daily_lines(spark, daily_root).withColumn(
        week_col, week_start(F.col("log_date"))
    )
    current = with_byte_order_marks(
        current.filter(date_partition_filter(week_col, pending_weeks))
    ).drop("block")
    expired = lookup_join(
        stored, daily_files.select("source_file"), ["source_file"], "left_anti"
    )
    lines = current.unionByName(
        expired.filter(date_partition_filter(week_col, pending_weeks))
    )
    expected_counts = count_lines_by_week(lines)
    weekly_table.rewrite_dates(lines, pending_weeks)
    actual_counts = count_lines_by_week(weekly_table.read())
    if mismatched_weeks := sorted(
        week for week in pending_weeks if actual_counts[week] != expected_counts[week]
    ):
        raise QualityError(
            f"Line counts changed while compacting the weeks of {', '.join(mismatched_weeks)}"
        )
    weekly_table.mark_done({week: str(count) for week, count in actual_counts.items()})
    log.info(
        "Compacted %d lines into %d weeks",
        sum(actual_counts.values()),
        len(pending_weeks),
    )
    return sorted(pending_weeks)


def weekly_summary(weekly_table: DatePartitionedTable) -> DataFrame:
    """Count the days, lines, distinct lines and bytes in each compacted week."""
    by_line = weekly_table.read().groupBy("week_start", "line")
    line_stats = by_line.agg(
        F.count("*").alias("copies"),
        F.bit_or(F.pow(2, F.weekday("log_date")).cast("int")).alias("weekdays"),
    )
    return line_stats.groupBy("week_start").agg(
        F.bit_count(F.bit_or("weekdays")).cast("long").alias("day_count"),
        F.sum("copies").alias("line_count"),
        F.count("*").alias("distinct_lines"),
        F.sum(F.col("copies") * F.octet_length("line")).alias("byte_count"),
    )


def audit_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw audit lines into a typed, validated and deduplicated events table."""
    version = inputs.audit_lines_version(spark, data_dir)
    events = load_lines(
        inputs.audit_lines(spark, data_dir), resolve_output_dir(spark, out_dir), version
    )
    leading_cols = ("event_id", "line_id", "log_date")
    other_cols = events.drop(
        *leading_cols, "schema_version", "metadata", "source_file", "line_no"
    ).columns
    return events.select(*leading_cols, *other_cols)


def final_decision_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log every final decision, then reload the log and return the decisions and their reasons.

    This log is separate from the standard audit log, which only records the decision stages.
    """
    folder = f"{resolve_output_dir(spark, out_dir)}/final_audit"
    records = DecisionRecords.at(spark, folder)
    if records.decisions.exists():
        # An earlier run may have stored decisions without their closing events.
        records.audit_log.append_new(
            audit.build_closing_events(records.decisions.read())
        )
    decide_request_table(spark, data_dir, folder, closing=True)
    events = load_daily_folders(spark, records.audit_log.path, folder)
    return audit.final_decisions(events).select(
        "request_id",
        "trace_id",
        "event_id",
        "transaction_id",
        "agents",
        "decision",
        "risk_score",
        "reasons",
        "llm_used",
        "model_version",
        "event_time",
    )


def audit_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by log date and field, to show when a writer emitted bad data."""
    parsed = audit.parse_lines(inputs.audit_lines(spark, data_dir))
    violations = parsed.select(
        "log_date", "line_id", F.explode("violations").alias("field")
    )
    return violations.groupBy("log_date", "field").agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def redact_audit_reasons(
    spark: SparkSession, data_dir: str, mask: str = "[card]"
) -> DataFrame:
    """Return each audit event's reasons with any leaked card numbers masked."""
    redacted = audit.redact_events(inputs.audit_events(spark, data_dir), mask)
    return redacted.select("event_id", "reasons", "masked_count")


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trace's audit trail (who decided what, when and why) and flag any gaps."""
    return audit.build_audit_trails(inputs.audit_events(spark, data_dir)).drop(
        "event_count"
    )


def audit_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the transaction outcomes logged by the deployed service with the true labels."""
    trails = audit.build_audit_trails(inputs.audit_events(spark, data_dir))
    return audit.outcomes_by_label(
        trails, read_table(spark, data_dir, "raw_transactions")
    )


def review_usage_daily(
    spark: SparkSession, data_dir: str, limits: ReviewLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Report daily LLM calls, cache hits and cost against the review limits."""
    return audit.daily_review_usage(inputs.audit_events(spark, data_dir), limits)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per decision stage and model version."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    by_stage = inputs.audit_events(spark, data_dir).groupBy(
        "agent_name", "model_version"
    )
    return by_stage.agg(
        F.count("*").alias("event_count"),
        *reports.approximate_quantiles("latency_ms", quantiles),
        F.max("latency_ms").alias("max_ms"),
    )
