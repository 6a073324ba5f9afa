"""Streaming aggregation of the audit log into hourly counts and latency per decision stage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import schemas
from riskloom.functions.numbers import FIXED_POINT_SUM_TYPE, split_fixed_point
from riskloom.functions.times import period_start
from riskloom.operators import audit
from riskloom.operators.skew import first_per_key, filter_by_keys
from riskloom.sources.rolling import COMPACTION_INTERVAL, MergeOnReadTable
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.tables import stream_table
from riskloom.streaming.runtime import build_stream_writer

_EVENT_KEY = ("event_id",)
_GROUP_KEYS = ("hour_start", "agent_name")

_EVENTS_SCHEMA = schemas.build_schema(
    event_id=schemas.STRING,
    line_id=schemas.LONG,
    event_time=schemas.TIMESTAMP,
    agent_name=schemas.STRING,
    decision=schemas.STRING,
    llm_used=schemas.BOOLEAN,
    latency_ms=schemas.DOUBLE,
)
_TOTALS_SCHEMA = schemas.build_schema(
    event_count=schemas.LONG,
    escalations=schemas.LONG,
    llm_calls=schemas.LONG,
    exact_latency=FIXED_POINT_SUM_TYPE,
    outsized_latency=schemas.DOUBLE,
)
_HOURLY_TOTALS_SCHEMA = schemas.build_schema(
    *_TOTALS_SCHEMA, hour_start=schemas.TIMESTAMP, agent_name=schemas.STRING
)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return first_per_key(events, _EVENT_KEY, ["line_id"])


def _sum_hourly_totals(hours: DataFrame) -> DataFrame:
    totals = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in _TOTALS_SCHEMA
    )
    return hours.groupBy(*_GROUP_KEYS).agg(*totals)


def _hourly_deltas(events: DataFrame, sign: int) -> DataFrame:
    hour = period_start(F.unix_micros("event_time"), timedelta(hours=1))
    fixed_point, overflow = split_fixed_point(F.col("latency_ms") * sign)
    return events.select(
        F.timestamp_micros(hour).alias("hour_start"),
        "agent_name",
        F.lit(sign).alias("event_count"),
        F.when(F.col("decision") == "escalate", sign).otherwise(0).alias("escalations"),
        F.when(F.col("llm_used"), sign).otherwise(0).alias("llm_calls"),
        fixed_point.alias("exact_latency"),
        overflow.alias("outsized_latency"),
    )


class AuditMonitor:
    """Aggregates audit events, deduplicated by lowest ``line_id`` regardless of arrival order.

    Spark's streaming deduplication keeps whichever duplicate arrives first. This job instead stores
    the counted record for each event and retracts it from the totals if it is superseded.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = COMPACTION_INTERVAL
    ):
        self._folder = path = f"{folder}/audit_monitor"
        self._counted = MergeOnReadTable(
            spark,
            f"{path}/events",
            _EVENTS_SCHEMA,
            "event_id",
            _deduplicate_events,
            None,
            compact_every,
        )
        self._hours = MergeOnReadTable(
            spark,
            f"{path}/hours",
            _HOURLY_TOTALS_SCHEMA,
            "agent_name",
            _sum_hourly_totals,
            "hour_start",
            compact_every,
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of raw log lines, skipping invalid ones."""
        return (
            build_stream_writer(stream_df, self._folder, interval)
            .foreachBatch(self.apply)
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the totals. Idempotent on replay."""
        new_events = checkpoint_dataframe(
            audit.extract_valid_events(audit.parse_lines(batch_df)).select(
                *_EVENTS_SCHEMA.names
            )
        )
        existing = _deduplicate_events(
            filter_by_keys(
                self._counted.near(new_events, batch_id), new_events, _EVENT_KEY
            )
        )
        deduplicated = _deduplicate_events(existing.unionByName(new_events))
        deltas = _hourly_deltas(deduplicated, 1).unionByName(
            _hourly_deltas(existing, -1)
        )
        self._hours.add(checkpoint_dataframe(_sum_hourly_totals(deltas)), batch_id)
        self._counted.add(new_events, batch_id)

    def summary(self) -> DataFrame:
        """Return event, escalation and LLM call counts and mean latency per hour and stage."""
        total_latency = F.col("exact_latency").cast("double") + F.col(
            "outsized_latency"
        )
        avg_latency = (total_latency / F.col("event_count")).alias("avg_latency_ms")
        hours = self._hours.read().filter("event_count > 0")
        return hours.select(
            *_GROUP_KEYS, "event_count", "escalations", "llm_calls", avg_latency
        )


def stream_audit_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream audit log lines and maintain hourly counts and latency per decision stage."""
    job = AuditMonitor(spark, resolve_output_dir(spark, out_dir))
    job.start(stream_table(spark, data_dir, "audit_lines"), interval).awaitTermination()
    return job.summary()
