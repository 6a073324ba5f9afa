"""Streaming jobs that maintain customer profiles and velocity alerts from payments."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import schemas
from riskloom.functions.times import to_micros, period_start
from riskloom.operators import layers
from riskloom.operators.frames import union_all
from riskloom.operators.history import CUSTOMER_KEY, DAY, is_identified_customer
from riskloom.operators.skew import lookup_join, filter_by_keys
from riskloom.parallel import run_concurrently
from riskloom.sources import layout
from riskloom.sources.rolling import COMPACTION_INTERVAL, MergeOnReadTable
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.tables import stream_table
from riskloom.streaming.runtime import build_stream_writer

# Each fact is keyed by customer and one of: payment timestamp, country or device.
_FACT_KEY_COLUMNS = ("paid_at", "country", "device_id")

_FACTS_SCHEMA = schemas.build_schema(
    customer_id=schemas.STRING,
    paid_at=schemas.TIMESTAMP,
    country=schemas.STRING,
    device_id=schemas.STRING,
    first_seen=schemas.TIMESTAMP,
    payments=schemas.LONG,
)
_MINUTE_TOTALS_SCHEMA = schemas.build_schema(
    customer_id=schemas.STRING,
    minute=schemas.TIMESTAMP,
    tx_count=schemas.LONG,
    max_amount=schemas.DOUBLE,
)
_ALERTS_SCHEMA = schemas.build_schema(
    customer_id=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    window_end=schemas.TIMESTAMP,
    tx_count=schemas.LONG,
    max_amount=schemas.DOUBLE,
)


def _valid_payments(raw: DataFrame) -> DataFrame:
    bronze = layers.transaction_bronze(raw, "stream")
    return bronze.filter(layers.is_valid_transaction() & is_identified_customer())


def _with_last_seen(facts: DataFrame) -> DataFrame:
    last_seen_df = facts.groupBy(*CUSTOMER_KEY).agg(F.max("paid_at").alias("last_seen"))
    age = F.unix_micros("last_seen") - F.unix_micros("first_seen")
    return lookup_join(facts, last_seen_df, CUSTOMER_KEY).withColumn(
        "is_settled", age >= to_micros(DAY)
    )


def _compact_facts(facts: DataFrame) -> DataFrame:
    """Merge facts by key, evicting payment timestamps that have left the 24-hour window."""
    retained_facts = _with_last_seen(facts).filter(
        F.isnull("paid_at") | ~F.col("is_settled")
    )
    return retained_facts.groupBy(*CUSTOMER_KEY, *_FACT_KEY_COLUMNS).agg(
        F.min("first_seen").alias("first_seen"), F.sum("payments").alias("payments")
    )


class LiveProfiles:
    """Maintains each customer's 24-hour transaction count, usual countries and known devices.

    State is a table of small, mergeable facts rather than one value per customer, so a hot key is
    distributed across all tasks and late rows need no special handling. Each micro-batch reads only
    the buckets containing its customers and upserts only those customers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = COMPACTION_INTERVAL
    ):
        self._folder = f"{folder}/live_profiles"
        self._facts = MergeOnReadTable(
            spark,
            f"{self._folder}/facts",
            _FACTS_SCHEMA,
            *CUSTOMER_KEY,
            _compact_facts,
            None,
            compact_every,
        )
        self._profiles = replace(
            layout.live_profiles(spark, folder), compact_every=compact_every
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of raw transactions."""
        return (
            build_stream_writer(stream_df, self._folder, interval)
            .foreachBatch(self.apply)
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the fact and profile tables. Idempotent on replay."""
        batch_facts = (
            _valid_payments(batch_df)
            .withColumn("paid_at", F.col("transaction_timestamp"))
            .groupingSets(
                [(*CUSTOMER_KEY, column) for column in _FACT_KEY_COLUMNS],
                *CUSTOMER_KEY,
                *_FACT_KEY_COLUMNS,
            )
            .agg(
                F.min("transaction_timestamp").alias("first_seen"),
                F.count("*").alias("payments"),
            )
        )
        new_facts = checkpoint_dataframe(batch_facts)
        existing_facts = filter_by_keys(
            self._facts.near(new_facts, batch_id), new_facts, CUSTOMER_KEY
        )
        is_established = F.col("is_settled")

        def collect_established_values(column: str) -> Column:
            return F.sort_array(F.collect_set(F.when(is_established, F.col(column))))

        recent_payments = F.when(
            F.isnotnull("paid_at") & ~is_established, F.col("payments")
        )
        profiles = (
            _with_last_seen(existing_facts.unionByName(new_facts))
            .groupBy(*CUSTOMER_KEY, "last_seen")
            .agg(
                F.sum(recent_payments).alias("tx_count_24h"),
                collect_established_values("country").alias("usual_countries"),
                collect_established_values("device_id").alias("known_devices"),
                F.lit(batch_id).cast("long").alias("batch_id"),
            )
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._profiles.add(checkpoint_dataframe(profiles), batch_id),
            lambda: self._facts.add(new_facts, batch_id),
        )

    def profiles(self) -> DataFrame:
        """Return one profile per customer, as of their latest payment."""
        return self._profiles.read().select(
            *CUSTOMER_KEY,
            "last_seen",
            "tx_count_24h",
            "usual_countries",
            "known_devices",
        )


def _get_max_alert_per_window(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*CUSTOMER_KEY, "window_start", "window_end").agg(
        F.max("tx_count").alias("tx_count"), F.max("max_amount").alias("max_amount")
    )


def _velocity_aggregations() -> list[Column]:
    return [
        F.sum("tx_count").alias("tx_count"),
        F.max("max_amount").alias("max_amount"),
    ]


def _aggregate_by_minute(minutes: DataFrame) -> DataFrame:
    return minutes.groupBy(*CUSTOMER_KEY, "minute").agg(*_velocity_aggregations())


def _add_minutes(timestamp_col: str, count: int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(timestamp_col) + 60 * count)


def _explode_minute_offsets(*offsets: int) -> Column:
    return F.explode(F.array(*(_add_minutes("minute", offset) for offset in offsets)))


class VelocityAlerts:
    """Alerts when a customer reaches ``min_count`` payments in a two-minute sliding window.

    Windows start on the minute. State holds counts per customer and minute, partitioned by day.
    Each micro-batch reads only the affected days and recomputes only the affected windows,
    regardless of how late its rows arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_count: int = 10,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._folder = path = f"{folder}/velocity_alerts"
        self._min_count = min_count
        self._minutes = MergeOnReadTable(
            spark,
            f"{path}/minutes",
            _MINUTE_TOTALS_SCHEMA,
            *CUSTOMER_KEY,
            _aggregate_by_minute,
            "minute",
            compact_every,
        )
        self._alerts = MergeOnReadTable(
            spark,
            f"{path}/alerts",
            _ALERTS_SCHEMA,
            *CUSTOMER_KEY,
            _get_max_alert_per_window,
            "window_end",
            compact_every,
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of raw transactions. Late rows can update or raise alerts."""
        return (
            build_stream_writer(stream_df, self._folder, interval)
            .foreachBatch(self.apply)
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate one micro-batch and upsert the affected alerts. Idempotent on replay."""
        minute = period_start(
            F.unix_micros("transaction_timestamp"), timedelta(minutes=1)
        )
        payments = _valid_payments(batch_df).select(
            *CUSTOMER_KEY, F.timestamp_micros(minute), F.lit(1), "amount"
        )
        new_totals = checkpoint_dataframe(
            _aggregate_by_minute(payments.toDF(*_MINUTE_TOTALS_SCHEMA.names))
        )
        lookup_keys = new_totals.select(
            *CUSTOMER_KEY, _explode_minute_offsets(-1, 0, 1).alias("minute")
        )
        existing_totals = filter_by_keys(
            self._minutes.near(lookup_keys, batch_id), lookup_keys, lookup_keys.columns
        )
        totals = union_all(
            [new_totals.withColumn("is_new", F.lit(True)), existing_totals]
        )
        alerts = (
            totals.withColumn("window_start", _explode_minute_offsets(-1, 0))
            .groupBy(*CUSTOMER_KEY, "window_start")
            .agg(*_velocity_aggregations(), F.bool_or("is_new").alias("is_changed"))
            .filter(F.col("is_changed") & (F.col("tx_count") >= self._min_count))
            .withColumn("window_end", _add_minutes("window_start", 2))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._alerts.add(checkpoint_dataframe(alerts), batch_id),
            lambda: self._minutes.add(new_totals, batch_id),
        )

    def alerts(self) -> DataFrame:
        """Return one alert per customer and window, with its latest aggregates."""
        return self._alerts.read()


def stream_customer_context(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream transactions and maintain the customer profile table."""
    job = LiveProfiles(spark, resolve_output_dir(spark, out_dir))
    job.start(
        stream_table(spark, data_dir, "raw_transactions"), interval
    ).awaitTermination()
    return job.profiles()


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream transactions and alert when a customer makes ten or more in a two-minute window."""
    job = VelocityAlerts(spark, resolve_output_dir(spark, out_dir))
    job.start(
        stream_table(spark, data_dir, "raw_transactions"), interval
    ).awaitTermination()
    return job.alerts()
