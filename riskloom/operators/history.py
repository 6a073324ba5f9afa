"""Point-in-time customer history features and aggregated customer profiles.

A country or device only counts as known 24 hours after it is first seen. Otherwise the first
transaction in an attack would make the subsequent ones look legitimate.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.times import to_micros
from riskloom.operators.decisions import no_history
from riskloom.operators.frames import union_all
from riskloom.operators.running import (
    EVENT_TIME_COL,
    SUM,
    sliced_as_of_join,
    interval_events,
    trailing_sum,
    with_trailing_sums,
    cumulative_window,
)
from riskloom.operators.skew import (
    broadcast_if_small,
    apply_with_skew_split,
    heavy_keys,
    lookup_join,
)
from riskloom.vocabulary import UNKNOWN

CUSTOMER_KEY = ("customer_id",)
DAY = timedelta(hours=24)


def is_identified_customer() -> Column:
    """Return whether ``customer_id`` is neither null nor the ``UNKNOWN`` placeholder."""
    return F.isnotnull("customer_id") & (F.col("customer_id") != UNKNOWN)


def to_timeline(transactions: DataFrame) -> DataFrame:
    """Filter to identified customers and add ``EVENT_TIME_COL`` in epoch microseconds."""
    identified = transactions.filter(is_identified_customer())
    return identified.withColumn(EVENT_TIME_COL, F.unix_micros("transaction_timestamp"))


def with_velocity(transactions: DataFrame) -> DataFrame:
    """Add ``tx_count_24h``: the customer's count in (t - 24 hours, t], including the current row."""
    timeline = to_timeline(transactions)
    with_counts = with_trailing_sums(
        timeline,
        CUSTOMER_KEY,
        DAY,
        {"tx_count_24h": F.lit(1)},
        heavy_keys(timeline, CUSTOMER_KEY),
    )
    unidentified = transactions.filter(~is_identified_customer())
    return with_counts.drop(EVENT_TIME_COL).unionByName(
        unidentified.withColumn("tx_count_24h", no_history()["tx_count_24h"])
    )


def with_history(transactions: DataFrame) -> DataFrame:
    """Add the history columns used by the policies, based on each customer's prior transactions.

    See ``functions.policies`` for the column list. Later transactions never affect the values.
    """
    timeline = to_timeline(transactions)
    enriched = with_timeline_history(timeline, heavy_keys(timeline, CUSTOMER_KEY)).drop(
        EVENT_TIME_COL
    )
    return enriched.unionByName(
        transactions.filter(~is_identified_customer()).withColumns(no_history())
    )


def with_timeline_history(timeline: DataFrame, is_skewed: Column | None) -> DataFrame:
    """Add the same columns as ``with_history`` to the output of ``to_timeline``."""
    return apply_with_skew_split(
        is_skewed, _history_by_window, _history_by_slices, timeline
    )


def _is_established(first_seen: Column) -> Column:
    return first_seen <= F.col(EVENT_TIME_COL) - to_micros(DAY)


def _history_by_window(rows: DataFrame) -> DataFrame:
    """Compute all history columns with a single shuffle on the customer key."""
    device_window = Window.partitionBy(*CUSTOMER_KEY, "device_id").orderBy(
        EVENT_TIME_COL
    )
    has_device = F.isnotnull("device_id")
    with_device_flags = rows.repartition(*CUSTOMER_KEY).withColumns(
        {
            "_first_use": has_device & (F.row_number().over(device_window) == 1),
            "device_known": has_device
            & _is_established(F.min(EVENT_TIME_COL).over(device_window)),
        }
    )
    established_window = cumulative_window(CUSTOMER_KEY, DAY)
    enriched = with_device_flags.withColumns(
        {
            "tx_count_24h": trailing_sum(F.lit(1), CUSTOMER_KEY, DAY),
            "usual_countries": F.sort_array(
                F.collect_set("country").over(established_window)
            ),
            "known_device_count": F.count_if("_first_use").over(established_window),
        }
    )
    return enriched.drop("_first_use").withColumns(
        {
            "known_country_count": F.size("usual_countries"),
            "country_known": F.array_contains(
                "usual_countries", F.col("country")
            ).eqNullSafe(True),
        }
    )


def _history_by_slices(rows: DataFrame) -> DataFrame:
    """Compute history columns for skewed keys from the first-seen time of each country and device.

    Only ``usual_countries`` collects a list per customer, and it is pruned when unused.
    """
    dimension_cols = {"country": "country", "device": "device_id"}
    first_seen_dfs = {
        dimension: broadcast_if_small(
            rows.dropna(subset=column)
            .groupBy(*CUSTOMER_KEY, column)
            .agg(F.min(EVENT_TIME_COL).alias("_since"))
        )
        for dimension, column in dimension_cols.items()
    }
    established_at = (F.col("_since") + to_micros(DAY)).alias(EVENT_TIME_COL)
    established_events = (
        first_seen_df.select(
            *CUSTOMER_KEY, established_at, F.lit(1).alias(f"known_{dimension}_count")
        )
        for dimension, first_seen_df in first_seen_dfs.items()
    )
    velocity_events = interval_events(
        rows,
        CUSTOMER_KEY,
        F.col(EVENT_TIME_COL),
        F.col(EVENT_TIME_COL) + to_micros(DAY),
        {"tx_count_24h": F.lit(1)},
    )
    enriched = sliced_as_of_join(
        rows, union_all([velocity_events, *established_events]), CUSTOMER_KEY, SUM
    )
    for dimension, column in dimension_cols.items():
        enriched = (
            lookup_join(enriched, first_seen_dfs[dimension], [*CUSTOMER_KEY, column])
            .withColumn(
                f"{dimension}_known", _is_established(F.col("_since")).eqNullSafe(True)
            )
            .fillna(0, [f"known_{dimension}_count"])
            .drop("_since")
        )
    country_list = F.sort_array(F.collect_list(F.struct("country", "_since"))).alias(
        "_countries"
    )
    usual_countries = F.filter(
        "_countries", lambda entry: _is_established(entry["_since"])
    )["country"]
    with_countries = lookup_join(
        enriched,
        first_seen_dfs["country"].groupBy(*CUSTOMER_KEY).agg(country_list),
        CUSTOMER_KEY,
    )
    return with_countries.withColumn(
        "usual_countries", F.coalesce(usual_countries, F.array())
    ).drop("_countries")


def refresh_customer_profiles(
    profiles: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert profiles with each customer's 24-hour count, countries and devices at ``as_of``.

    Existing lists are extended and counts are overwritten. ``added_at`` is preserved for existing
    profiles and set to ``as_of`` for new ones.
    """
    event_time = F.col("transaction_timestamp")
    is_established = event_time <= F.lit(as_of - DAY)
    customer_stats = (
        transactions.filter(is_identified_customer() & (event_time <= F.lit(as_of)))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count_if(~is_established).alias("recent"),
            F.collect_set(F.when(is_established, F.col("country"))).alias("countries"),
            F.collect_set(F.when(is_established, F.col("device_id"))).alias("devices"),
        )
    )

    def merge_arrays(existing_col: str, new_col: str) -> Column:
        combined = F.concat(
            F.coalesce(existing_col, F.array()), F.coalesce(new_col, F.array())
        )
        return F.sort_array(
            F.array_except(combined, F.array(F.lit(""), F.lit(None)))
        ).alias(existing_col)

    merged = profiles.withColumn("was_stored", F.lit(True)).join(
        customer_stats, "customer_id", "full"
    )
    return merged.select(
        "customer_id",
        F.coalesce("recent", F.lit(0)).alias("tx_count_24h"),
        merge_arrays("usual_countries", "countries"),
        merge_arrays("known_devices", "devices"),
        F.when(F.col("was_stored"), F.col("added_at"))
        .otherwise(F.lit(as_of))
        .alias("added_at"),
    )
