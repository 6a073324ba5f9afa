"""Exact, skew-tolerant running aggregates per key, ordered by event time.

Regular keys use a single window, which costs one shuffle. Hot keys that would overload a task are
pre-aggregated to one row per timestamp and split into time slices. Each slice is aggregated
independently and then combined with the total of the preceding slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.times import to_micros
from riskloom.operators.skew import (
    broadcast_if_small,
    apply_with_skew_split,
    get_hot_key_threshold,
    is_broadcastable,
    lookup_join,
)
from riskloom.sources.scratch import checkpoint_dataframe

# Event time column, in microseconds since the epoch.
EVENT_TIME_COL = "_at"

# Column holding the index of a row's slice within a time or value range.
SLICE_COL = "_slice"

_SLICES_PER_TASK = 4
_MAX_SLICES = 50_000


@dataclass(frozen=True)
class Aggregator:
    """An aggregate function and a combiner for two partial results. Null means no input rows."""

    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]


SUM = Aggregator(
    F.sum, lambda left, right: F.coalesce(F.col(left) + F.col(right), left, right)
)
MAX = Aggregator(F.max, F.greatest)
MIN = Aggregator(F.min, F.least)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    aggregator: Aggregator,
) -> DataFrame:
    """Add ``<value>_before``: each value column aggregated over the key's preceding rows.

    Rows must be unique on ``keys`` and ``order``, with no nulls in either. ``order`` lists columns
    from coarse to fine. Each window sorts one of them, partitioned by the coarser ones, which
    bounds the sort size per task.
    """
    *coarse_cols, sort_col = order
    partition_cols = [*keys, *coarse_cols]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = df.withColumns(
        {
            f"{name}_before": aggregator.aggregate(name).over(window)
            for name in value_cols
        }
    )
    if not coarse_cols:
        return partial_df
    slice_totals_df = df.groupBy(*partition_cols).agg(
        *(aggregator.aggregate(name).alias(name) for name in value_cols)
    )
    offsets_df = with_preceding_aggregates(
        slice_totals_df, keys, coarse_cols, value_cols, aggregator
    ).select(
        *partition_cols,
        *(F.col(f"{name}_before").alias(f"{name}_carried") for name in value_cols),
    )
    combined_exprs = {
        f"{name}_before": aggregator.combine(f"{name}_carried", f"{name}_before")
        for name in value_cols
    }
    return (
        partial_df.join(offsets_df, partition_cols)
        .withColumns(combined_exprs)
        .select(*partial_df.columns)
    )


def with_quantile_slices(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``SLICE_COL``, bucketing a numeric column into ordered slices with similar row counts.

    The boundaries are quantiles, so dense ranges get narrow slices and sparse ranges get wide ones.
    This triggers a Spark action, so the input should be checkpointed.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_tasks = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_TASK * num_tasks, _MAX_SLICES)
    quantiles = df.approxQuantile(
        value_col, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=SLICE_COL, handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn(SLICE_COL, F.col(SLICE_COL).cast("int"))


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<count>_before``: each count summed over the key's rows with a smaller ``value_col``.

    The input must be checkpointed and unique on ``keys`` and the numeric ``value_col``. It is
    split into quantile slices if its row count is too large for a single task.
    """
    order = [value_col]
    if df.count() > get_hot_key_threshold(df.sparkSession):
        df = with_quantile_slices(df, value_col)
        order = [SLICE_COL, value_col]
    totals_df = with_preceding_aggregates(df, keys, order, count_cols, SUM).drop(
        SLICE_COL
    )
    return totals_df.fillna(0, [f"{name}_before" for name in count_cols])


def cumulative_window(keys: Sequence[str], lag: timedelta = timedelta()) -> WindowSpec:
    """Return a window over the key's rows that are at least ``lag`` older than the current row."""
    window = Window.partitionBy(*keys).orderBy(EVENT_TIME_COL)
    return window.rangeBetween(Window.unboundedPreceding, -to_micros(lag))


def trailing_sum(value: Column, keys: Sequence[str], duration: timedelta) -> Column:
    """Return a rolling sum over (t - duration, t].

    This subtracts two cumulative sums, which Spark computes in linear time. A sliding frame
    would be re-aggregated for every row.
    """
    expired_sum = F.sum(value).over(cumulative_window(keys, duration))
    return F.sum(value).over(cumulative_window(keys)) - F.coalesce(
        expired_sum, F.lit(0)
    )


def interval_events(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Emit delta events that add each row's values at ``start`` and subtract them at ``end``."""

    def build_event(event_time: Column, sign: int) -> Column:
        deltas = (
            (expr if sign > 0 else -expr).alias(name)
            for name, expr in value_exprs.items()
        )
        return F.struct(event_time.alias(EVENT_TIME_COL), *deltas)

    return df.select(
        *keys, F.inline(F.array(build_event(start, 1), build_event(end, -1)))
    )


def _value_columns(events_df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in events_df.columns if name not in (*keys, EVENT_TIME_COL)]


def sliced_as_of_join(
    df: DataFrame, events_df: DataFrame, keys: Sequence[str], aggregator: Aggregator
) -> DataFrame:
    """Compute ``as_of`` for hot keys by splitting their events into time slices."""
    value_cols = _value_columns(events_df, keys)
    timeline_df = checkpoint_dataframe(
        events_df.unionByName(
            df.select(*keys, EVENT_TIME_COL), allowMissingColumns=True
        )
        .groupBy(*keys, EVENT_TIME_COL)
        .agg(*(aggregator.aggregate(name).alias(name) for name in value_cols))
    )
    running_df = with_preceding_aggregates(
        with_quantile_slices(timeline_df, EVENT_TIME_COL),
        keys,
        [SLICE_COL, EVENT_TIME_COL],
        value_cols,
        aggregator,
    ).select(
        *keys,
        EVENT_TIME_COL,
        *(
            aggregator.combine(f"{name}_before", name).alias(name)
            for name in value_cols
        ),
    )
    # A small timeline means the skew comes from duplicate timestamps; broadcast to avoid a shuffle.
    return lookup_join(
        df,
        broadcast_if_small(running_df) if is_broadcastable(timeline_df) else running_df,
        [*keys, EVENT_TIME_COL],
    )


def as_of(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    aggregator: Aggregator,
    is_heavy: Column | None,
) -> DataFrame:
    """Add point-in-time aggregates of each key's events, up to and including the row's event time.

    Both inputs must have non-null ``keys`` and ``EVENT_TIME_COL``; all other columns of
    ``events_df`` are aggregated. Rows and events are never joined pairwise. ``is_heavy`` is the
    hot key predicate from ``skew.heavy_keys``.
    """

    def aggregate_with_window(df: DataFrame, events_df: DataFrame) -> DataFrame:
        tagged_df = df.withColumn("_is_row", F.lit(True))
        agg_exprs = {
            name: aggregator.aggregate(name).over(cumulative_window(keys))
            for name in _value_columns(events_df, keys)
        }
        combined_df = tagged_df.unionByName(
            events_df, allowMissingColumns=True
        ).withColumns(agg_exprs)
        return combined_df.filter("_is_row").drop("_is_row")

    def aggregate_with_slices(df: DataFrame, events_df: DataFrame) -> DataFrame:
        return sliced_as_of_join(df, events_df, keys, aggregator)

    return apply_with_skew_split(
        is_heavy, aggregate_with_window, aggregate_with_slices, df, events_df
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
    value_exprs: Mapping[str, Column],
    is_heavy: Column | None,
) -> DataFrame:
    """Add a per-key rolling sum of each value over (t - duration, t], including timestamp ties."""

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: trailing_sum(expr, keys, duration)
                for name, expr in value_exprs.items()
            }
        )

    def aggregate_with_slices(df: DataFrame) -> DataFrame:
        events_df = interval_events(
            df,
            keys,
            F.col(EVENT_TIME_COL),
            F.col(EVENT_TIME_COL) + to_micros(duration),
            value_exprs,
        )
        return sliced_as_of_join(df, events_df, keys, SUM)

    return apply_with_skew_split(
        is_heavy, aggregate_with_window, aggregate_with_slices, df
    )
