from datetime import timedelta

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators import running, skew
from riskloom.operators.running import EVENT_TIME_COL
from tests.support import (
    collect_column_by_key,
    get_final_plan,
    make_df,
    session_settings,
)

KEY_COLUMNS = ["key"]

# Rows of (key, time, value). The narrow time range produces ties and gaps of exactly one window.
timeline_strategy = st.lists(
    st.tuples(st.sampled_from("abc"), st.integers(-12, 12), st.integers(-5, 5)),
    min_size=20,
    max_size=80,
)
few_examples = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, num_rows, 1, 8).withColumn("key", key)


def test_heavy_keys_matches_only_hot_keys(spark):
    with session_settings(spark, {skew.HOT_KEY_SETTING: "5000"}):
        df = make_skewed_df(spark, 30_000)
        hot_keys = (
            df.filter(skew.heavy_keys(df, KEY_COLUMNS))
            .select(*KEY_COLUMNS)
            .distinct()
            .collect()
        )
        assert [row.key for row in hot_keys] == [0]
        assert skew.heavy_keys(make_skewed_df(spark, 6_000), KEY_COLUMNS) is None


def test_heavy_keys_keeps_most_frequent_keys_when_over_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "_LISTED_HEAVY_KEYS", 3)
    df = spark.range(100).selectExpr("floor(sqrt(id)) AS key")
    with session_settings(spark, {skew.HOT_KEY_SETTING: "5"}):
        assert {
            row.key for row in df.filter(skew.heavy_keys(df, KEY_COLUMNS)).collect()
        } == {7, 8, 9}


def test_lookup_join_with_aggregate_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        df = make_skewed_df(spark, 60_000)
        joined_df = skew.lookup_join(df, df.groupBy(*KEY_COLUMNS).count(), KEY_COLUMNS)
        aggregated_df = joined_df.groupBy(*KEY_COLUMNS).agg(
            F.sum("id"), F.max("count").alias("size")
        )
        assert "skew=true" in get_final_plan(aggregated_df.filter("size > 1"))


@pytest.mark.parametrize(
    ("rows", "width", "small"),
    [(10, 10, True), (300_000, 1, False), (40, 1_000_000, False)],
)
def test_only_tables_measured_as_small_are_broadcast(spark, rows, width, small):
    lookup_df = spark.range(rows).selectExpr(
        "id AS key", f"repeat('x', {width}) AS text"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew.lookup_join(
            make_skewed_df(spark, 3), skew.broadcast_if_small(lookup_df), KEY_COLUMNS
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == small


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = skew.top_n_per_key(
        make_skewed_df(spark, 9_000).filter("key = 0"), "key", ["id"], 3
    )
    assert "Partial" in get_final_plan(top_df)
    assert sorted(row.id for row in top_df.collect()) == [0, 3, 6]


def test_quantile_slices_are_balanced_for_skewed_event_times(spark):
    times_df = spark.range(32_000).select(
        F.expr("if(id < 31000, id, id * 1000000000)").alias(EVENT_TIME_COL)
    )
    slice_sizes_df = (
        running.with_quantile_slices(times_df, EVENT_TIME_COL)
        .groupBy(running.SLICE_COL)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_000


@few_examples
@given(rows=timeline_strategy)
@example(rows=[])
def test_trailing_sums_match_brute_force(spark, rows):
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    timeline_df = make_df(
        spark, f"n int, key string, {EVENT_TIME_COL} long, value long", indexed_rows
    )
    window_size = timedelta(microseconds=4)
    is_heavy = F.col("key") != "c"
    result_df = running.with_trailing_sums(
        timeline_df, KEY_COLUMNS, window_size, {"total": F.col("value")}, is_heavy
    )
    assert collect_column_by_key(result_df, "total", by="n") == {
        n: sum(
            value
            for event_key, event_ts, value in rows
            if event_key == key and ts - 4 < event_ts <= ts
        )
        for n, key, ts, _ in indexed_rows
    }


@few_examples
@given(rows=timeline_strategy, events=timeline_strategy)
@example(rows=[("a", 0, 0), ("c", 0, 0)], events=[])
def test_as_of_join_matches_brute_force(spark, rows, events):
    indexed_rows = [(n, key, ts) for n, (key, ts, _) in enumerate(rows)]
    result_df = running.as_of(
        make_df(spark, f"n int, key string, {EVENT_TIME_COL} long", indexed_rows),
        make_df(spark, f"key string, {EVENT_TIME_COL} long, value long", events),
        KEY_COLUMNS,
        running.MAX,
        is_heavy=F.col("key") != "c",
    )
    assert collect_column_by_key(result_df, "value", by="n") == {
        n: max(
            (
                value
                for event_key, event_ts, value in events
                if event_key == key and event_ts <= ts
            ),
            default=None,
        )
        for n, key, ts in indexed_rows
    }
