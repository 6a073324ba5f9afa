"""Skew-tolerant joins, deduplication and top-N selection for data with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.scratch import checkpoint_dataframe

HOT_KEY_SETTING = "spark.riskloom.heavyKeyRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 200
_LISTED_HEAVY_KEYS = 50_000
_SALT_BUCKETS = 64
_BROADCAST_ROWS = 200_000
_BROADCAST_THRESHOLD_BYTES = 32 * 2**20
_KEYS_PER_BLOOM_WORD = 6
_MAX_BLOOM_WORDS = 1_000_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should sort."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table that has at most one row per join key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle, which is
    not the case after an aggregation on the same key. Adding the key's hash to the join keys
    forces that shuffle and stops downstream steps from inheriting a partitioning that puts the
    hot key back in a single partition.
    """
    key_hash = F.xxhash64(*keys)
    rows, table = (df.withColumn("_key_hash", key_hash) for df in (rows, table))
    return rows.join(table, ["_key_hash", *keys], how).drop("_key_hash")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a checkpointed table is within the broadcast row and size limits."""
    if table.count() > _BROADCAST_ROWS:
        return False
    json_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (json_bytes or 0) <= _BROADCAST_THRESHOLD_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a table that is usually small and add a broadcast hint if it fits the limits.

    Without the hint, Spark only learns a derived table's size after shuffling both join sides.
    """
    table = checkpoint_dataframe(table)
    return F.broadcast(table) if is_broadcastable(table) else table


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, semi or anti ``lookup_join`` against a checkpointed table that few rows match.

    A small table is broadcast. For a larger one, a size-bounded Bloom filter is broadcast instead,
    and only the rows that pass it are shuffled for the exact join. ``rows`` may be scanned twice.
    """
    if is_broadcastable(table):
        return lookup_join(rows, F.broadcast(table), keys, how)
    num_words = min(table.count() // _KEYS_PER_BLOOM_WORD + 1, _MAX_BLOOM_WORDS)
    key_hash = f"xxhash64(`{'`, `'.join(keys)}`)"
    word_index = F.expr(f"({key_hash} >>> 24) % {num_words}").alias("_word")
    bitmask = F.expr(
        " | ".join(
            f"(1L << int(({key_hash} >>> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
    )
    bloom_df = table.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    probed_df = rows.select("*", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates_df, unmatched_df = (
        probed_df.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    joined_df = lookup_join(candidates_df, table, keys, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def filter_by_keys(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join existing rows to the incoming keys, avoiding a shuffle if the key set is small."""
    if existing_df.isEmpty():
        return existing_df
    return lookup_join(
        existing_df,
        broadcast_if_small(incoming_df.select(*keys).distinct()),
        keys,
        "left_semi",
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable,
    agg_by_fn: Callable,
) -> DataFrame:
    """Keep one row per key, aggregating each column separately so Spark can prune unused ones.

    Only identical rows may tie on ``order``. Each ``agg_by_fn`` call shuffles a copy of the sort
    key, so the ``order`` columns themselves share a single ``agg_fn`` aggregate.
    """
    sort_key = F.struct(*order) if len(order) > 1 else F.col(*order)

    def aggregate_column(name: str) -> Column:
        return (
            agg_fn(sort_key)[name]
            if len(order) > 1 and name in order
            else agg_by_fn(name, sort_key)
        )

    value_cols = (name for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(
        *(aggregate_column(name).alias(name) for name in value_cols)
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Unlike a window, this pre-aggregates map-side."""
    return _deduplicate_by_key(rows, keys, order, F.max, F.max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Unlike a window, this pre-aggregates map-side."""
    return _deduplicate_by_key(rows, keys, order, F.min, F.min_by)


def top_n_per_key(
    rows: DataFrame, key: str, order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, ranking within salt buckets first to limit skew."""
    salt = F.pmod(F.xxhash64(*order), _SALT_BUCKETS)
    for partition_cols in ([key, salt], [key]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        rows = (
            rows.withColumn("_place", row_number)
            .filter(F.col("_place") <= count)
            .drop("_place")
        )
    return rows


def heavy_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Counts are estimated from a sample, which is safe because the predicate only routes rows
    between two exact methods. It covers at most the 50,000 largest keys; any key beyond that cap
    has less than 1/50,000 of all rows, roughly a normal load for one task.
    """
    threshold = get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash = f"xxhash64(`{'`, `'.join(keys)}`)"
    key_counts_df = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(F.expr(key_hash)).count()
    )
    hot_keys_df = key_counts_df.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    hot_hashes = ", ".join(str(row[0]) for row in hot_keys_df.take(_LISTED_HEAVY_KEYS))
    return F.expr(f"{key_hash} IN ({hot_hashes})") if hot_hashes else None


def apply_with_skew_split(
    is_heavy: Column | None,
    regular_fn: Callable[..., DataFrame],
    hot_key_fn: Callable[..., DataFrame],
    *input_dfs: DataFrame,
) -> DataFrame:
    """Apply ``hot_key_fn`` to hot key rows and ``regular_fn`` to the rest, then union the results.

    Inputs to ``hot_key_fn`` are checkpointed because it reads them several times, so pass only
    the required columns.
    """
    if is_heavy is None:
        return regular_fn(*input_dfs)
    regular_df = regular_fn(*(rows.filter(~is_heavy) for rows in input_dfs))
    return regular_df.unionByName(
        hot_key_fn(*(checkpoint_dataframe(rows.filter(is_heavy)) for rows in input_dfs))
    )
