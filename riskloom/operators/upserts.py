"""Upserts into date-partitioned tables that rewrite only the affected partitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import sparse_lookup_join
from riskloom.sources.dated import (
    DatePartitionedTable,
    distinct_dates,
    date_partition_filter,
)
from riskloom.sources.scratch import checkpoint_dataframe


def upsert_by_line(
    table: DatePartitionedTable,
    incoming_df: DataFrame,
    key: str,
    beats: Callable[[Column, Column], Column],
) -> None:
    """Upsert incoming rows (one per key), replacing all rows with that key in any partition.

    A row is written if its key has no existing ``line_id`` or if
    ``beats(incoming_line_id, max_existing_line_id)`` is true. The upsert is therefore idempotent,
    and the result does not depend on how rows are batched across runs.
    """
    if not table.exists():
        table.overwrite_dates(incoming_df)
        return
    table.finish_changes()
    date_col = table.date_column
    existing_df = table.read()
    incoming_df = checkpoint_dataframe(incoming_df)
    matched_df = (
        sparse_lookup_join(existing_df, incoming_df.select(key), [key], "left_semi")
        .groupBy(key)
        .agg(
            F.max("line_id").alias("held"),
            F.collect_set(F.struct(date_col)).alias("held_on"),
        )
    )
    should_upsert = F.isnull("held") | beats(F.col("line_id"), F.col("held"))
    upserts_df = checkpoint_dataframe(
        incoming_df.join(matched_df, key, "left").filter(should_upsert)
    )
    dates_per_key = F.array_append(
        F.coalesce(f"held_on.{date_col}", F.array()), F.col(date_col)
    )
    affected_dates = distinct_dates(upserts_df, F.explode(dates_per_key))
    if affected_dates:
        affected_df = existing_df.filter(
            date_partition_filter(date_col, affected_dates)
        )
        unchanged_df = sparse_lookup_join(
            affected_df, upserts_df.select(key), [key], "left_anti"
        )
        table.rewrite_dates(
            unchanged_df.unionByName(upserts_df.drop("held", "held_on")), affected_dates
        )
