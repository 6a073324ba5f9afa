"""Maintain the transaction feature store and the customer profile store used for scoring."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import history, requests
from riskloom.operators.frames import union_all
from riskloom.operators.layers import feature_names
from riskloom.operators.skew import last_per_key, sparse_lookup_join
from riskloom.plans import inputs
from riskloom.sources import layout
from riskloom.sources.lakehouse import CARD_GOLD, TRANSACTION_GOLD, Lakehouse
from riskloom.sources.rolling import MergeOnReadTable
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.stores import SnapshotTable
from riskloom.sources.tables import read_table


def upsert_features(store: MergeOnReadTable, loads_df: DataFrame) -> None:
    """Upsert feature maps by transaction id. An older load never overwrites a newer one."""
    latest_df = requests.latest_loads(loads_df).withColumn(
        "gold_table", F.lit(None).cast("string")
    )
    store.add(checkpoint_dataframe(latest_df))


def publish_gold_features(
    store: MergeOnReadTable, gold_tables: Mapping[str, DataFrame]
) -> None:
    """Overwrite the store with one feature map per gold id, excluding personal data and labels.

    Deduplication prefers the table listed first, then the latest timestamp, then the greatest
    feature vector. ``loaded_at`` is the transaction timestamp, so later bulk loads take precedence.
    Feature names are attached after deduplication to keep them out of the shuffle.
    """
    candidates_df = union_all(
        gold_df.select(
            "transaction_id",
            F.lit(-table_index).cast("long").alias("load_id"),
            F.col("transaction_timestamp").alias("loaded_at"),
            "features",
        )
        for table_index, gold_df in enumerate(gold_tables.values(), start=1)
    )
    deduplicated_df = last_per_key(
        candidates_df, ["transaction_id"], ["load_id", "loaded_at", "features"]
    )
    table_index = (-F.col("load_id")).cast("int")
    names_col = F.element_at(
        F.array(*map(feature_names, gold_tables.values())), table_index
    )
    output_columns = {
        "features": F.map_from_arrays(names_col, "features"),
        "gold_table": F.element_at(F.lit(list(gold_tables)), table_index),
    }
    store.replace(deduplicated_df.withColumns(output_columns))


def look_up_features(ids: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return the stored features per distinct ``transaction_id``, or empty arrays if not found."""
    lookup_ids_df = ids.select("transaction_id").dropna()
    if 2 * lookup_ids_df.count() > store_df.count():
        joined_df = _join_by_exclusion(store_df, lookup_ids_df.distinct())
    else:
        joined_df = lookup_ids_df.distinct().join(store_df, "transaction_id", "left")
    return joined_df.select(
        "transaction_id", "gold_table", *requests.features_as_arrays("features")
    )


def _join_by_exclusion(store_df: DataFrame, lookup_ids_df: DataFrame) -> DataFrame:
    """Left-join ids to the store by anti-joining unrequested ids, to avoid shuffling the maps."""
    join_key = "transaction_id"
    store_df = store_df.dropna(subset=join_key)
    stored_ids_df = store_df.select(join_key, F.lit(True).alias("held"))
    joined_df = lookup_ids_df.withColumn("wanted", F.lit(True)).join(
        stored_ids_df, join_key, "full"
    )
    unmatched_df = checkpoint_dataframe(
        joined_df.filter("wanted IS NULL OR held IS NULL")
    )
    matched_df = sparse_lookup_join(
        store_df, unmatched_df.filter("held").select(join_key), [join_key], "left_anti"
    )
    return matched_df.unionByName(
        unmatched_df.filter("wanted").select(join_key), allowMissingColumns=True
    )


def refresh_profiles(
    store: SnapshotTable,
    transactions: DataFrame,
    as_of: datetime,
    initial: DataFrame | None = None,
) -> None:
    """Refresh the profiles up to ``as_of``, seeding from ``initial`` if no snapshot exists yet."""
    profiles_df = store.read()
    if initial is not None and not store.versions():
        profiles_df = profiles_df.unionByName(initial, allowMissingColumns=True)
    store.publish(history.refresh_customer_profiles(profiles_df, transactions, as_of))


def feature_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = (datetime(2024, 1, 16, tzinfo=UTC),),
) -> DataFrame:
    """Upsert the feature loads in one batch per cutoff, then a final batch for the remainder."""
    store = layout.feature_store(spark, resolve_output_dir(spark, out_dir))
    remaining_df = read_table(spark, data_dir, "feature_loads")
    for cutoff in sorted(cutoffs):
        upsert_features(store, remaining_df.filter(F.col("loaded_at") < cutoff))
        remaining_df = remaining_df.filter(F.col("loaded_at") >= cutoff)
    upsert_features(store, remaining_df)
    feature_columns = requests.features_as_arrays("features")
    return store.read().select(
        "transaction_id", "load_id", "loaded_at", *feature_columns
    )


def gold_feature_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Publish the features of both gold tables, and look up every gold and requested id.

    By default the store is separate from the bulk loads. Pass the data directory as ``store_dir``
    to make the scoring jobs read it instead of the bulk loads.
    """
    lake = Lakehouse.at(spark, out_dir)
    tables = {"cards": CARD_GOLD, "transactions": TRANSACTION_GOLD}
    gold_tables = {
        name: inputs.materialize_layer(lake, table, data_dir)
        for name, table in tables.items()
    }
    store = layout.feature_store(spark, store_dir or f"{lake.root}/gold_features")
    publish_gold_features(store, gold_tables)
    id_sources = (*gold_tables.values(), read_table(spark, data_dir, "score_requests"))
    return look_up_features(
        union_all(df.select("transaction_id") for df in id_sources), store.read()
    )


def customer_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = datetime(2024, 1, 31, tzinfo=UTC),
) -> DataFrame:
    """Update the profile store from the transactions so that the policies use current data."""
    store = layout.profile_store(spark, resolve_output_dir(spark, out_dir))
    initial_df = read_table(spark, data_dir, "customer_profiles")
    refresh_profiles(store, inputs.transaction_gold(spark, data_dir), as_of, initial_df)
    is_new = F.col("added_at").eqNullSafe(as_of)
    return store.read().select(*schemas.CUSTOMER_PROFILES.names, is_new.alias("is_new"))
