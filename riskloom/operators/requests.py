"""Prepare scoring requests: validate, apply defaults, and join features and customer profiles."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ids import deterministic_uuid
from riskloom.functions.reuse import built_once
from riskloom.functions.scores import COMPONENT_WEIGHTS
from riskloom.functions.times import utc_hour
from riskloom.functions.validation import (
    all_rules_pass,
    request_rules,
    request_violations,
    violations,
)
from riskloom.operators.skew import last_per_key, lookup_join
from riskloom.vocabulary import SCHEMA_VERSION


def with_violations(requests: DataFrame) -> DataFrame:
    """Add a ``violations`` column listing the fields that fail validation."""
    return requests.withColumn("violations", request_violations())


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass all validation rules."""
    return requests.filter(all_rules_pass(request_rules()))


def filter_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with their ``violations``."""
    return with_violations(requests.filter(~all_rules_pass(request_rules())))


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill missing fields with defaults and list their names in ``defaulted``."""
    return requests.withColumns(_fields_with_defaults())


@built_once
def _fields_with_defaults() -> dict[str, Column]:
    defaults = {
        "channel": F.lit("online"),
        "currency": F.lit("EUR"),
        "dataset_source": F.lit("live"),
        "schema_version": F.lit(SCHEMA_VERSION),
        "timestamp": F.col("received_at"),
        "trace_id": deterministic_uuid(
            "trace", F.col("request_id"), F.unix_micros("received_at")
        ),
    }
    return {
        **{name: F.coalesce(name, value) for name, value in defaults.items()},
        "defaulted": violations({name: F.isnotnull(name) for name in defaults}),
    }


def latest_loads(loads: DataFrame) -> DataFrame:
    """Return the latest feature load per transaction, even if that load is empty."""
    return last_per_key(loads, ["transaction_id"], ["loaded_at", "load_id"])


def with_features(
    requests: DataFrame, feature_store: DataFrame, keep: Callable[[str], Column] = F.col
) -> DataFrame:
    """Set ``features`` to the inline features if any, falling back to the feature store, then null.

    ``feature_source`` records which was used. ``keep`` can prune the maps before the shuffle.
    """
    selected_features = F.when(F.size("features") > 0, keep("features"))
    stored_features = feature_store.select(
        "transaction_id", selected_features.alias("_stored")
    )
    joined = lookup_join(
        requests.withColumn("features", selected_features),
        stored_features,
        ["transaction_id"],
    )
    source = F.when(F.isnotnull("features"), "inline").when(
        F.isnotnull("_stored"), "store"
    )
    return joined.withColumns(
        {
            "feature_source": source.otherwise("none"),
            "features": F.coalesce("features", "_stored"),
        }
    ).drop("_stored")


def component_inputs(features_col: str) -> dict[str, Column]:
    """Extract the card components used for scoring from a feature map column."""
    return {name: F.col(features_col)[name.upper()] for name in COMPONENT_WEIGHTS}


def feature_inputs(features_col: str) -> dict[str, Column]:
    """Extract all features used for scoring from a feature map column."""
    return {
        "normalised_amount": F.col(features_col)["normalised_amount"],
        **component_inputs(features_col),
    }


def features_as_arrays(features_col: str) -> list[Column]:
    """Split a feature map into key-sorted ``feature_names`` and ``feature_values`` (empty if null)."""
    entries = F.coalesce(F.sort_array(F.map_entries(features_col)), F.array())
    return [
        entries["key"].alias("feature_names"),
        entries["value"].alias("feature_values"),
    ]


def with_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich requests with the customer profile columns that the policies need.

    A customer without a profile defaults to one transaction and no history. Devices are exploded
    and joined to avoid copying or scanning a large device array for each request.
    """

    def compact_or_empty(name: str) -> Column:
        return F.coalesce(F.array_compact(name), F.array()).alias(name)

    profile_lookup = profiles.select(
        "customer_id",
        F.coalesce("tx_count_24h", F.lit(0)).alias("tx_count_24h"),
        compact_or_empty("usual_countries"),
        F.array_size(compact_or_empty("known_devices")).alias("known_device_count"),
    )
    device_id = F.explode(F.array_distinct("known_devices")).alias("device_id")
    device_lookup = profiles.select(
        "customer_id", device_id, F.lit(True).alias("device_known")
    )
    profile_columns = {
        "tx_count_24h": F.coalesce("tx_count_24h", F.lit(1)),
        "usual_countries": F.coalesce("usual_countries", F.array()),
        "known_country_count": F.coalesce(F.array_size("usual_countries"), F.lit(0)),
        "country_known": F.array_contains(
            "usual_countries", F.col("country")
        ).eqNullSafe(True),
        "known_device_count": F.coalesce("known_device_count", F.lit(0)),
        "device_known": F.isnotnull("device_known"),
    }
    with_device = lookup_join(requests, device_lookup, ["customer_id", "device_id"])
    return lookup_join(with_device, profile_lookup, ["customer_id"]).withColumns(
        profile_columns
    )


def with_score_inputs(requests: DataFrame, feature_store: DataFrame) -> DataFrame:
    """Apply defaults and add the UTC hour and feature columns used for scoring."""

    def build_feature_struct(features_col: str) -> Column:
        return F.struct(
            *(value.alias(name) for name, value in feature_inputs(features_col).items())
        )

    enriched = with_features(
        with_defaults(requests), feature_store, keep=build_feature_struct
    )
    flattened = enriched.select(
        "*", "features.*", utc_hour("timestamp").alias("hour_of_day")
    )
    return flattened.drop("features", "feature_source", "defaulted")


def prepare_decision_inputs(
    requests: DataFrame, feature_store: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the valid requests, enriched with all inputs to the decision cascade."""
    return with_profiles(
        with_score_inputs(filter_valid_requests(requests), feature_store), profiles
    )
