"""Derived tables shared as inputs across jobs.

A table is read from the data directory if an earlier job materialized it and it is up to date.
Otherwise it is derived lazily from the upstream layer or the input tables, so any job can also
run standalone.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.operators import audit, layers, prompts, replay, requests
from riskloom.operators.decisions import assess
from riskloom.plans.retention import read_bronze_with_archive
from riskloom.settings import Rules
from riskloom.sources import files, lakehouse, layout
from riskloom.sources.lakehouse import Lakehouse, MissingTableError, Table
from riskloom.sources.tables import repartition_if_small, read_table, table_path

_BRONZE_INPUT_TABLES = {
    lakehouse.CARD_BRONZE.name: "card_rows",
    lakehouse.TRANSACTION_BRONZE.name: "raw_transactions",
}


def _input_path(table: Table, data_dir: str) -> str:
    bronze = [table, *table.upstream()][-1]
    return table_path(data_dir, _BRONZE_INPUT_TABLES[bronze.name])


def _derive_layer(lake: Lakehouse, table: Table, data_dir: str) -> DataFrame:
    path = _input_path(table, data_dir)
    if not table.sources:
        build_bronze = (
            layers.card_bronze
            if table is lakehouse.CARD_BRONZE
            else layers.transaction_bronze
        )
        return build_bronze(
            read_table(lake.spark, data_dir, _BRONZE_INPUT_TABLES[table.name]), path
        )
    (source,) = table.sources
    if table is lakehouse.TRANSACTION_GOLD and lake.is_current(source, path):
        return layers.transaction_gold(read_bronze_with_archive(lake))
    source_df = read_or_derive_layer(lake, source, data_dir)
    if table is lakehouse.CARD_SILVER:
        return layers.card_silver(source_df)
    if table is lakehouse.CARD_GOLD:
        return layers.card_gold(source_df)
    # The raw amounts give the same scaling statistics and avoid parsing every timestamp.
    return layers.transaction_gold(
        source_df, read_table(lake.spark, data_dir, "raw_transactions")
    )


def read_or_derive_layer(lake: Lakehouse, table: Table, data_dir: str) -> DataFrame:
    """Read a bronze, silver or gold layer if it is up to date; otherwise derive it lazily."""
    if lake.is_current(table, _input_path(table, data_dir)):
        return lake.read(table)
    return _derive_layer(lake, table, data_dir)


def materialize_layer(lake: Lakehouse, table: Table, data_dir: str) -> DataFrame:
    """Read a bronze, silver or gold layer, materializing it first if it is missing or stale."""
    path = _input_path(table, data_dir)
    if lake.is_current(table, path):
        return lake.read(table)
    return lake.replace(table, _derive_layer(lake, table, data_dir), path)


def ensure_transaction_bronze(lake: Lakehouse, data_dir: str) -> None:
    """Load the raw transactions into bronze, unless it is up to date or has been amended."""
    if not lake.is_amended(lakehouse.TRANSACTION_BRONZE):
        materialize_layer(lake, lakehouse.TRANSACTION_BRONZE, data_dir)


def card_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw card rows with event time and lineage."""
    return read_or_derive_layer(
        Lakehouse(spark, data_dir), lakehouse.CARD_BRONZE, data_dir
    )


def card_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete card rows with IDs and features."""
    return read_or_derive_layer(
        Lakehouse(spark, data_dir), lakehouse.CARD_GOLD, data_dir
    )


def transaction_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with parsed timestamps and lineage, including merged and landed rows."""
    return read_or_derive_layer(
        Lakehouse(spark, data_dir), lakehouse.TRANSACTION_BRONZE, data_dir
    )


def transaction_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that have a valid timestamp and a finite amount, with features."""
    return read_or_derive_layer(
        Lakehouse(spark, data_dir), lakehouse.TRANSACTION_GOLD, data_dir
    )


def gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return both gold tables, keyed by the names used in reports."""
    return {
        "cards": card_gold(spark, data_dir),
        "transactions": transaction_gold(spark, data_dir),
    }


def replay_results(
    spark: SparkSession, data_dir: str, needs_cards: bool = True
) -> DataFrame:
    """Return decisions for all gold transactions. Card rows are only guaranteed if ``needs_cards``."""
    lake = Lakehouse(spark, data_dir)
    results_table = lakehouse.REPLAY_RESULTS
    freshness_checks = (
        lake.is_current(gold, _input_path(gold, data_dir))
        for gold in results_table.sources
    )
    if lake.is_current(results_table) and all(freshness_checks):
        return lake.read(results_table)
    transactions = transaction_gold(spark, data_dir)
    features = feature_store(spark, data_dir)
    if needs_cards:
        return replay.replay_gold_tables(
            card_gold(spark, data_dir), transactions, features
        )
    return replay.replay(replay.transaction_inputs(transactions, features))


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of all recorded model runs."""
    lake = Lakehouse(spark, data_dir)
    if lake.has_runs(lakehouse.MODEL_METRICS):
        return lake.read_runs(lakehouse.MODEL_METRICS)
    return read_table(spark, data_dir, "model_runs")


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature map for each transaction."""
    store = layout.feature_store(spark, data_dir)
    if store.exists():
        return store.read()
    return requests.latest_loads(read_table(spark, data_dir, "feature_loads"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest profile, preferring live profiles from the payment stream."""
    batch_store = layout.profile_store(spark, data_dir)
    live_store = layout.live_profiles(spark, data_dir)
    batch_profiles = (
        batch_store.read()
        if batch_store.versions()
        else read_table(spark, data_dir, "customer_profiles")
    )
    if not live_store.exists():
        return batch_profiles
    live_profiles = live_store.read().select(*schemas.CUSTOMER_PROFILES.names)
    return live_profiles.union(
        batch_profiles.join(live_profiles, "customer_id", "left_anti").select(
            *live_profiles.columns
        )
    )


def review_queue(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Return the valid scoring requests that are high risk and fail at least one policy."""
    decision_inputs = requests.prepare_decision_inputs(
        read_table(spark, data_dir, "score_requests"),
        feature_store(spark, data_dir),
        profiles(spark, data_dir),
    )
    return prompts.review_queue(assess(decision_inputs, rules))


def audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw audit log lines, repartitioned if needed so parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "audit_lines"))


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated audit events.

    Reparses the audit lines table if the last load from it was interrupted or it has changed
    since. Raises ``MissingTableError`` if the last load was from daily folders and was interrupted.
    """
    events_table = layout.audit_events(spark, data_dir)
    load_metadata = files.read_metadata(
        spark, layout.audit_load_metadata_path(data_dir)
    )
    if load_metadata and load_metadata["table"] is None:
        if not load_metadata["finished"]:
            raise MissingTableError(
                "The last load of the audit events was stopped. Run it again."
            )
        return events_table.read()
    load_finished = bool(load_metadata and load_metadata["finished"])
    if load_finished and audit_lines_version(spark, data_dir) in (
        load_metadata["table"],
        None,
    ):
        return events_table.read()
    events = audit.extract_valid_events(audit.parse_lines(audit_lines(spark, data_dir)))
    return (
        audit.deduplicate_events(events.unionByName(events_table.read()))
        if load_finished
        else events
    )


def audit_lines_version(spark: SparkSession, data_dir: str) -> str | None:
    """Return a fingerprint that changes whenever the audit lines table changes."""
    return files.fingerprint(spark, table_path(data_dir, "audit_lines"))
