"""Replay of gold rows through the decision cascade, to compare decisions against labels."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.scores import (
    COMPONENT_WEIGHTS,
    AMOUNT_OUTLIER_SIGMAS,
    has_outlier_component,
)
from riskloom.functions.times import format_iso_timestamp
from riskloom.functions.validation import all_rules_pass, request_rules, violations
from riskloom.operators.decisions import decide
from riskloom.operators.frames import checksum, union_all, with_missing_columns
from riskloom.operators.layers import feature_map
from riskloom.operators.requests import component_inputs
from riskloom.operators.skew import broadcast_if_small, lookup_join, sparse_lookup_join
from riskloom.settings import DEFAULT_RULES, Rules
from riskloom.sources.scratch import checkpoint_dataframe
from riskloom.vocabulary import API_ERROR_EVENT, UNKNOWN

SCORER_COLUMNS = (
    "transaction_id",
    "amount",
    "country",
    "channel",
    "device_id",
    "label",
    "dataset_source",
    "scenario_type",
)

_RULE_INPUTS = ("transaction_date", "hour_of_day", "normalised_amount")


def select_scorer_columns(gold: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the eight scorer input columns and any ``extra_columns`` from either gold table."""
    null_defaults = dict.fromkeys(
        ("country", "channel", "device_id"), F.lit(None).cast("string")
    )
    aligned = with_missing_columns(
        gold, {**null_defaults, "scenario_type": F.lit(UNKNOWN)}
    )
    return aligned.select(*SCORER_COLUMNS, *extra_columns)


def service_requests(gold: DataFrame) -> DataFrame:
    """Format either gold table as scoring requests, with party IDs, timestamp and features."""
    optional_columns = [
        name
        for name in ("customer_id", "merchant_id", "currency")
        if name in gold.columns
    ]
    timestamp = format_iso_timestamp("transaction_timestamp").alias("timestamp")
    return select_scorer_columns(
        gold, *optional_columns, timestamp, feature_map(gold).alias("features")
    )


def capped_sample(gold_tables: Iterable[DataFrame], size: int) -> DataFrame:
    """Union each table's first ``size`` scorer input rows by ID, regardless of file order."""
    return union_all(
        select_scorer_columns(gold).orderBy(*SCORER_COLUMNS).limit(size)
        for gold in gold_tables
    )


def _rejection_reason(rules: dict[str, Column]) -> Column:
    message = F.concat(F.lit("Refused for: "), F.array_join(violations(rules), ", "))
    return F.when(~all_rules_pass(rules), message).alias("refusal")


def card_inputs(gold: DataFrame, *extra_columns: str) -> DataFrame:
    """Prepare gold card rows for ``replay``. Only the amount is validated."""
    rejection_reason = _rejection_reason({"amount": request_rules()["amount"]})
    return select_scorer_columns(
        gold, *_RULE_INPUTS, *COMPONENT_WEIGHTS, *extra_columns, rejection_reason
    )


def with_stored_components(
    gold: DataFrame, feature_store: DataFrame, reread: bool = False
) -> DataFrame:
    """Join gold transactions to their stored card components, where any component is an outlier.

    Most stored feature maps trigger no signal, so filtering them out keeps the lookup side small.
    If it is still too large to broadcast, ``reread`` scans ``gold`` twice to avoid a full shuffle.
    """
    components = (
        value.alias(name) for name, value in component_inputs("features").items()
    )
    outliers = feature_store.select("transaction_id", *components).filter(
        has_outlier_component()
    )
    if reread:
        return sparse_lookup_join(
            gold, checkpoint_dataframe(outliers), ["transaction_id"]
        )
    return lookup_join(gold, broadcast_if_small(outliers), ["transaction_id"])


def transaction_inputs(
    gold: DataFrame, feature_store: DataFrame, *extra_columns: str
) -> DataFrame:
    """Prepare gold transactions for ``replay``. A null country passes validation."""
    validated_columns = (
        "amount",
        "country",
        "dataset_source",
        "scenario_type",
        "label",
    )
    rules = {name: request_rules()[name] for name in validated_columns}
    rules["country"] |= F.isnull("country")
    inputs = select_scorer_columns(
        gold, *_RULE_INPUTS, *extra_columns, _rejection_reason(rules)
    )
    return with_stored_components(inputs, feature_store, reread=True)


def daily_checksums(inputs: DataFrame) -> dict[str, str]:
    """Return a checksum per date of all inputs that affect its results.

    Every new row shifts all z-scores slightly, so only those that trigger a signal are included,
    formatted as they appear in the signal's message.
    """
    z_score = F.col("normalised_amount")
    outlier_z_score = F.when(
        z_score > AMOUNT_OUTLIER_SIGMAS, F.format_string("%.2f", z_score)
    )
    by_date = inputs.withColumn("normalised_amount", outlier_z_score).groupBy(
        "transaction_date"
    )
    checksums = by_date.agg(checksum(inputs.columns).alias("checksum"))
    return dict(
        checksums.select(F.col("transaction_date").cast("string"), "checksum").collect()
    )


def replay(inputs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the result columns to every input row. Rejected rows get an error result.

    Replay uses no customer history and no LLM, so investigations are escalated. Decisions are
    computed inside the query plan, where per-row latency is not meaningful, so it is set to 0.
    """

    def override_if_rejected(column: str, error_value: Column | str | float) -> Column:
        return F.when(F.isnotnull("refusal"), error_value).otherwise(F.col(column))

    # Without history, no verdict uses these columns. Drop them to avoid reading or shuffling them.
    return decide(inputs.drop("country", "device_id"), rules).withColumns(
        {
            "decision": override_if_rejected("decision", API_ERROR_EVENT),
            "risk_score": override_if_rejected("risk_score", 0.0),
            "risk_level": override_if_rejected("risk_level", UNKNOWN),
            "reasons": F.to_json(override_if_rejected("reasons", F.array("refusal"))),
        }
    )


def replay_gold_tables(
    cards: DataFrame,
    transactions: DataFrame,
    feature_store: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay both gold tables and return the combined results."""
    inputs = union_all(
        [card_inputs(cards), transaction_inputs(transactions, feature_store)]
    )
    return replay(inputs, rules).selectExpr(*schemas.REPLAY_RESULTS.names)
