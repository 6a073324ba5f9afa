"""Evaluation of transactions against point-in-time customer history."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.policies import device_policy, geo_policy, velocity_policy
from riskloom.operators import decisions, history, replay, reports
from riskloom.plans import inputs
from riskloom.settings import DEFAULT_RULES, Rules
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.stores import replace_table

ROW_KEY_COLUMNS = ("transaction_id", "customer_id", "transaction_timestamp")


def velocity_24h(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the customer's rolling 24-hour count and the velocity verdict for each transaction."""
    velocity_df = history.with_velocity(
        inputs.transaction_gold(spark, data_dir).select(*ROW_KEY_COLUMNS)
    )
    verdict = velocity_policy(rules).verdict()
    return velocity_df.select(
        *ROW_KEY_COLUMNS, "tx_count_24h", verdict.alias("velocity_verdict")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each transaction's country and device against customer history as of a day earlier."""
    return _read_gold_with_history(spark, data_dir).select(
        *ROW_KEY_COLUMNS,
        "usual_countries",
        "known_device_count",
        geo_policy().verdict().alias("geo_verdict"),
        device_policy().verdict().alias("device_verdict"),
    )


def decide_with_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute and store transaction decisions, using customer history so all policies apply."""
    decisions_df = decisions.decide(
        _read_decision_inputs(spark, data_dir), rules
    ).select(
        *ROW_KEY_COLUMNS,
        "decision",
        "risk_score",
        "risk_level",
        "model_version",
        "failed_policies",
    )
    return replace_table(
        decisions_df, f"{resolve_output_dir(spark, out_dir)}/results/history_decisions"
    )


def policy_backtest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare policy verdicts with the labels and count those skipped by early approval."""
    return reports.policy_backtest(
        decisions.assess(_read_decision_inputs(spark, data_dir), rules)
    )


def scenario_accuracy_with_history(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute accuracy per attack scenario with customer history available to the policies."""
    return reports.scenario_accuracy(
        decisions.decide(_read_decision_inputs(spark, data_dir), rules)
    )


def _read_gold_with_history(
    spark: SparkSession, data_dir: str, *more: str
) -> DataFrame:
    gold = inputs.transaction_gold(spark, data_dir)
    return history.with_history(
        gold.select(*ROW_KEY_COLUMNS, "country", "device_id", *more)
    )


def _read_decision_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    scoring_cols = ("amount", "normalised_amount", "channel", "hour_of_day")
    history_df = _read_gold_with_history(
        spark, data_dir, *scoring_cols, "label", "scenario_type", "dataset_source"
    )
    return replay.with_stored_components(
        history_df, inputs.feature_store(spark, data_dir)
    )
