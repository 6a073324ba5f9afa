"""Run each request scoring stage in isolation, to explain decisions and tune the rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import policies
from riskloom.functions.numbers import is_finite
from riskloom.operators import decisions, requests
from riskloom.plans import inputs
from riskloom.settings import DEFAULT_RULES, Rules
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.stores import write_with_quarantine
from riskloom.sources.tables import read_table
from riskloom.vocabulary import POLICY_VERDICT_COLUMNS


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid requests, quarantine invalid ones and return each request's invalid fields."""
    validated_df = requests.with_violations(_read_requests(spark, data_dir))
    stored_df = write_with_quarantine(
        validated_df, f"{resolve_output_dir(spark, out_dir)}/checked_requests"
    )
    return stored_df.select(
        "request_id", "violations", (F.size("violations") == 0).alias("accepted")
    )


def apply_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing request fields with their default values."""
    return requests.with_defaults(_read_requests(spark, data_dir)).select(
        "request_id",
        "transaction_id",
        "schema_version",
        "trace_id",
        "currency",
        "channel",
        "dataset_source",
        "timestamp",
        "defaulted",
    )


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features sent with each request, falling back to the feature store."""
    feature_store = inputs.feature_store(spark, data_dir)
    enriched_df = requests.with_features(_read_requests(spark, data_dir), feature_store)
    return enriched_df.select(
        "request_id", "feature_source", *requests.features_as_arrays("features")
    )


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer profile fields that the policies use for each request."""
    return _read_requests_with_profiles(spark, data_dir).select(
        "request_id",
        "tx_count_24h",
        "usual_countries",
        "known_device_count",
        "device_known",
    )


def triage_scores(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the lightweight triage score, early-approval flag and reason for each request."""
    return decisions.with_triage(
        _read_scorable_requests(spark, data_dir), rules
    ).select(
        "request_id",
        "triage_score",
        "early_approve",
        F.col("triage_reason").alias("reason"),
    )


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score, risk level and contributing signals for each request."""
    return decisions.with_risk(_read_scorable_requests(spark, data_dir)).select(
        "request_id",
        "risk_score",
        "risk_level",
        F.col("risk_reason").alias("explanation"),
    )


def score_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score of each feature load using only its feature map."""
    features = F.col("features")
    amount = F.coalesce(features["amount"], features["Amount"], F.lit(0.0))
    loads_df = read_table(spark, data_dir, "feature_loads")
    flattened_df = loads_df.withColumns(
        {"amount": amount, **requests.feature_inputs("features")}
    )
    return decisions.with_risk(flattened_df).select(
        "load_id", "transaction_id", "risk_score"
    )


def check_velocity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check each request against the 24-hour velocity limit, using the customer profile's count."""
    return _select_policy_results(
        _read_requests_with_profiles(spark, data_dir), policies.velocity_policy(rules)
    )


def check_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request with a non-null country against the customer's usual countries."""
    with_country_df = _read_requests_with_profiles(spark, data_dir).filter(
        F.isnotnull("country")
    )
    return _select_policy_results(with_country_df, policies.geo_policy()).drop(
        "threshold", "observed_value"
    )


def check_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request's device against the customer's known devices."""
    results_df = _select_policy_results(
        _read_requests_with_profiles(spark, data_dir), policies.device_policy()
    )
    return results_df.drop("threshold", "observed_value")


def check_amount(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check each finite amount against the high and critical thresholds."""
    finite_amount_df = _read_requests(spark, data_dir).filter(is_finite("amount"))
    return _select_policy_results(finite_amount_df, policies.amount_policy(rules))


def compliance_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize all four policy verdicts per request, even if triage would approve it early."""
    return _evaluate_policies(spark, data_dir, rules).select(
        "request_id",
        F.array(*POLICY_VERDICT_COLUMNS.values()).alias("policy_verdicts"),
        "any_failed",
        F.col("compliance_reason").alias("summary"),
    )


def policy_results(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per request and policy, with the verdict, threshold and observed value."""
    return _evaluate_policies(spark, data_dir, rules).select(
        "request_id", F.inline("policy_results")
    )


def decide_without_context(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a decision for each valid request using only its amount, channel and features.

    This mirrors a stateless scoring service. Without the hour of day or the customer profile, only
    the amount policy can fail. Compare with the full decisions to measure the effect of context.
    """
    valid_df = requests.filter_valid_requests(_read_requests(spark, data_dir))
    input_df = requests.with_score_inputs(
        valid_df, inputs.feature_store(spark, data_dir)
    )
    return decisions.decide(input_df.drop("hour_of_day"), rules).select(
        "request_id",
        "transaction_id",
        "decision",
        "risk_score",
        "risk_level",
        "model_version",
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def _read_scorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    finite_amount_df = _read_requests(spark, data_dir).filter(is_finite("amount"))
    return requests.with_score_inputs(
        finite_amount_df, inputs.feature_store(spark, data_dir)
    )


def _read_requests_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.with_profiles(
        _read_requests(spark, data_dir), inputs.profiles(spark, data_dir)
    )


def _evaluate_policies(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    eligible_df = _read_requests_with_profiles(spark, data_dir).filter(
        is_finite("amount") & F.isnotnull("country")
    )
    return decisions.with_policies(eligible_df, rules)


def _select_policy_results(rows: DataFrame, policy: policies.Policy) -> DataFrame:
    return rows.withColumn("result", policy.result()).select("request_id", "result.*")
