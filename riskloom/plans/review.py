"""LLM investigation of high-risk requests, with cost controls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import prompts
from riskloom.operators.investigation import (
    Investigator,
    investigate,
    recorded_investigator,
)
from riskloom.operators.skew import lookup_join
from riskloom.plans import inputs
from riskloom.settings import (
    DEFAULT_LIMITS,
    DEFAULT_RULES,
    HOSTED_LIMITS,
    ReviewLimits,
    Rules,
)
from riskloom.sources import layout
from riskloom.sources.http_services import Post, chat_model
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.stores import replace_table
from riskloom.sources.tables import read_table


def run_review(
    queue_df: DataFrame,
    investigator: Investigator,
    folder: str,
    limits: ReviewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Investigate queued requests and write the verdicts, with prompt hashes but no prompt text."""
    call_log = layout.review_calls(queue_df.sparkSession, folder)
    verdicts_df = investigate(
        checkpoint_dataframe(queue_df), investigator, call_log, limits
    ).select(
        "request_id",
        "transaction_id",
        "batch_date",
        "outcome",
        F.col("review_decision").alias("decision"),
        "confidence",
        "reasoning",
        "llm_used",
        "prompt_hash",
        "latency_ms",
    )
    return replace_table(verdicts_df, f"{folder}/review_verdicts")


def investigation_queue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the high-risk requests that failed a policy, with the evidence for their review."""
    evidence_columns = {
        "policy_names": F.col("objections.policy_name"),
        "evidence": prompts.evidence(),
    }
    return (
        inputs.review_queue(spark, data_dir, rules)
        .withColumns(evidence_columns)
        .drop("objections")
    )


def fingerprint_prompts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    limits: ReviewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each queued prompt's audit hash, cache key and the number of requests sharing it."""
    queue_df = prompts.with_prompts(
        checkpoint_dataframe(inputs.review_queue(spark, data_dir, rules)), limits
    )
    prompt_counts_df = queue_df.groupBy("prompt_hash").agg(
        F.count("*").alias("same_prompt_count")
    )
    return lookup_join(queue_df, prompt_counts_df, ["prompt_hash"]).select(
        "request_id",
        "transaction_id",
        "evidence",
        "prompt_hash",
        "cache_key",
        "same_prompt_count",
    )


def reuse_responses(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    limits: ReviewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Serve queued requests from unexpired cached replies and flag those that need an LLM call."""
    queue_df = inputs.review_queue(spark, data_dir, rules)
    replies_df = read_table(spark, data_dir, "review_replies")
    return prompts.with_cached_replies(queue_df, replies_df, limits.cache_lifetime)


def parse_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw reply into a decision, escalating any that cannot be parsed."""
    return prompts.with_verdicts(read_table(spark, data_dir, "review_replies")).select(
        "reply_id", "transaction_id", "parsed", "decision", "confidence", "reasoning"
    )


def investigation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    limits: ReviewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Review the queue using recorded replies, applying the daily budget and the response cache."""
    investigator = recorded_investigator(read_table(spark, data_dir, "review_replies"))
    queue_df = inputs.review_queue(spark, data_dir, rules)
    verdicts_df = run_review(
        queue_df, investigator, resolve_output_dir(spark, out_dir), limits
    )
    return verdicts_df.drop("prompt_hash", "latency_ms")


def hosted_review_calls(
    spark: SparkSession,
    data_dir: str,
    endpoint: Post,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    limits: ReviewLimits = HOSTED_LIMITS,
) -> DataFrame:
    """Review the queue with a hosted LLM, within the call and token limits."""
    investigator = Investigator(chat_model(endpoint, limits))
    queue_df = inputs.review_queue(spark, data_dir, rules)
    return run_review(
        queue_df, investigator, resolve_output_dir(spark, out_dir), limits
    )
