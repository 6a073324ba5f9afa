"""Decision pipeline: triage, risk scoring, policy checks and investigation of high-risk rows.

The pipeline is a row-wise projection with no shuffles or Python UDFs, so it supports both batch
and streaming. Scores, verdicts and reasons are separate columns, so Spark can prune unused ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import policies, scores
from riskloom.functions.reuse import built_once
from riskloom.functions.text import empty_as_null
from riskloom.operators.frames import Steps, with_missing_columns, with_steps
from riskloom.settings import DEFAULT_RULES, Rules
from riskloom.vocabulary import POLICY_VERDICT_COLUMNS, STAGES


def with_triage(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``triage_score``, ``early_approve`` and ``triage_reason``."""
    return with_steps(df, _triage_steps(rules))


def with_risk(df: DataFrame) -> DataFrame:
    """Add ``risk_score``, ``risk_level`` and ``risk_reason``."""
    return with_steps(df, _risk_steps())


def with_policies(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each policy's verdict, ``policy_results``, ``failed_policies`` and their summary."""
    return with_steps(df, _policy_steps(rules))


def assess(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run triage, risk scoring and policy checks on every row, and add ``needs_review``.

    Only a finite ``amount`` is required. Missing optional columns trigger no signals, and
    without history columns the customer is treated as unidentified.
    """
    with_defaults = with_missing_columns(df, _optional_input_defaults())
    scored = with_policies(with_risk(with_triage(with_defaults, rules)), rules)
    meets_review_criteria = (F.col("risk_score") >= rules.investigate_from) & F.col(
        "any_failed"
    )
    return scored.withColumn(
        "needs_review", ~F.col("early_approve") & meets_review_criteria
    )


def conclude(assessed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the final decision, with the score and reasons from the stages each row reached.

    Early approvals report their triage score and no policy results. Rows that need review use
    their review columns, or are escalated to manual review if those columns are missing.
    """
    return with_missing_columns(assessed, no_review()).withColumns(
        _decision_columns(rules)
    )


def decide(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run the full pipeline without an LLM, escalating every row that needs review."""
    return conclude(assess(df, rules), rules)


@built_once
def no_history() -> dict[str, Column]:
    """Return history defaults for an unidentified customer, counting only the current payment."""
    return {
        "tx_count_24h": F.lit(1).cast("long"),
        "usual_countries": F.array().cast("array<string>"),
        "known_country_count": F.lit(0).cast("long"),
        "country_known": F.lit(False),
        "known_device_count": F.lit(0).cast("long"),
        "device_known": F.lit(False),
    }


@built_once
def no_review() -> dict[str, Column]:
    """Return the default review columns used when no LLM was called."""
    return {
        "review_decision": F.lit("escalate"),
        "confidence": F.lit(0.0),
        "reasoning": F.lit("LLM call gated — escalating to human review"),
        "llm_used": F.lit(False),
        "prompt_hash": F.lit(None).cast("string"),
        "latency_ms": F.lit(0.0),
    }


@built_once
def _optional_input_defaults() -> dict[str, Column]:
    numeric_cols = ("normalised_amount", *scores.COMPONENT_WEIGHTS)
    return {
        **dict.fromkeys(numeric_cols, F.lit(None).cast("double")),
        **dict.fromkeys(
            ("channel", "country", "device_id"), F.lit(None).cast("string")
        ),
        "hour_of_day": F.lit(None).cast("int"),
        **no_history(),
    }


@built_once
def _triage_steps(rules: Rules) -> Steps:
    signals = scores.triage_signals()
    early_approve = F.col("triage_score") < rules.early_approval_below
    prefix = F.when(early_approve, "Low-risk triage: ").otherwise("")
    reason = F.concat(prefix, scores.explanation(signals, "no risk signals"))
    return [
        {"triage_score": scores.score(signals)},
        {"early_approve": early_approve, "triage_reason": reason},
    ]


@built_once
def _risk_steps() -> Steps:
    signals = scores.risk_signals()
    level = scores.risk_level(F.col("risk_score"))
    messages = scores.explanation(signals, "no significant signals")
    reason = F.format_string("Risk score %.2f (%s): %s", "risk_score", level, messages)
    return [
        {"risk_score": scores.score(signals)},
        {"risk_level": level, "risk_reason": reason},
    ]


@built_once
def _policy_steps(rules: Rules) -> Steps:
    checks = policies.all_policies(rules)
    return [
        {POLICY_VERDICT_COLUMNS[check.name]: check.verdict() for check in checks},
        {
            "policy_results": F.array(*(check.result() for check in checks)),
            "failed_policies": policies.policies_with_verdict("fail"),
            "any_failed": F.lit("fail").isin(
                *map(F.col, POLICY_VERDICT_COLUMNS.values())
            ),
            "compliance_reason": policies.compliance_summary(),
        },
    ]


@built_once
def _decision_columns(rules: Rules) -> dict[str, Column]:
    early_approve = F.col("early_approve")
    needs_review = F.col("needs_review")
    risk_score = F.col("risk_score")
    # Inline each stage's expressions instead of referencing its columns, so reason strings are
    # only built for rows that reach that stage.
    stage_exprs = {
        **_triage_steps(rules)[-1],
        **_risk_steps()[-1],
        **_policy_steps(rules)[-1],
    }
    messages = (
        stage_exprs["triage_reason"],
        F.when(~early_approve, stage_exprs["risk_reason"]),
        F.when(~early_approve, stage_exprs["compliance_reason"]),
        F.when(needs_review, empty_as_null(F.col("reasoning"))),
    )
    reasons = (
        F.concat(F.lit(prefix), message)
        for (_, _, prefix), message in zip(STAGES, messages)
    )
    return {
        "decision": F.when(early_approve, "approve")
        .when(needs_review, F.col("review_decision"))
        .when(risk_score >= rules.block_from, "block")
        .when((risk_score >= rules.flag_from) | F.col("any_failed"), "flag")
        .otherwise("approve"),
        "model_version": F.when(early_approve, "triage-v1")
        .when(needs_review, "investigation-v1")
        .otherwise("rules-v1"),
        "risk_score": F.when(early_approve, F.col("triage_score")).otherwise(
            risk_score
        ),
        "risk_level": F.when(early_approve, "low").otherwise(F.col("risk_level")),
        "policy_results": F.when(early_approve, F.array()).otherwise(
            stage_exprs["policy_results"]
        ),
        "failed_policies": F.when(early_approve, F.array()).otherwise(
            stage_exprs["failed_policies"]
        ),
        "reasons": F.array_compact(F.array(*reasons)),
    }
