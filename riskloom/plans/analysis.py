"""End-to-end decision pipeline for scoring requests, with a durable audit trail of every step."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import audit, decisions, requests
from riskloom.operators.investigation import (
    Investigator,
    investigate,
    recorded_investigator,
    with_findings,
)
from riskloom.operators.prompts import review_queue
from riskloom.parallel import run_concurrently
from riskloom.plans import inputs
from riskloom.settings import DEFAULT_LIMITS, DEFAULT_RULES, ReviewLimits, Rules
from riskloom.sources import layout
from riskloom.sources.audit_log import AuditLog
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.stores import AppendLog
from riskloom.sources.tables import read_table


@dataclass(frozen=True)
class DecisionRecords:
    """The output tables of the decision pipeline."""

    quarantine: AppendLog
    decisions: AppendLog
    audit_log: AuditLog
    calls: AppendLog

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "DecisionRecords":
        """Create handles to the output tables under ``folder``."""
        quarantine_schema = schemas.build_schema(
            *schemas.SCORE_REQUESTS, violations=schemas.STRING_ARRAY
        )
        return cls(
            AppendLog(spark, f"{folder}/quarantine/requests", quarantine_schema),
            AppendLog(spark, f"{folder}/decisions", schemas.DECISIONS),
            AuditLog(spark, f"{folder}/audit_log"),
            layout.review_calls(spark, folder),
        )

    def undecided(self, requests_df: DataFrame) -> DataFrame:
        """Return requests with no decision yet. Predicate pushdown skips older decision files."""
        if not self.decisions.exists():
            return requests_df
        min_received_micros = requests_df.agg(
            F.unix_micros(F.min("received_at"))
        ).first()[0]
        is_recent = F.col("received_at") >= F.timestamp_micros(
            F.lit(min_received_micros).cast("long")
        )
        return requests_df.join(
            self.decisions.read().filter(is_recent), "request_id", "left_anti"
        )


def decide_requests(
    requests_df: DataFrame,
    feature_store_df: DataFrame,
    profiles_df: DataFrame,
    records: DecisionRecords,
    investigator: Investigator | None = None,
    rules: Rules = DEFAULT_RULES,
    limits: ReviewLimits = DEFAULT_LIMITS,
    closing: bool = False,
) -> None:
    """Quarantine invalid requests and write decisions and audit events for pending valid ones.

    Without an ``investigator``, requests that need investigation are escalated. Decisions are
    written last, so a rerun completes an interrupted run without writing duplicates.
    If ``closing`` is set, each final decision is also logged in the same write as its stage events.
    """
    pending_df = records.undecided(requests_df)
    prepared_df, _ = run_concurrently(
        requests_df.sparkSession,
        lambda: checkpoint_dataframe(
            requests.prepare_decision_inputs(pending_df, feature_store_df, profiles_df)
        ),
        lambda: records.quarantine.append_new(
            requests.filter_invalid_requests(requests_df), "request_id"
        ),
    )
    if investigator is not None:
        queue_df = checkpoint_dataframe(
            review_queue(decisions.assess(prepared_df, rules))
        )
        prepared_df = with_findings(
            prepared_df, investigate(queue_df, investigator, records.calls, limits)
        )
    decisions_df = decisions.decide(prepared_df, rules).selectExpr(
        *schemas.DECISIONS.names
    )
    if closing:
        decisions_df = checkpoint_dataframe(decisions_df)
        events_df = audit.build_stage_events(decisions_df).unionByName(
            audit.build_closing_events(decisions_df)
        )
    else:
        events_df = audit.build_stage_events(decisions_df)
    records.audit_log.append_new(events_df)
    records.decisions.append(decisions_df)


def decide_request_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    limits: ReviewLimits = DEFAULT_LIMITS,
    closing: bool = False,
) -> DecisionRecords:
    """Run the decision pipeline on ``score_requests``, replaying recorded investigator replies."""
    records = DecisionRecords.at(spark, resolve_output_dir(spark, out_dir))
    decide_requests(
        read_table(spark, data_dir, "score_requests"),
        inputs.feature_store(spark, data_dir),
        inputs.profiles(spark, data_dir),
        records,
        recorded_investigator(read_table(spark, data_dir, "review_replies")),
        rules,
        limits,
        closing,
    )
    return records


def analyze_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    limits: ReviewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run valid requests through triage, risk scoring, policy checks and review.

    Return each decision with its reasons.
    """
    records = decide_request_table(spark, data_dir, out_dir, rules, limits)
    return records.decisions.read().select(
        "request_id",
        "trace_id",
        "transaction_id",
        "decision",
        "risk_score",
        "risk_level",
        "reasons",
        F.col("policy_results.verdict").alias("policy_verdicts"),
        "llm_used",
        "model_version",
    )


def audit_log_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the decision pipeline and return the audit log: one event per stage a request reached."""
    records = decide_request_table(spark, data_dir, out_dir)
    return records.audit_log.read().select(
        audit.logged_request_id(),
        "agent_name",
        "action",
        "event_id",
        "trace_id",
        "transaction_id",
        "dataset_source",
        "decision",
        "risk_score",
        F.get("reasons", 0).alias("reason"),
        "scenario_type",
        "policy_result",
        "llm_used",
        "prompt_hash",
        "event_date",
    )
