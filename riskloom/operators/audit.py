"""Derive audit events from decisions, parse them from log lines, and aggregate them."""

import sys
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import schemas, vocabulary
from riskloom.functions import strict_json
from riskloom.functions.ids import deterministic_uuid
from riskloom.functions.privacy import count_card_numbers, mask_card_numbers
from riskloom.functions.reuse import built_once
from riskloom.functions.times import parse_instant, utc_date
from riskloom.functions.validation import all_rules_pass, violations
from riskloom.operators.frames import with_missing_columns, with_column_evaluated_once
from riskloom.operators.skew import first_per_key, last_per_key
from riskloom.settings import DEFAULT_LIMITS, DEFAULT_RULES, ReviewLimits, Rules
from riskloom.vocabulary import CLOSING_AGENT, STAGES

AGENTS = [agent for agent, _, _ in STAGES]

_REQUIRED_FIELDS = (
    "event_id",
    "trace_id",
    "transaction_id",
    "agent_name",
    "action",
    "timestamp",
)
_UNCHECKED_FIELDS = ("schema_version", "metadata")


def _parse_bounded_number(highest: float, value: Column) -> Column:
    number = strict_json.as_number(value)
    return F.when(number.between(0, highest), number)


# Parser for each validated log field. Values of the wrong type or out of range parse as null.
_FIELD_PARSERS = {
    **dict.fromkeys(
        (*_REQUIRED_FIELDS, "model_version", "prompt_hash"), strict_json.as_string
    ),
    "timestamp": lambda value: parse_instant(strict_json.as_string(value)),
    "dataset_source": partial(strict_json.as_code, allowed=vocabulary.DATASET_SOURCES),
    "decision": partial(strict_json.as_code, allowed=vocabulary.DECISIONS),
    "scenario_type": partial(strict_json.as_code, allowed=vocabulary.SCENARIOS),
    "policy_result": partial(strict_json.as_code, allowed=vocabulary.VERDICTS),
    "risk_score": partial(_parse_bounded_number, 1.0),
    "latency_ms": partial(_parse_bounded_number, sys.float_info.max),
    "llm_used": strict_json.as_boolean,
    "reasons": strict_json.as_strings,
}


def build_stage_events(decisions: DataFrame) -> DataFrame:
    """Build one audit record per stage a decision reached, without customer or device identifiers.

    Event ids are deterministic in the request and stage, so reruns produce the same ids.
    """
    events = decisions.select("*", F.inline(_stages_reached())).withColumns(
        _event_fields()
    )
    return events.selectExpr(*schemas.AUDIT_RECORDS.names)


@built_once
def _stages_reached() -> Column:
    stages = (
        F.struct(
            F.lit(agent).alias("agent_name"),
            F.lit(action).alias("action"),
            F.substr(F.get("reasons", index), F.lit(len(prefix) + 1)).alias("reason"),
        )
        for index, (agent, action, prefix) in enumerate(STAGES)
    )
    version = F.col("model_version")
    n_stages = (
        F.when(version == "triage-v1", 1).when(version == "rules-v1", 3).otherwise(4)
    )
    return F.slice(F.array(*stages), 1, n_stages)


@built_once
def _event_fields() -> dict[str, Column]:
    is_triage, _, is_compliance, is_investigation = (
        F.col("agent_name") == agent for agent in AGENTS
    )
    return {
        "schema_version": F.lit(vocabulary.SCHEMA_VERSION),
        "event_id": deterministic_uuid(
            "event", F.col("request_id"), F.col("agent_name")
        ),
        "decision": F.when(is_investigation, F.col("decision")),
        "risk_score": F.when(is_triage, F.col("triage_score")).when(
            ~is_compliance, F.col("risk_score")
        ),
        "reasons": F.array(F.coalesce("reason", F.lit(""))),
        "scenario_type": F.when(is_triage, F.col("scenario_type")),
        "policy_result": F.when(is_compliance, F.get("policy_results", 0)["verdict"]),
        "llm_used": is_investigation & F.col("llm_used"),
        "prompt_hash": F.when(is_investigation, F.col("prompt_hash")),
        "latency_ms": F.when(is_investigation, F.col("latency_ms")).otherwise(0.0),
        "timestamp": F.col("received_at"),
        "metadata": F.create_map(
            F.lit("request_id"), F.col("request_id").cast("string")
        ),
    }


def build_closing_events(decisions: DataFrame) -> DataFrame:
    """Build one audit record per final decision, regardless of which stage produced it."""
    closing_rows = decisions.withColumns(
        {"agent_name": F.lit(CLOSING_AGENT), "action": F.lit("decide")}
    )
    shared_fields = (
        "schema_version",
        "event_id",
        "policy_result",
        "latency_ms",
        "timestamp",
        "metadata",
    )
    events = closing_rows.withColumns(
        {name: _event_fields()[name] for name in shared_fields}
    )
    return events.selectExpr(*schemas.AUDIT_RECORDS.names)


def final_decisions(events: DataFrame) -> DataFrame:
    """Return each request's closing event and stage-ordered ``agents``, using only loaded events."""
    request_id = (
        F.get_json_object("metadata", "$.request_id")
        .try_cast("long")
        .alias("request_id")
    )
    closing_event = F.max(
        F.when(F.col("agent_name") == CLOSING_AGENT, F.struct(*events.columns))
    )
    agents = F.array_intersect(
        F.lit([*AGENTS, CLOSING_AGENT]), F.collect_set("agent_name")
    )
    requests = events.groupBy(request_id).agg(
        agents.alias("agents"), closing_event.alias("closing")
    )
    return requests.dropna().select("request_id", "agents", "closing.*")


def logged_request_id() -> Column:
    """Extract the request id from an audit record produced by ``build_stage_events``."""
    return F.col("metadata")["request_id"].try_cast("long").alias("request_id")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate log lines, adding typed event fields, ``is_good`` and ``violations``.

    A line that is not exactly one JSON object has the single violation ``json``.
    """
    record, values, fields = _line_parser_columns()
    lineage_defaults = {
        "source_file": F.lit(None).cast("string"),
        "line_no": F.lit(None).cast("long"),
    }
    lines = with_missing_columns(lines, lineage_defaults)
    parsed = with_column_evaluated_once(
        with_column_evaluated_once(lines, "_record", record), "_values", values
    )
    return parsed.withColumns(fields).drop("_record", "_values")


@built_once
def _line_parser_columns() -> tuple[Column, Column, dict[str, Column]]:
    """Build expressions for a line's JSON ``_record``, its typed ``_values`` and output fields."""
    record = F.col("_record")
    parsed = F.col("_values")
    raw = {
        name: strict_json.field(record, name)
        for name in (*_FIELD_PARSERS, *_UNCHECKED_FIELDS)
    }
    rules = {name: parsed[name].isNotNull() for name in _FIELD_PARSERS}
    for name in rules.keys() - _REQUIRED_FIELDS:
        rules[name] |= raw[name].isNull()
    defaults = {
        "dataset_source": F.lit("live"),
        "reasons": F.array(),
        "model_version": F.lit("rules-v1"),
        "llm_used": F.lit(False),
        "latency_ms": F.lit(0.0),
    }
    is_object = strict_json.is_object(record)
    fields = {
        **{name: strict_json.as_text(raw[name]) for name in _UNCHECKED_FIELDS},
        **{name: parsed[name] for name in _FIELD_PARSERS if name != "timestamp"},
        **{
            name: F.coalesce(parsed[name], default)
            for name, default in defaults.items()
        },
        "event_time": parsed["timestamp"],
        "is_good": is_object & all_rules_pass(rules),
        "violations": F.when(is_object, violations(rules)).otherwise(
            F.array(F.lit("json"))
        ),
    }
    values = F.struct(
        *(parser(raw[name]).alias(name) for name, parser in _FIELD_PARSERS.items())
    )
    return strict_json.parse(F.col("line"), raw), values, fields


def extract_valid_events(parsed: DataFrame) -> DataFrame:
    """Extract events from valid lines, keeping the first occurrence of any duplicate."""
    return deduplicate_events(
        parsed.filter("is_good").selectExpr(*schemas.AUDIT_EVENTS.names)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest log line."""
    return first_per_key(events, ["event_id"], ["line_id", "source_file"])


def redact_events(events: DataFrame, mask: str = "[card]") -> DataFrame:
    """Mask card numbers in ``reasons`` and count them in ``masked_count``."""
    reasons = F.col("reasons")
    return events.withColumns(
        {
            "reasons": mask_card_numbers(reasons, mask),
            "masked_count": count_card_numbers(reasons),
        }
    )


def build_audit_trails(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per trace with its agents, decision, timing, reasons and completeness.

    Only ``agents`` and ``reasons`` require collecting a trace's events. Other columns are partially
    aggregated before the shuffle, and Spark prunes the list columns when callers do not use them.
    """
    stage = F.array_position(F.lit(AGENTS), F.col("agent_name"))
    with_stage = events.withColumn(
        "stage", F.when(stage > 0, stage).otherwise(len(AGENTS) + 1)
    )
    sort_key = F.struct("stage", "event_time", "line_id")

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), sort_key))

    sorted_events = F.sort_array(
        F.collect_list(F.struct(sort_key, "agent_name", "reasons"))
    )
    # Bitmask with one bit per stage: exactly the first n stages give 2^n - 1.
    stage_mask = F.bit_or(F.pow(2, F.col("stage") - 1).cast("int"))

    def has_only_first_stages(n_stages: int) -> Column:
        return (F.count("*") == n_stages) & (stage_mask == 2**n_stages - 1)

    approved_early = has_only_first_stages(1) & (
        last_non_null("risk_score") < rules.early_approval_below
    )
    return with_stage.groupBy("trace_id").agg(
        F.min_by("transaction_id", sort_key).alias("transaction_id"),
        sorted_events["agent_name"].alias("agents"),
        F.flatten(sorted_events["reasons"]).alias("reasons"),
        last_non_null("decision").alias("decision"),
        last_non_null("risk_score").alias("risk_score"),
        F.bool_or("llm_used").alias("llm_used"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.sum("latency_ms").alias("total_latency_ms"),
        F.count("*").alias("event_count"),
        (
            approved_early.eqNullSafe(True)
            | has_only_first_stages(3)
            | has_only_first_stages(4)
        ).alias("complete"),
    )


def outcomes_by_label(trails: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count transactions by the outcome of their latest trace and their ground-truth label."""
    outcome = F.coalesce(
        "decision",
        F.when(~F.col("complete"), "incomplete")
        .when(F.col("event_count") == 1, "early_approval")
        .otherwise("rules"),
    )
    trace_outcomes = trails.select(
        "transaction_id", "trace_id", "ended_at", "risk_score", outcome.alias("outcome")
    )
    labels = (
        transactions.filter(F.col("label").isin(0, 1))
        .groupBy("transaction_id")
        .agg(F.max("label").alias("label"))
    )
    return (
        last_per_key(trace_outcomes, ["transaction_id"], ["ended_at", "trace_id"])
        .join(labels, "transaction_id", "left")
        .groupBy("outcome", "label")
        .agg(
            F.count("*").alias("transaction_count"),
            F.avg("risk_score").alias("avg_risk_score"),
        )
    )


def daily_review_usage(
    events: DataFrame, limits: ReviewLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate LLM calls, cache hits, gated investigations and estimated cost per day."""
    is_investigation = F.col("agent_name") == "investigation"
    llm_skipped = is_investigation & ~F.col("llm_used")
    calls = F.count_if(is_investigation & F.col("llm_used"))
    cost = calls * limits.price_per_call
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count_distinct("trace_id").alias("trace_count"),
        F.count_if(is_investigation).alias("investigations"),
        calls.alias("llm_calls"),
        F.count_if(llm_skipped & F.isnotnull("prompt_hash")).alias("cache_hits"),
        F.count_if(llm_skipped & F.isnull("prompt_hash")).alias("gated"),
        cost.alias("estimated_cost"),
        (calls > limits.calls_per_batch).alias("over_call_limit"),
        (cost > limits.daily_cost_limit).alias("over_cost_limit"),
    )
