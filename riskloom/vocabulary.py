"""Allowed values for categorical record fields."""

DECISIONS = ("approve", "flag", "block", "escalate")
RISK_LEVELS = ("low", "medium", "high", "critical")
VERDICTS = ("pass", "warn", "fail")
DATASET_SOURCES = ("kaggle", "synthetic", "live")
SCENARIOS = (
    "card_testing",
    "account_takeover",
    "merchant_fraud",
    "velocity_attack",
    "legitimate",
)
CASE_STATUSES = ("open", "under_review", "resolved_fraud", "resolved_legit", "closed")

# Decisions that hold or block a payment and therefore count as fraud predictions.
ADVERSE_DECISIONS = ("flag", "block", "escalate")

# Recorded instead of a decision during replay when a row is rejected or its request fails.
API_ERROR_EVENT = "api_error"
REQUEST_FAILED_EVENT = "request_failed"

# Maps each policy to its verdict column, in the order results are reported.
POLICY_VERDICT_COLUMNS = {
    "velocity_24h": "velocity_verdict",
    "geo_mismatch": "geo_verdict",
    "device_mismatch": "device_verdict",
    "amount_threshold": "amount_verdict",
}

# Decision stages in order, as (audit agent name, audit action, reason prefix).
STAGES = (
    ("triage", "evaluate", "Triage: "),
    ("risk_scoring", "score", "Risk: "),
    ("compliance", "check_policies", "Compliance: "),
    ("investigation", "investigate", "Investigation: "),
)

# Agent name on the audit event that records the final decision.
CLOSING_AGENT = "orchestrator"

SCHEMA_VERSION = "1.0.0"
CARD_SOURCE = "kaggle"

# Placeholder for an unknown customer, merchant, scenario or risk level.
UNKNOWN = "unknown"
