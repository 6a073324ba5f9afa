"""Sequential reference implementation used to verify the distributed investigation job."""

from collections import Counter

from riskloom import ReviewLimits

GATED_VERDICT = ("escalate", 0.0, "LLM call gated — escalating to human review")
PARSE_FAILURE_VERDICT = (
    "escalate",
    0.0,
    "LLM response parse failed — escalating. Raw: ",
)


def get_latest_verdicts(reference_sql) -> dict:
    """Map each transaction to the verdict of its latest reply, or None if that reply is empty."""
    verdicts = {row["reply_id"]: row for row in reference_sql("parse_verdicts")}
    latest_verdicts = {}
    for reply in sorted(
        reference_sql("review_replies"), key=lambda reply: reply["reply_id"]
    ):
        parsed = verdicts[reply["reply_id"]]
        verdict = (parsed["decision"], parsed["confidence"], parsed["reasoning"])
        latest_verdicts[reply["transaction_id"]] = (
            verdict if reply["response"] else None
        )
    return latest_verdicts


def investigate_sequentially(
    reference_sql, limits: ReviewLimits = ReviewLimits()
) -> list[dict]:
    """Return the expected ``investigation_run`` rows for the tables ``reference_sql`` queries."""
    verdicts = get_latest_verdicts(reference_sql)
    queue = reference_sql("investigation_queue")
    calls_by_day, cache, findings = Counter(), {}, []
    for row in sorted(queue, key=lambda row: (row["received_at"], row["request_id"])):
        received_at = row["received_at"]
        verdict = verdicts.get(row["transaction_id"])
        day = received_at.date()
        cache_key = (received_at.date(), row["evidence"])
        if calls_by_day[day] >= limits.calls_per_batch:
            outcome, verdict = "gated", GATED_VERDICT
        elif (
            cache_key in cache
            and received_at - cache[cache_key] < limits.cache_lifetime
        ):
            outcome = "cached"
        else:
            outcome = "called"
            calls_by_day[day] += 1
            if verdict:
                cache[cache_key] = received_at
        findings.append(
            {
                "request_id": row["request_id"],
                "transaction_id": row["transaction_id"],
                "batch_date": day,
                "outcome": outcome,
                **dict(
                    zip(
                        ("decision", "confidence", "reasoning"),
                        verdict or PARSE_FAILURE_VERDICT,
                    )
                ),
                "llm_used": outcome == "called" and verdict is not None,
            }
        )
    return findings
