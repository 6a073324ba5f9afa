"""All LLM responses in this file are synthetic test data."""

import hashlib
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from riskloom import ReviewLimits, Rules
from riskloom.operators.investigation import Investigator
from riskloom.operators.prompts import with_verdicts
from riskloom.plans import inputs, review
from tests.one_by_one import investigate_sequentially
from tests.support import (
    ReferenceSqlRunner,
    assert_same_rows,
    at,
    collect_column_by_key,
    make_df,
    make_reply,
    make_risky_request,
    collect_rows,
    write_tables,
)

BLOCK_RESPONSE = '{"decision": "block", "confidence": 0.9, "reasoning": "new device"}'


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_verdict_parsing_applies_defaults_and_escalates_malformed_responses(spark):
    default_reasoning = "No reasoning provided"
    parseable_responses = {
        '{"decision": "BLOCK", "confidence": "0.9"}': ("block", 0.9, default_reasoning),
        ' {"decision": " flag", "confidence": 7, "reasoning": ""}\n': (
            "escalate",
            7.0,
            "",
        ),
        '{"decision": 1, "decision": "flag", "reasoning": 5}': (
            "flag",
            0.0,
            default_reasoning,
        ),
        '{"Decision": "flag", "x": {"decision": "approve"}}': (
            "escalate",
            0.0,
            default_reasoning,
        ),
        '{"confidence": " +5.e-1\\t\\n"}': ("escalate", 0.5, default_reasoning),
        '{"confidence": -1e-1, "reasoning": "caf\\u00e9"}': ("escalate", -0.1, "café"),
        '{"decision": "flag", "reasoning": {"a": 1, "a": 2}}': (
            "flag",
            0.0,
            default_reasoning,
        ),
    }
    malformed_responses = [
        *(
            None,
            "",
            "[1]",
            "null",
            f"{BLOCK_RESPONSE} Hope that helps.",
            f"```json\n{BLOCK_RESPONSE}\n```",
        ),
        *(
            '{"decision": null}',
            '{"decision": ["flag"]}',
            '{"decision": {"a": 1, "a": 2}}',
        ),
        *('{"confidence": null}', '{"confidence": true}', '{"confidence": "high"}'),
        *('{"confidence": "0. 9"}', '{"confidence": "NaN"}', "😀" * 300),
    ]
    error_prefix = "LLM response parse failed — escalating. Raw: "
    expected = {
        text: (True, *verdict) for text, verdict in parseable_responses.items()
    } | {
        text: (False, "escalate", 0.0, error_prefix + (text or "")[:200])
        for text in malformed_responses
    }
    verdicts_df = with_verdicts(
        make_df(spark, "response string", [(text,) for text in expected])
    )
    assert {row[0]: tuple(row[1:]) for row in verdicts_df.collect()} == expected


@pytest.mark.parametrize("budget", [50, 3])
def test_investigation_matches_sequential_reference(spark, data_dir, plain, budget):
    limits = ReviewLimits(calls_per_batch=budget)
    actual_df = review.investigation_run(spark, data_dir, limits=limits)
    assert_same_rows(actual_df, investigate_sequentially(plain, limits))


@pytest.mark.parametrize("budget", [0, 4, 30])
def test_multi_page_retry_storms_match_sequential_reference(spark, tmp_path, budget):
    rng = random.Random(budget)
    transaction_ids = rng.choices(
        ["storm", "rare", "silent"], weights=[100, 1, 1], k=600
    )
    requests = [
        make_risky_request(
            n,
            at(hours=10, minutes=20 * rng.randrange(12)),
            transaction_id=transaction_id,
        )
        for n, transaction_id in enumerate(transaction_ids)
    ]
    replies = [
        make_reply(1, "storm", BLOCK_RESPONSE),
        make_reply(2, "rare", "unreadable"),
        make_reply(3, "silent", ""),
    ]
    input_dir = write_tables(tmp_path, score_requests=requests, review_replies=replies)
    limits = ReviewLimits(calls_per_batch=budget)
    actual_df = review.investigation_run(spark, input_dir, limits=limits)
    assert_same_rows(
        actual_df, investigate_sequentially(ReferenceSqlRunner(input_dir), limits)
    )


def test_llm_calls_are_not_repeated_and_prompts_are_not_stored(
    spark, tmp_path, out_dir
):
    input_dir = write_tables(
        tmp_path / "in", score_requests=[make_risky_request(n) for n in range(5)]
    )
    queue_df = inputs.review_queue(spark, input_dir, Rules())
    call_log = tmp_path / "tally"

    def fake_llm(row):
        with call_log.open("a") as log_file:
            log_file.write(f"{row['request_id']} ")
        return '{"decision": "flag"}'

    limits = ReviewLimits(calls_per_batch=3)
    review.run_review(
        queue_df.filter("request_id < 2"), Investigator(fake_llm), out_dir, limits
    )
    verdicts_df = review.run_review(queue_df, Investigator(fake_llm), out_dir, limits)
    assert call_log.read_text().split() == ["0", "1", "2"]
    assert Counter(row["outcome"] for row in collect_rows(verdicts_df)) == {
        "called": 3,
        "gated": 2,
    }
    for table_dir in Path(out_dir).iterdir():
        assert "policy_failures" not in str(
            spark.read.parquet(str(table_dir)).collect()
        )


def test_hosted_model_calls_respect_limits_and_escalate_on_failure(spark, tmp_path):
    def endpoint(body):
        transaction_id = json.loads(body["messages"][1]["content"])["transaction_id"]
        if transaction_id == "t1":
            raise TimeoutError
        request_summary = (
            f"{body['model']} {body['max_tokens']} {body['messages'][0]['content']}"
        )
        content = json.dumps({"decision": "block", "reasoning": request_summary})
        response = json.dumps({"choices": [{"message": {"content": content}}]})
        return {"t0": (200, response), "t2": (429, "slow down"), "t3": (200, "{}")}[
            transaction_id
        ]

    input_dir = write_tables(
        tmp_path, score_requests=[make_risky_request(n) for n in range(5)]
    )
    limits = ReviewLimits(
        model="tiny", system_text="Decide.", calls_per_batch=4, max_tokens=64
    )
    verdicts_df = review.hosted_review_calls(spark, input_dir, endpoint, limits=limits)
    succeeded, *escalated = collect_rows(verdicts_df.orderBy("request_id"))
    assert (succeeded["decision"], succeeded["reasoning"]) == (
        "block",
        "tiny 64 Decide.",
    )
    assert succeeded["llm_used"] and len(succeeded["prompt_hash"]) == 64
    assert {(row["decision"], row["llm_used"]) for row in escalated} == {
        ("escalate", False)
    }
    assert [row["outcome"] for row in escalated] == [
        "called",
        "called",
        "called",
        "gated",
    ]


def test_prompt_fingerprints_are_derived_from_evidence_and_model(
    spark, data_dir, plain
):
    limits = ReviewLimits(model="other")
    evidence_by_request = {
        row["request_id"]: row["evidence"] for row in plain("investigation_queue")
    }
    evidence_counts = Counter(evidence_by_request.values())
    actual = collect_rows(review.fingerprint_prompts(spark, data_dir, limits=limits))
    assert {row["request_id"]: row["evidence"] for row in actual} == evidence_by_request
    for row in actual:
        payload = {
            "model": "other",
            "system": limits.system_text,
            "user": row["evidence"],
        }
        payload_json = json.dumps(payload, separators=(",", ":"), ensure_ascii=False)
        assert row["prompt_hash"] == sha256(f"{limits.system_text}||{row['evidence']}")
        assert row["cache_key"] == sha256(payload_json)
        assert row["same_prompt_count"] == evidence_counts[row["evidence"]]


def test_cached_response_is_valid_from_its_timestamp_until_one_hour_ttl(
    spark, tmp_path, either_weight
):
    offsets = [-2.0, -1e-6, 0.0, 3599.999999, 3600.0, 3600.0]
    requests = [
        make_risky_request(n, at(seconds=s), transaction_id="t")
        for n, s in enumerate(offsets)
    ]
    replies = [
        make_reply(1, "t", "first"),
        make_reply(2, "t", "second"),
        make_reply(3, "t", ""),
    ]
    input_dir = write_tables(tmp_path, score_requests=requests, review_replies=replies)
    actual_df = review.reuse_responses(spark, input_dir)
    expected_reply_ids = {0: None, 1: None, 2: 2, 3: 2, 4: None, 5: None}
    assert (
        collect_column_by_key(actual_df, "reply_id", by="request_id")
        == expected_reply_ids
    )
    assert [
        row["request_id"] for row in collect_rows(actual_df.filter("needs_call"))
    ] == [0]
