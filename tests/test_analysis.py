import json

import pytest
from pyspark.sql import functions as F

from riskloom.operators import audit
from riskloom.plans import analysis, cases
from riskloom.sources.audit_log import read_daily_lines
from riskloom.sources.stores import AppendLog
from riskloom.vocabulary import STAGES
from tests.one_by_one import investigate_sequentially
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_reply,
    make_request,
    make_risky_request,
    collect_rows,
    write_tables,
)


def index_by_request_id(rows):
    return {row["request_id"]: row for row in rows}


@pytest.fixture(scope="module")
def expected(plain):
    """Build the expected decisions and stage reasons from the per-stage reference results."""
    requests, triage, risk, compliance = (
        index_by_request_id(plain(name))
        for name in (
            "score_requests",
            "triage_scores",
            "risk_scores",
            "compliance_summary",
        )
    )
    findings = index_by_request_id(investigate_sequentially(plain))
    decisions = []
    for row in plain("stream_decisions"):
        key = row["request_id"]
        stage_count = row["audit_event_count"]
        finding = findings.get(key, {"llm_used": False, "reasoning": None})
        texts = [
            triage[key]["reason"],
            risk[key]["explanation"],
            compliance[key]["summary"],
        ]
        texts = [*texts, finding["reasoning"]][:stage_count]
        details = {
            "texts": texts,
            "reasons": [
                prefix + text for (_, _, prefix), text in zip(STAGES, texts) if text
            ],
            "policy_verdicts": (
                compliance[key]["policy_verdicts"] if stage_count > 1 else []
            ),
        }
        decisions.append(requests[key] | triage[key] | row | finding | details)
    return decisions


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("analysis"))


@pytest.fixture(scope="module")
def decided(spark, data_dir, folder):
    return analysis.analyze_requests(spark, data_dir, folder)


def test_decisions_match_combined_stage_results(decided, expected):
    actual_df = decided.drop("trace_id")
    assert_same_rows(
        actual_df, [{name: row[name] for name in actual_df.columns} for row in expected]
    )
    decisions = index_by_request_id(collect_rows(decided))
    assert all(
        row["trace_id"] in (None, decisions[row["request_id"]]["trace_id"])
        for row in expected
    )
    assert all(row["trace_id"] for row in decisions.values())


def test_audit_log_write_is_idempotent_with_one_event_per_stage(
    spark, data_dir, folder, decided, expected
):
    files_before = list_data_files(folder)
    events_df = analysis.audit_log_write(spark, data_dir, folder)
    assert list_data_files(folder) == files_before

    trace_ids = {row["request_id"]: row["trace_id"] for row in collect_rows(decided)}
    expected_events = [
        {
            "request_id": row["request_id"],
            "agent_name": agent,
            "action": action,
            "trace_id": trace_ids[row["request_id"]],
            "transaction_id": row["transaction_id"],
            "dataset_source": row["dataset_source"] or "live",
            "decision": row["decision"] if stage == 3 else None,
            "risk_score": [
                row["triage_score"],
                row["risk_score"],
                None,
                row["risk_score"],
            ][stage],
            "reason": text,
            "scenario_type": row["scenario_type"] if stage == 0 else None,
            "policy_result": row["policy_verdicts"][0] if stage == 2 else None,
            "llm_used": stage == 3 and row["llm_used"],
            "prompt_hash": stage == 3 and row["outcome"] != "gated",
            "event_date": row["received_at"].date(),
        }
        for row in expected
        for stage, ((agent, action, _), text) in enumerate(zip(STAGES, row["texts"]))
    ]
    actual_df = events_df.withColumn("prompt_hash", F.isnotnull("prompt_hash"))
    assert_same_rows(actual_df.drop("event_id"), expected_events)
    assert events_df.select("event_id").distinct().count() == len(expected_events)


def test_written_audit_log_is_valid_and_excludes_customer_data(spark, folder, decided):
    lines_df = read_daily_lines(spark, f"{folder}/audit_log")
    parsed = collect_rows(audit.parse_lines(lines_df))
    fields = {name for row in parsed for name in json.loads(row["line"])}
    assert parsed and not any(row["violations"] for row in parsed)
    assert all(row["log_date"] == row["event_time"].date() for row in parsed)
    assert not fields & {"customer_id", "device_id", "evidence", "prompt"}


def test_invalid_requests_are_quarantined(spark, folder, decided, plain):
    quarantined_df = analysis.DecisionRecords.at(spark, folder).quarantine.read()
    validation_results = plain("validate_requests", "request_id, violations")
    invalid_rows = [row for row in validation_results if row["violations"]]
    assert_same_rows(quarantined_df.select("request_id", "violations"), invalid_rows)


def test_opens_one_case_per_newly_escalated_transaction(
    spark, data_dir, folder, decided, expected, plain
):
    existing_cases = plain("review_cases")
    seen_ids = {case["transaction_id"] for case in existing_cases}
    new_cases = []
    for row in sorted(
        expected, key=lambda row: (row["received_at"], row["request_id"])
    ):
        if row["decision"] == "escalate" and row["transaction_id"] not in seen_ids:
            seen_ids.add(row["transaction_id"])
            new_cases.append(
                {**row, "status": "open", "created_at": row["received_at"]}
            )

    opened_df = cases.open_cases(spark, data_dir, folder).drop("case_id")
    assert new_cases
    assert_same_rows(
        opened_df,
        [{name: row[name] for name in opened_df.columns} for row in new_cases],
    )
    store = cases.CaseStore(spark, folder)
    assert store.open(
        analysis.DecisionRecords.at(spark, folder).decisions.read()
    ).isEmpty()
    assert store.current().select("case_id").distinct().count() == len(
        existing_cases
    ) + len(new_cases)


def test_rerun_recovers_from_failed_final_write(spark, tmp_path, out_dir, monkeypatch):
    requests = [make_request(1), make_risky_request(2), make_request(3, amount=-1.0)]
    # The LLM reply is synthetic test data.
    replies = [make_reply(1, "t2", '{"decision": "approve", "reasoning": ""}')]
    input_dir = write_tables(
        tmp_path / "in", score_requests=requests, review_replies=replies
    )
    original_append = AppendLog.append

    def fail_on_decisions(log, *args):
        if log.path.endswith("/decisions"):
            raise OSError("storage went away")
        return original_append(log, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendLog, "append", fail_on_decisions)
        analysis.analyze_requests(spark, input_dir, out_dir)
    records = analysis.decide_request_table(spark, input_dir, out_dir)
    assert [log.read().count() for log in vars(records).values()] == [1, 2, 5, 1]
    reviewed_row = index_by_request_id(collect_rows(records.decisions.read()))[2]
    assert (reviewed_row["decision"], reviewed_row["llm_used"]) == ("approve", True)
    assert len(reviewed_row["reasons"]) == 3
