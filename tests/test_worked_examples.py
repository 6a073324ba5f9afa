"""Test jobs on small synthetic inputs against hand-calculated results."""

import math
from datetime import date

from pytest import approx

from riskloom.plans import (
    audit,
    detectors,
    history,
    quality,
    replay,
    reports,
    requests,
    rule_quality,
)
from tests.support import (
    at,
    card,
    collect_column_by_key,
    make_event_line,
    make_payment,
    write_tables,
)


def run_job(spark, input_dir, job, **tables) -> list[tuple]:
    return sorted(
        map(tuple, job(spark, write_tables(input_dir, **tables)).collect()), key=repr
    )


def log(*events: dict) -> list[dict]:
    return [
        {
            "line_id": n,
            "log_date": at().date(),
            "line": make_event_line(str(n), **event),
        }
        for n, event in enumerate(events)
    ]


def test_threshold_sweep(spark, tmp_path):
    # The scores are 0, 0.2, 0.25 and 0.4.
    rows = [
        card(),
        card(amount=0.5, fraud=1),
        card(v14=-6.0),
        card(fraud=1, v14=-6.0, v17=-6.0),
    ]
    metrics_by_threshold = {
        row[0]: row[1:]
        for row in run_job(
            spark, tmp_path, rule_quality.threshold_sweep, card_rows=rows
        )
    }
    assert sorted(metrics_by_threshold) == list(range(0, 101, 5))
    assert metrics_by_threshold[0] == (4, 2, 1.0, 0.5, 1.0)
    assert metrics_by_threshold[20] == (3, 2, 0.75, approx(2 / 3), 1.0)
    assert metrics_by_threshold[25] == (2, 1, 0.5, 0.5, 0.5)
    assert metrics_by_threshold[40] == (1, 1, 0.25, 1.0, 0.5)
    assert metrics_by_threshold[45] == (0, 0, 0.0, 0.0, 0.0)


def test_score_feature_maps(spark, tmp_path):
    cases = [
        (None, 0.0),
        ({"amount": 0.5, "Amount": 9000.0}, 0.2),
        ({"amount": None, "Amount": 5000.0, "v14": -9.0, "V17": -5.0}, 0.15),
        ({"amount": math.nan, "normalised_amount": 3.1, "V3": -6.0}, 0.25),
    ]
    loads = [
        {"load_id": n, "features": features} for n, (features, _) in enumerate(cases)
    ]
    scores_df = requests.score_feature_maps(
        spark, write_tables(tmp_path, feature_loads=loads)
    )
    assert collect_column_by_key(scores_df, "risk_score", by="load_id") == {
        n: score for n, (_, score) in enumerate(cases)
    }


def test_decision_eval(spark, tmp_path):
    # 6000 is flagged, 20 is approved and a negative amount is rejected.
    labelled_amounts = [
        (6000, 1),
        (6000, 0),
        (6000, 0),
        (20, 0),
        (20, 1),
        (-1, 1),
        (6000, None),
    ]
    rows = [
        make_payment("t", amount=float(amount), label=label)
        for amount, label in labelled_amounts
    ]
    assert run_job(spark, tmp_path, replay.decision_eval, raw_transactions=rows) == [
        ("synthetic", 1, 1, 2, 1, 1, 0.4, approx(1 / 3), 0.5)
    ]


def test_review_usage_daily(spark, tmp_path):
    review_event = {"agent_name": "investigation"}
    llm_calls = [{**review_event, "llm_used": True}] * 51
    lines = log(
        *llm_calls,
        {**review_event, "prompt_hash": "h", "trace_id": "s"},
        review_event,
        {"time": at(days=1)},
    )
    assert run_job(spark, tmp_path, audit.review_usage_daily, audit_lines=lines) == [
        (date(2024, 1, 10), 2, 53, 51, 1, 1, approx(1.53), True, False),
        (date(2024, 1, 11), 1, 0, 0, 0, 0, 0.0, False, False),
    ]


def test_audit_label_evaluation(spark, tmp_path):
    rules_event = {"transaction_id": "b", "trace_id": "3", "risk_score": 0.6}
    lines = log(
        {"transaction_id": "a", "trace_id": "1", "decision": "block"},
        {
            "transaction_id": "a",
            "trace_id": "2",
            "risk_score": 0.1,
            "time": at(hours=1),
        },
        *(
            {**rules_event, "agent_name": agent}
            for agent in ("triage", "risk_scoring", "compliance")
        ),
        {"transaction_id": "unheard of", "trace_id": "4"},
    )
    rows = [make_payment("a"), make_payment("a", label=1), make_payment("b")]
    result = run_job(
        spark,
        tmp_path,
        audit.audit_label_evaluation,
        audit_lines=lines,
        raw_transactions=rows,
    )
    assert result == [
        ("early_approval", 1, 1, 0.1),
        ("incomplete", None, 1, None),
        ("rules", 0, 1, 0.6),
    ]


def test_policy_backtest(spark, tmp_path):
    fraud_payment = make_payment(
        "attack", at(days=2), amount=6000.0, country="BR", label=1
    )
    rows = [
        make_payment("unlabelled history", label=None),
        make_payment("usual", at(days=1)),
        fraud_payment,
    ]
    assert run_job(spark, tmp_path, history.policy_backtest, raw_transactions=rows) == [
        ("amount_threshold", "fail", 1, 1, 1.0, 0),
        ("amount_threshold", "pass", 1, 0, 0.0, 1),
        ("device_mismatch", "pass", 2, 1, 0.5, 1),
        ("geo_mismatch", "fail", 1, 1, 1.0, 0),
        ("geo_mismatch", "pass", 1, 0, 0.0, 1),
        ("velocity_24h", "pass", 2, 1, 0.5, 1),
    ]


def test_detect_refund_abuse(spark, tmp_path):
    counts = {
        "abuser": (10, 6),
        "just half": (10, 5),
        "too small": (9, 9),
        None: (10, 10),
    }
    rows = [
        make_payment("t", merchant_id=merchant, amount=amount)
        for merchant, (charges, refunds) in counts.items()
        for amount in [4.0] * charges + [-3.0] * refunds + [0.0]
    ]
    result = run_job(
        spark, tmp_path, detectors.detect_refund_abuse, raw_transactions=rows
    )
    assert result == [("abuser", 10, 6, 0.6, 40.0, 18.0)]


def test_null_profile(spark, tmp_path):
    cards = [card(v1=None, v2=math.nan), card(v1=None, v2=None)]
    payments = [make_payment("t", country="", label=None)]
    result = run_job(
        spark,
        tmp_path,
        quality.null_profile,
        card_rows=cards,
        raw_transactions=payments,
    )
    assert len(result) == 43
    assert [row for row in result if row[3] or row[4]] == [
        ("card_rows", "v1", 2, 2, 0, 3),
        ("card_rows", "v2", 2, 1, 1, 3),
        ("raw_transactions", "label", 1, 1, 0, 1),
    ]


def test_card_label_summary(spark, tmp_path):
    # The mean is 20 and the standard deviation 10; ln(11 * 21) / 2 is 2.7212 and ln(31) is 3.4340.
    rows = [
        card(0.0, 10.0),
        card(90000.0, 20.0),
        card(7200.0, 30.0, fraud=1),
        card(v3=None),
    ]
    first_day = date(2013, 9, 1)
    second_day = date(2013, 9, 2)
    assert run_job(spark, tmp_path, reports.card_label_summary, card_rows=rows) == [
        (0, 2, 15.0, -0.5, 2.7212, 0.5, first_day, second_day),
        (1, 1, 30.0, 1.0, 3.434, 2.0, first_day, first_day),
    ]
