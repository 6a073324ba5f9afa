import math
import uuid

import pytest
from pyspark.sql import functions as F

from riskloom import Rules, schemas
from riskloom.functions.validation import decision_rules, violations
from riskloom.operators import decisions, requests
from riskloom.plans import requests as request_jobs
from tests.support import (
    at,
    collect_column_by_key,
    get_final_plan,
    make_df,
    make_request,
    collect_rows,
    write_tables,
)

INPUT_SCHEMA = (
    "amount double, channel string, hour_of_day int, normalised_amount double, "
    "v14 double, v17 double, v12 double, v10 double, v3 double"
)
TWO, THREE, FOUR = (
    dict.fromkeys(("v14", "v17", "v12", "v10")[:n], -6.0) for n in (2, 3, 4)
)

# Inputs and the expected (decision, risk score, risk level, model version), hand-computed from the rules.
BOUNDARY_CASES = [
    ({"amount": 50.0, "channel": None}, ("approve", 0.02, "low", "triage-v1")),
    ({"amount": 0.5, "channel": "atm"}, ("approve", 0.2, "low", "triage-v1")),
    ({"amount": -20.0}, ("approve", 0.1, "low", "triage-v1")),
    ({"amount": 5000.0}, ("approve", 0.2, "low", "triage-v1")),
    ({"amount": 5000.01}, ("flag", 0.3, "medium", "rules-v1")),
    ({"amount": 0.5, "hour_of_day": 5}, ("approve", 0.2, "low", "rules-v1")),
    ({"amount": 0.5, "hour_of_day": 6}, ("approve", 0.15, "low", "triage-v1")),
    ({"amount": 100.0, "v14": -5.0, "v17": -5.0}, ("approve", 0.0, "low", "triage-v1")),
    ({"amount": 100.0, **TWO}, ("approve", 0.4, "medium", "rules-v1")),
    (
        {"amount": 1.0, **TWO, "normalised_amount": math.nan},
        ("approve", 0.4, "medium", "rules-v1"),
    ),
    ({"amount": 100.0, **THREE}, ("flag", 0.5, "medium", "rules-v1")),
    ({"amount": 0.5, **FOUR}, ("flag", 0.7999999999999999, "high", "rules-v1")),
    (
        {"amount": 3e3, **THREE, "normalised_amount": 4.0},
        ("block", 0.85, "critical", "rules-v1"),
    ),
    (
        {"amount": 6e3, **TWO},
        ("escalate", 0.7000000000000001, "high", "investigation-v1"),
    ),
    (
        {"amount": 6e3, **FOUR, "normalised_amount": 4.0},
        ("escalate", 1.0, "critical", "investigation-v1"),
    ),
]


def decide(spark, rows, rules=Rules()):
    input_df = make_df(spark, INPUT_SCHEMA, [{"channel": "pos", **row} for row in rows])
    return decisions.decide(input_df, rules)


def test_decisions_at_threshold_boundaries(spark):
    decisions_df = decide(spark, [input_row for input_row, _ in BOUNDARY_CASES])
    actual = decisions_df.select(
        "decision", "risk_score", "risk_level", "model_version"
    ).collect()
    assert list(map(tuple, actual)) == [expected for _, expected in BOUNDARY_CASES]


def test_all_decisions_pass_validation(spark):
    decisions_df = decide(
        spark, [input_row for input_row, _ in BOUNDARY_CASES]
    ).withColumns({"trace_id": F.lit("trace"), "transaction_id": F.lit("t")})
    assert decisions_df.filter(F.size(violations(decision_rules())) > 0).isEmpty()


def test_reasons_include_each_executed_stage(spark):
    high_risk_row = {
        "amount": 6000.0,
        "hour_of_day": 3,
        "normalised_amount": 3.5,
        **TWO,
    }
    early_approval, escalation = collect_rows(
        decide(spark, [{"amount": 5.0}, high_risk_row])
    )
    assert early_approval["reasons"] == ["Triage: Low-risk triage: no risk signals"]
    assert early_approval["policy_results"] == []
    assert escalation["reasons"] == [
        "Triage: Very high amount: $6000.00; Late-night transaction (hour=3); "
        "V14=-6.00 (strong fraud signal); V17=-6.00 (fraud signal)",
        "Risk: Risk score 0.90 (critical): amount=$6000.00 >$5K; normalised_amount=3.50 (>3σ); "
        "V14=-6.00; V17=-6.00",
        "Compliance: 1 policy FAIL: amount_threshold; 2 policy WARN: geo_mismatch, device_mismatch",
        "Investigation: LLM call gated — escalating to human review",
    ]


def test_thresholds_and_limits_are_configurable(spark):
    strict_rules = Rules(
        early_approval_below=0.0, velocity_limit=1, high_amount=10, critical_amount=50
    )
    (result,) = collect_rows(decide(spark, [{"amount": 50.0}], strict_rules))
    velocity_result, _, _, amount_result = result["policy_results"]
    assert result["decision"] == "flag"
    assert velocity_result["details"] == "Customer nearing velocity limit: 1/1 in 24h"
    assert amount_result["details"] == "Amount $50.00 exceeds critical threshold $50.00"
    assert (amount_result["threshold"], amount_result["observed_value"]) == (10.0, 50.0)


def test_decision_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_final_plan(
        decisions.decide(spark.range(9).selectExpr("id * 1e3 AS amount"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_request_violations_list_invalid_fields_in_order(spark):
    rows = [
        make_request(
            1, customer_id="", currency="€€€", label=None, features={"a": math.nan}
        ),
        make_request(2, amount=math.nan, country=None, features={"V1": None}),
        make_request(3, transaction_id=None, amount=-1.0, currency="EURO", label=2),
        make_request(
            4, dataset_source="LIVE", scenario_type="unknown", merchant_id=None
        ),
    ]
    validated_df = requests.with_violations(
        make_df(spark, schemas.SCORE_REQUESTS, rows)
    )
    assert collect_column_by_key(validated_df, "violations", by="request_id") == {
        1: [],
        2: ["amount", "country", "features"],
        3: ["transaction_id", "amount", "currency", "label"],
        4: ["merchant_id", "dataset_source", "scenario_type"],
    }


def test_accepted_and_quarantined_requests_use_separate_partitions(
    spark, tmp_path, out_dir
):
    input_dir = write_tables(
        tmp_path / "in", score_requests=[make_request(1), make_request(2, amount=None)]
    )
    request_jobs.validate_requests(spark, input_dir, out_dir)
    for outcome, request_id in {"accepted": 1, "quarantined": 2}.items():
        partition_df = spark.read.parquet(f"{out_dir}/checked_requests/check={outcome}")
        assert collect_column_by_key(partition_df, "merchant_id", by="request_id") == {
            request_id: "m"
        }


def test_defaults_fill_only_null_fields(spark, data_dir, plain):
    requests_by_id = {row["request_id"]: row for row in plain("score_requests")}
    filled_rows = collect_rows(request_jobs.apply_request_defaults(spark, data_dir))
    generated_trace_ids = [
        row["trace_id"] for row in filled_rows if "trace_id" in row["defaulted"]
    ]
    assert len(filled_rows) == len(requests_by_id)
    assert (
        len({uuid.UUID(trace_id) for trace_id in generated_trace_ids})
        == len(generated_trace_ids)
        > 0
    )
    for row in filled_rows:
        original = requests_by_id[row["request_id"]]
        defaults = {
            "channel": "online",
            "currency": "EUR",
            "dataset_source": "live",
            "schema_version": "1.0.0",
            "timestamp": original["received_at"],
            "trace_id": row["trace_id"],
        }
        assert row["defaulted"] == [name for name in defaults if original[name] is None]
        for name, default in defaults.items():
            assert row[name] == (default if original[name] is None else original[name])


def test_feature_maps_are_not_merged_and_empty_load_supersedes_older_loads(
    spark, tmp_path
):
    def make_feature_load(load_id, transaction_id, hours, features):
        keys = {"load_id": load_id, "transaction_id": transaction_id}
        return {**keys, "loaded_at": at(hours=hours), "features": features}

    input_dir = write_tables(
        tmp_path,
        score_requests=[
            make_request(1, features={"b": 1.0}),
            make_request(2, features={}),
            make_request(3),
        ],
        feature_loads=[
            make_feature_load(1, "t1", 0, {"V14": -9.0}),
            make_feature_load(2, "t2", 1, {"a": None, "V2": 2.0}),
            make_feature_load(3, "t2", 0, {"older": 1.0}),
            make_feature_load(4, "t3", 0, {"tied": 1.0}),
            make_feature_load(5, "t3", 0, None),
        ],
    )
    assert sorted(
        map(tuple, request_jobs.attach_features(spark, input_dir).collect())
    ) == [
        (1, "inline", ["b"], [1.0]),
        (2, "store", ["V2", "a"], [2.0, None]),
        (3, "none", [], []),
    ]


@pytest.mark.parametrize(
    ("profile", "sent", "verdicts"),
    [
        ((7, ["DE", None], ["d"]), {"amount": 1999.99}, "pass pass pass pass"),
        ((8, [None], None), {"amount": 2000.0}, "warn warn warn warn"),
        (
            (10, None, ["x"]),
            {"amount": 4999.99, "device_id": ""},
            "warn warn warn warn",
        ),
        ((11, ["de", None], ["d ", None]), {"amount": 5000.0}, "fail fail fail fail"),
        ((99, ["US"], ["x"]), {"customer_id": None}, "pass warn warn pass"),
    ],
)
def test_policy_verdicts_at_threshold_boundaries(spark, profile, sent, verdicts):
    enriched_df = requests.with_profiles(
        make_df(spark, schemas.SCORE_REQUESTS, [make_request(1, **sent)]),
        make_df(spark, schemas.CUSTOMER_PROFILES, [("c", *profile)]),
    )
    actual = (
        decisions.with_policies(enriched_df).select("policy_results.verdict").first()[0]
    )
    assert actual == verdicts.split()
