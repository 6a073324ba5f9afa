import math
import random

import pytest

from riskloom.operators.linkage import connected_components
from riskloom.operators.skew import HOT_KEY_SETTING
from riskloom.plans import detectors, history
from tests.jobs import run_jobs_concurrently
from tests.support import (
    ReferenceSqlRunner,
    assert_same_rows,
    at,
    collect_column_by_key,
    get_final_plan,
    make_df,
    make_payment,
    collect_rows,
    session_settings,
    write_tables,
)

TIMELINE_JOBS = (
    "velocity_24h",
    "customer_history",
    "detect_card_testing",
    "detect_account_takeover",
    "detect_velocity_burst",
    "match_refunds",
    "detector_evaluation",
)


def generate_boundary_payments():
    """Generate random payments whose timestamps often tie or are exactly one window length apart."""
    rng = random.Random(5)
    rows = []
    for n in range(1500):
        day = rng.choice([0, 1, 2, 7, 8])
        seconds = rng.choice([0, 3600]) + 60 * rng.randrange(12)
        rows.append(
            make_payment(
                f"t{n % 1400}",
                at(
                    days=day, seconds=seconds, microseconds=rng.choice([0, 0, 0, 1, -1])
                ),
                customer_id=rng.choice(
                    ["a", "a", "a", "b", "A", "unknown", None, f"rare{n}"]
                ),
                merchant_id=rng.choice(["m", "n", "o", "p", None]),
                amount=rng.choice(
                    [2.0, 1.0, -2.0, 0.0, 500.0, 700.1, -700.1, math.nan]
                ),
                country=rng.choice(["DE", f"X{day}", None, ""]),
                device_id=rng.choice(["d", f"new{day}", f"once{n}", None]),
                scenario_type=rng.choice(
                    ["card_testing", "velocity_attack", "other", None]
                ),
            )
        )
    return rows + rows[:50]


def test_ties_and_window_boundaries_match_reference_sql(spark, tmp_path, either_weight):
    input_dir = write_tables(tmp_path, raw_transactions=generate_boundary_payments())
    reference_sql = ReferenceSqlRunner(input_dir)
    for job_name, future in run_jobs_concurrently(
        spark, input_dir, TIMELINE_JOBS
    ).items():
        assert future.result().num_rows > 3, job_name
        assert_same_rows(future.result(), reference_sql(job_name))


def test_payment_moves_from_velocity_window_to_history_at_24_hours(spark, tmp_path):
    rows = [
        make_payment("first"),
        make_payment("almost", at(hours=24, microseconds=-1)),
        make_payment("exactly", at(hours=24)),
        make_payment("abroad", at(hours=24), country="BR", device_id="other"),
    ]
    input_dir = write_tables(tmp_path, raw_transactions=rows)
    counts = collect_column_by_key(
        history.velocity_24h(spark, input_dir), "tx_count_24h", by="transaction_id"
    )
    verdicts = collect_column_by_key(
        history.customer_history(spark, input_dir), "geo_verdict", by="transaction_id"
    )
    assert counts == {"first": 1, "almost": 2, "exactly": 3, "abroad": 3}
    assert verdicts == {
        "first": "warn",
        "almost": "warn",
        "exactly": "pass",
        "abroad": "fail",
    }


def test_decisions_are_point_in_time_correct(spark, tmp_path):
    rows = generate_boundary_payments()
    cutoff = at(days=2, minutes=5)
    snapshot_rows = [row for row in rows if row["timestamp"] <= cutoff.isoformat()]
    snapshot_df = history.decide_with_history(
        spark, write_tables(tmp_path / "a", raw_transactions=snapshot_rows)
    )
    full_df = history.decide_with_history(
        spark, write_tables(tmp_path / "b", raw_transactions=rows)
    )
    assert_same_rows(
        full_df.filter(full_df.transaction_timestamp <= cutoff), snapshot_df
    )


def test_customer_history_without_hot_keys_uses_one_shuffle(spark, data_dir):
    assert (
        get_final_plan(history.customer_history(spark, data_dir)).count("Exchange") == 1
    )


def test_hot_key_verdicts_avoid_collect_list(spark, data_dir):
    with session_settings(spark, {HOT_KEY_SETTING: "100"}):
        verdicts_df = history.customer_history(spark, data_dir).drop("usual_countries")
        assert "collect_list" not in get_final_plan(verdicts_df)


def test_extreme_amount_does_not_reduce_precision_of_later_sums(spark, tmp_path):
    new_country_and_device = {"country": "BR", "device_id": "other"}
    rows = [
        make_payment("home", at(days=-2)),
        make_payment("enormous", at(hours=0), amount=1e30, **new_country_and_device),
        make_payment("first", at(hours=2), amount=500.01, **new_country_and_device),
        make_payment("second", at(hours=2), amount=600.02, **new_country_and_device),
    ]
    takeovers_df = detectors.detect_account_takeover(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    assert [row["suspect_amount"] for row in collect_rows(takeovers_df)] == [
        1100.03,
        1100.03,
    ]


@pytest.mark.parametrize("shape", ["chain", "random"])
def test_connected_components_match_union_find(spark, shape):
    rng = random.Random(3)
    if shape == "chain":
        edges = [(n, n + 1) for n in range(3000) if n != 1000]
    else:
        edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)]
    expected_by_node = {
        node: {node} for edge in edges if edge[0] != edge[1] for node in edge
    }
    for left, right in edges:
        if left != right and expected_by_node[left] is not expected_by_node[right]:
            smaller, larger = sorted(
                (expected_by_node[left], expected_by_node[right]), key=len
            )
            larger |= smaller
            expected_by_node.update(dict.fromkeys(smaller, larger))

    actual_by_root = {}
    # Small Arrow batches force the graph contraction to run multiple iterations.
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        components = connected_components(
            make_df(spark, "left int, right int", edges)
        ).collect()
    for node, root in components:
        actual_by_root.setdefault(root, set()).add(node)
    assert set(map(frozenset, actual_by_root.values())) == set(
        map(frozenset, expected_by_node.values())
    )
