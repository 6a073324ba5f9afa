import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.plans import cases, inputs, requests, stores
from riskloom.sources import layout
from riskloom.sources.tables import read_table
from tests.jobs import run_jobs_concurrently
from tests.support import (
    ReferenceSqlRunner,
    assert_same_rows,
    at,
    card,
    collect_column_by_key,
    list_data_files,
    make_df,
    make_payment,
    make_request,
    collect_rows,
    session_settings,
    shuffles,
    write_tables,
)

STATUSES = [
    "open",
    "under_review",
    "resolved_fraud",
    "resolved_legit",
    "closed",
    "Closed",
    None,
]


def make_case(case_id, **overrides):
    decision = {"decision": "escalate", "risk_score": 1.0, "risk_level": "critical"}
    keys = {"case_id": case_id, "trace_id": "", "transaction_id": "t"}
    return {**keys, **decision, "created_at": at(), "updated_at": at(), **overrides}


@pytest.fixture
def tangled(tmp_path):
    """Write cases and updates with timestamp ties, duplicates, backdating and unknown case IDs."""
    rng = random.Random(6)
    case_rows = [
        make_case(
            f"c{n}", status=status, created_at=at(days=n % 4), updated_at=at(days=n % 3)
        )
        for n, status in enumerate(STATUSES)
    ]
    updates = [
        {
            "update_id": n * 30_000,
            "case_id": f"c{rng.choice([1, 1, 1, 2, 3, 5, 6, 99])}",
            "status": rng.choice(STATUSES),
            "assigned_to": rng.choice([None, "", f"analyst {n}"]),
            "updated_at": at(
                days=rng.choice([-1, 0, 1, 2, 9]), seconds=rng.choice([0, 1, 60])
            ),
        }
        for n in range(300)
    ]
    return write_tables(
        tmp_path / "in", review_cases=case_rows, case_updates=updates + updates[:40]
    )


def test_case_jobs_match_reference_sql_on_dirty_updates(spark, tangled, either_weight):
    reference_sql = ReferenceSqlRunner(tangled)
    job_names = ("case_store_merge", "case_transition_audit", "case_backlog_daily")
    for name, future in run_jobs_concurrently(spark, tangled, job_names).items():
        assert_same_rows(future.result(), reference_sql(name))


def test_merge_handles_late_and_duplicate_updates(spark, tangled, out_dir):
    store = cases.CaseStore(spark, out_dir)
    store.load(read_table(spark, tangled, "review_cases"))
    store.merge(
        read_table(spark, tangled, "case_updates").filter(
            F.col("updated_at") > at(days=2)
        )
    )
    merged_df = cases.case_store_merge(spark, tangled, out_dir)
    assert_same_rows(merged_df, ReferenceSqlRunner(tangled)("case_store_merge"))
    assert_same_rows(store.current().select(*merged_df.columns), merged_df)
    assert {row["case_id"] for row in collect_rows(store.unmatched.read())} == {"c99"}

    files_before = list_data_files(f"{out_dir}/cases/merged")
    close_update = {
        "update_id": 1,
        "case_id": "c0",
        "status": "closed",
        "updated_at": at(days=30),
    }
    assert (
        collect_column_by_key(
            store.merge(make_df(spark, schemas.CASE_UPDATES, [close_update])),
            "status",
            "case_id",
        )["c0"]
        == "closed"
    )
    (new_file,) = list_data_files(f"{out_dir}/cases/merged") ^ files_before
    assert spark.read.parquet(str(new_file)).count() == 1


def test_invalid_cases_are_quarantined_with_violations(spark, tmp_path, out_dir):
    passing_result = {"policy_name": "", "verdict": "pass"}
    case_rows = [
        make_case("fine", policy_results=[passing_result]),
        make_case("hole", policy_results=[passing_result, None], risk_score=math.nan),
        make_case(
            "unjudged", policy_results=[{"policy_name": "p"}], status="", decision=None
        ),
    ]
    cases.validate_cases(
        spark, write_tables(tmp_path / "in", review_cases=case_rows), out_dir
    )
    quarantined_df = spark.read.parquet(f"{out_dir}/checked_cases/check=quarantined")
    assert collect_column_by_key(quarantined_df, "violations", by="case_id") == {
        "hole": ["risk_score", "policy_results"],
        "unjudged": ["decision", "policy_results", "status"],
    }


def test_feature_upsert_handles_late_loads_duplicates_and_failed_runs(
    spark, data_dir, plain, out_dir
):
    store = layout.feature_store(spark, out_dir)
    loads_df = read_table(spark, data_dir, "feature_loads")
    stores.upsert_features(store, loads_df.filter(F.col("loaded_at") > at()))
    count_before = store.read().count()

    # Simulate the partial output of a run killed mid-write.
    uncommitted_dir = Path(out_dir, "feature_store", "part=0", "slot=1")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-00000.parquet").write_text("torn")
    assert store.read().count() == count_before

    stores.upsert_features(store, loads_df)
    stores.upsert_features(store, loads_df.filter(F.col("loaded_at") <= at()))
    latest_loads = plain("latest_feature_loads", "transaction_id, load_id")
    assert_same_rows(store.read().select("transaction_id", "load_id"), latest_loads)

    files_before = list_data_files(out_dir)
    stores.upsert_features(store, loads_df.limit(1))
    assert len(list_data_files(out_dir) ^ files_before) == 1


def test_gold_features_are_published_for_scoring_and_stay_in_sync(spark, tmp_path):
    def publish(*payments):
        tables = {"card_rows": [card()], "raw_transactions": list(payments)}
        input_dir = write_tables(
            tmp_path, **tables, score_requests=[make_request(1), make_request(2)]
        )
        rows = stores.gold_feature_lookup(
            spark, input_dir, input_dir, store_dir=input_dir
        ).collect()
        return {
            row.transaction_id[:2]: (row.gold_table, row.feature_values[:2])
            for row in rows
        }

    tied_payments = [make_payment("t1", amount=amount) for amount in (5.0, 7.0)]
    features = publish(*tied_payments, make_payment("t1", at(hours=-1), amount=9.0))
    assert (features.pop("t1"), features.pop("t2")) == (
        ("transactions", [7.0, 12.0]),
        (None, []),
    )
    assert list(features.values()) == [("cards", [0.5, 0.5])]
    assert publish(make_payment("t2"))["t1"] == (None, [])
    enriched_df = requests.attach_features(spark, str(tmp_path))
    assert collect_column_by_key(enriched_df, "feature_source", by="request_id") == {
        1: "none",
        2: "store",
    }


def test_publishing_shuffles_each_vector_once_without_map_columns(
    spark, tmp_path, out_dir, write_shuffles
):
    tables = {
        "card_rows": [card()],
        "raw_transactions": [make_payment(f"t{n}") for n in range(40)],
    }
    store = layout.feature_store(spark, out_dir)
    stores.publish_gold_features(
        store, inputs.gold_tables(spark, write_tables(tmp_path, **tables))
    )
    ((schema, row_count),) = write_shuffles
    assert (schema.count("array<double>"), schema.count("map<")) == (1, 0)
    assert row_count == store.read().count() == 41


@pytest.mark.parametrize("known", [2, 17])
def test_lookup_returns_features_and_bulk_lookup_avoids_shuffling_maps(spark, known):
    stored_rows = [
        {
            "transaction_id": f"t{n}",
            "gold_table": "cards",
            "features": {"b": float(n), "a": 0.5},
        }
        for n in range(20)
    ]
    store_df = make_df(
        spark, schemas.STORED_FEATURES, [*stored_rows, {"gold_table": "cards"}]
    )
    lookup_ids = [*(f"t{n}" for n in range(known)), "t0", "absent", "absent", None]
    ids_df = make_df(spark, "transaction_id string", zip(lookup_ids))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = stores.look_up_features(ids_df, store_df)
        shuffles_maps = any("map<" in schema for schema, _ in shuffles(actual_df))
    expected = [(f"t{n}", "cards", ["a", "b"], [0.5, n]) for n in range(known)]
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        [("absent", None, [], []), *expected]
    )
    assert known == 2 or not shuffles_maps


def test_profile_refresh_is_idempotent(spark, tmp_path, out_dir):
    profile = {
        "customer_id": "c",
        "tx_count_24h": 9,
        "usual_countries": ["US", None, "", "US"],
    }
    payments = [
        make_payment("settled", at(hours=-24)),
        make_payment("recent", at(), country="FR", device_id="too new"),
        make_payment("future", at(microseconds=1), customer_id="not yet"),
        make_payment("newcomer", at(hours=-1), customer_id="n"),
    ]
    input_dir = write_tables(
        tmp_path / "in", customer_profiles=[profile], raw_transactions=payments
    )
    for _ in range(2):
        profiles_df = stores.customer_profile_refresh(
            spark, input_dir, out_dir, as_of=at()
        )
        assert sorted(map(tuple, profiles_df.collect())) == [
            ("c", 1, ["DE", "US"], ["d"], False),
            ("n", 1, [], [], True),
        ]


def test_policies_use_refreshed_profiles_in_input_dir(spark, tmp_path):
    past_payments = [make_payment("t", at(days=-2))]
    input_dir = write_tables(
        tmp_path, raw_transactions=past_payments, score_requests=[make_request(1)]
    )
    assert requests.check_geo(spark, input_dir).first().verdict == "warn"
    stores.customer_profile_refresh(spark, input_dir, input_dir, as_of=at())
    assert requests.check_geo(spark, input_dir).first().verdict == "pass"
