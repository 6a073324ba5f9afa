import io
import json
import math
import time
import urllib.error
import urllib.request
import urllib.response
from datetime import date
from functools import partial
from itertools import accumulate

import pytest

from riskloom.operators.external import score_externally
from riskloom.operators.replay import SCORER_COLUMNS
from riskloom.plans import inputs, replay
from riskloom.sources import layout
from riskloom.sources.chunks import process_in_chunks
from riskloom.sources.dated import DatePartitionedTable
from riskloom.sources.http_services import json_endpoint
from riskloom.sources.lakehouse import Lakehouse, MissingTableError
from tests.support import (
    assert_same_rows,
    at,
    card,
    collect_column_by_key,
    list_data_files,
    make_payment,
    collect_rows,
    write_tables,
)


def test_batch_replay_matches_reference_sql(spark, data_dir, plain):
    results_df = replay.batch_replay(spark, data_dir)
    expected = plain("replayed_rows", "* EXCLUDE (is_card, transaction_date)")
    assert_same_rows(results_df.drop("latency_ms", "reasons"), expected)
    reason_counts = {
        (row["decision"], len(json.loads(row["reasons"])))
        for row in collect_rows(results_df)
    }
    assert reason_counts == {
        *(("api_error", 1), ("approve", 1), ("approve", 3)),
        *(("flag", 3), ("block", 3), ("escalate", 4)),
    }


def test_replay_error_names_missing_gold_table(spark, data_dir):
    with pytest.raises(MissingTableError, match="gold.cc_features"):
        replay.replay_gold(
            Lakehouse.at(spark, None), inputs.feature_store(spark, data_dir)
        )


def test_daily_replay_is_idempotent_and_redo_overwrites_only_selected_partitions(
    spark, tmp_path, out_dir, monkeypatch
):
    rows = [make_payment(f"t{n}", at(days=n % 3)) for n in range(6)]
    input_dir = write_tables(tmp_path / "in", raw_transactions=rows)
    results_table = layout.daily_results(spark, out_dir)
    first_day, second_day, third_day = (date(2024, 1, day) for day in (10, 11, 12))

    def run_replay(**options):
        gold_df = inputs.transaction_gold(spark, input_dir)
        feature_store = inputs.feature_store(spark, input_dir)
        return replay.replay_days(gold_df, feature_store, results_table, **options)

    assert run_replay(last=first_day) == ["2024-01-10"]
    with monkeypatch.context() as patch:
        patch.setattr(DatePartitionedTable, "mark_done", lambda table, dates: None)
        run_replay(last=second_day)
    assert run_replay() == ["2024-01-11", "2024-01-12"]
    assert run_replay() == []

    files_before = list_data_files(out_dir)
    assert run_replay(first=second_day, last=second_day, redo=True) == ["2024-01-11"]
    assert {path.parent.name for path in files_before ^ list_data_files(out_dir)} == {
        "transaction_date=2024-01-11"
    }
    assert len(
        collect_column_by_key(results_table.read(), "decision", by="transaction_id")
    ) == len(rows)

    write_tables(tmp_path / "in", raw_transactions=rows[:1])
    assert run_replay(first=third_day, redo=True) == []
    assert collect_column_by_key(
        results_table.read(), "label", by="transaction_id"
    ).keys() == {"t0", "t1", "t3", "t4"}


def test_next_run_processes_late_arriving_and_corrected_rows(spark, tmp_path, out_dir):
    results_table = layout.daily_results(spark, out_dir)

    def run_replay(*rows):
        input_dir = write_tables(tmp_path / "in", raw_transactions=list(rows))
        gold_df = inputs.transaction_gold(spark, input_dir)
        feature_store = inputs.feature_store(spark, input_dir)
        return replay.replay_days(gold_df, feature_store, results_table)

    unchanged_rows = [
        make_payment("first", "0001-01-01T00:00:00+05:00"),
        make_payment("last", "9999-12-31T23:59:59-05:00"),
    ]
    assert (
        len(
            run_replay(
                *unchanged_rows,
                make_payment("a"),
                make_payment("b", at(days=1)),
                make_payment("gone", at(days=2)),
            )
        )
        == 5
    )
    changed_rows = [
        make_payment("a"),
        make_payment("late"),
        make_payment("b", at(days=1), amount=6000.0),
    ]
    assert run_replay(*unchanged_rows, *changed_rows) == ["2024-01-10", "2024-01-11"]
    approved = dict.fromkeys(["first", "last", "a", "late"], "approve")
    decisions_df = results_table.read().drop("transaction_date")
    assert collect_column_by_key(decisions_df, "decision", by="transaction_id") == {
        **approved,
        "b": "flag",
    }


def test_replay_sample_takes_first_rows_of_each_table(spark, data_dir, plain):
    def get_first_rows(query_name):
        rows = [{"scenario_type": "unknown"} | row for row in plain(query_name)]
        projected_rows = [{key: row.get(key) for key in SCORER_COLUMNS} for row in rows]
        return sorted(
            projected_rows, key=lambda row: [(v is not None, v) for v in row.values()]
        )[:1000]

    expected = get_first_rows("card_gold_features") + get_first_rows(
        "transaction_gold_features"
    )
    assert_same_rows(replay.replay_sample(spark, data_dir), expected)


def test_default_scorer_reports_decisions_api_errors_and_failed_requests(
    spark, tmp_path
):
    amounts = [5000.0, 5000.01, -1.0, None, math.nan, math.inf]
    rows = [
        make_payment(str(n), amount=amount, label=None)
        for n, amount in enumerate(amounts)
    ]
    results_df = replay.external_scoring(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    actual = collect_rows(results_df.orderBy("transaction_id"))
    assert [
        (row["decision"], row["risk_score"], row["risk_level"]) for row in actual
    ] == [
        ("approve", 0.0, "low"),
        ("flag", 0.3, "medium"),
        ("api_error", 0.0, "unknown"),
        *[("request_failed", 0.0, "unknown")] * 3,
    ]
    assert all(
        row["reasons"] and row["latency_ms"] >= 0 and row["label"] is None
        for row in actual
    )
    assert actual == collect_rows(results_df.orderBy("transaction_id"))


def test_external_scoring_records_latency_and_limits_concurrency(spark, out_dir):
    def scorer(row):
        start_time = time.time()
        time.sleep(0.05)
        return {"decision": "approve", "reasons": [start_time, time.time()]}

    df = spark.range(24).selectExpr("cast(id AS string) AS transaction_id")
    results = collect_rows(
        process_in_chunks(df, partial(score_externally, scorer=scorer), out_dir, 2, 4)
    )
    assert len(results) == 24
    call_events = sorted(
        event for row in results for event in zip(json.loads(row["reasons"]), (1, -1))
    )
    assert max(accumulate(delta for _, delta in call_events)) <= 2
    assert all(row["latency_ms"] >= 50 for row in results)


def test_resumed_run_skips_completed_chunks(spark, tmp_path, out_dir):
    call_log, started_chunks = tmp_path / "calls", []

    def scorer(row):
        with call_log.open("a") as log_file:
            print(row["transaction_id"], file=log_file)
        return {"decision": "approve"}

    def fail_on_third_chunk(chunk):
        started_chunks.append(chunk)
        if len(started_chunks) == 3:
            raise OSError("storage went away")
        return score_externally(chunk, scorer)

    df = spark.range(20, numPartitions=1).selectExpr(
        "cast(id AS string) AS transaction_id"
    )
    with pytest.raises(OSError):
        process_in_chunks(df, fail_on_third_chunk, out_dir, concurrency=1, chunk_rows=5)
    assert len(call_log.read_text().split()) == 15
    assert (
        process_in_chunks(df, fail_on_third_chunk, out_dir, concurrency=1).count() == 20
    )
    assert sorted(map(int, call_log.read_text().split())) == list(range(20))


def test_service_payload_has_original_ids_timestamp_and_features(spark, tmp_path):
    def echo(body):
        return 200, json.dumps({"decision": "approve", "reasons": [body]})

    input_dir = write_tables(tmp_path, raw_transactions=[make_payment("t", amount=0.0)])
    (payload,) = json.loads(
        replay.replay_against_service(spark, input_dir, echo).first().reasons
    )
    features = {
        "amount": 0.0,
        "normalised_amount": 0.0,
        "log_amount": 0.0,
        "hour_of_day": 12.0,
    }
    assert payload == make_payment(
        "t", "2024-01-10T12:00:00.000000+00:00", amount=0.0, features=features
    )


def test_service_receives_every_gold_row_with_placeholders_for_missing_fields(
    spark, tmp_path
):
    def endpoint(body):
        if body["amount"] == 2:
            raise TimeoutError("timed out")
        echoed_fields = [
            body["customer_id"],
            body["country"],
            body.get("scenario_type"),
        ]
        response = json.dumps(
            {"decision": "flag", "risk_score": 0.5, "reasons": echoed_fields}
        )
        return {1: (200, response), 3: (422, "no"), 4: (200, "<html>")}[body["amount"]]

    payments = [
        make_payment(f"t{amount}", amount=float(amount)) for amount in (2, 3, 4)
    ]
    input_dir = write_tables(
        tmp_path, card_rows=[card(amount=1.0)], raw_transactions=payments
    )
    results_df = replay.replay_against_service(spark, input_dir, endpoint).orderBy(
        "transaction_id"
    )
    succeeded, timed_out, rejected, malformed = results_df.select(
        "decision", "reasons"
    ).collect()
    assert tuple(succeeded) == ("flag", '["unknown", "US", null]')
    assert tuple(timed_out) == ("request_failed", "TimeoutError: timed out")
    assert tuple(rejected) == ("api_error", "HTTP 422: no")
    assert malformed.decision == "request_failed"


def test_json_endpoint_posts_with_timeout_and_returns_http_errors(monkeypatch):
    def fake_urlopen(request, timeout):
        if json.loads(request.data)["refuse"]:
            raise urllib.error.HTTPError(
                request.full_url, 503, "busy", {}, io.BytesIO(b"later")
            )
        body = f"{request.get_method()} {request.get_header('Content-type')} {timeout}"
        return urllib.response.addinfourl(
            io.BytesIO(body.encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    post = json_endpoint("https://scoring.example/analyze")
    assert post({"refuse": False}) == (200, "POST application/json 10.0")
    assert post({"refuse": True}) == (503, "later")
