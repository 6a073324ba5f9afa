"""Jobs avoid redundant scans and recomputation, and handle edge-case rows correctly."""

import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import layers
from riskloom.plans import analysis, audit, deliveries, retention, transactions
from riskloom.sources import dated
from riskloom.sources.lakehouse import TRANSACTION_BRONZE, Lakehouse
from riskloom.sources.stores import AppendLog
from tests.support import (
    assert_same_rows,
    at,
    collect_column_by_key,
    list_data_files,
    make_df,
    make_payment,
    make_request,
    collect_rows,
    scans,
    write_tables,
)
from tests.test_deliveries import make_delivery_rows, make_csv_line

LARGE_ROW_COUNT = 25_000


def make_bronze_df(spark, *payments):
    return layers.transaction_bronze(
        make_df(spark, schemas.TRANSACTIONS, payments), "feed"
    )


def make_large_date_partition(spark):
    """Build one day of synthetic payments, enough to fill a file larger than 1 MB."""
    fields = {name: F.lit(value) for name, value in make_payment("").items()}
    fields["transaction_id"] = F.concat(F.lit("t"), "id")
    fields["device_id"] = F.sha2(F.col("id").cast("string"), 256)
    return layers.transaction_bronze(
        spark.range(LARGE_ROW_COUNT).withColumns(fields), "feed"
    )


def read_gold_report(spark, out_dir):
    return spark.read.parquet(f"{out_dir}/reports/transaction_gold")


@pytest.mark.parametrize("archived", [False, True])
def test_build_gold_scans_bronze_once_for_write_and_count(
    spark, out_dir, write_scans, archived
):
    lake = Lakehouse.at(spark, out_dir)
    lake.replace(TRANSACTION_BRONZE, make_large_date_partition(spark))
    for amount in (1.0, 2.0):
        late_df = make_bronze_df(spark, make_payment("late", at(days=1), amount=amount))
        lake.by_date(TRANSACTION_BRONZE).append(late_df)
    if archived:
        assert retention.archive_bronze(lake, date(2024, 4, 10)) == ["2024-01-10"]
    write_scans.clear()

    gold_df = transactions.build_gold(lake)

    assert sum(count for _, count in write_scans) == LARGE_ROW_COUNT + 2
    assert_same_rows(
        gold_df, layers.transaction_gold(retention.read_bronze_with_archive(lake))
    )
    assert collect_rows(read_gold_report(spark, out_dir)) == [
        {"row_count": LARGE_ROW_COUNT + 2}
    ]
    assert len(list_data_files(f"{out_dir}/gold")) == 2


def test_gold_keeps_null_and_duplicate_ids_and_includes_untimed_rows_in_scaling(
    spark, out_dir
):
    valid_rows = [
        make_payment(None, amount=1.0),
        make_payment("twice", amount=2.0),
        make_payment("twice", amount=2.0),
    ]
    invalid_rows = [
        make_payment("untimed", None, amount=9.0),
        make_payment("no amount", amount=None),
        make_payment("not a number", amount=float("nan")),
    ]
    lake = Lakehouse.at(spark, out_dir)
    finite_amounts = [1.0, 2.0, 2.0, 9.0]
    lake.replace(TRANSACTION_BRONZE, make_bronze_df(spark, *valid_rows, *invalid_rows))
    mean = statistics.mean(finite_amounts)
    stddev = statistics.stdev(finite_amounts)
    assert_same_rows(
        transactions.build_gold(lake).selectExpr(
            "transaction_id AS id", "normalised_amount AS z"
        ),
        [
            {"id": row["transaction_id"], "z": (row["amount"] - mean) / stddev}
            for row in valid_rows
        ],
    )
    assert collect_rows(read_gold_report(spark, out_dir)) == [{"row_count": 3}]


@pytest.mark.parametrize("payments", [[], [make_payment("untimed", None)]])
def test_empty_gold_table_reports_zero_rows(spark, out_dir, payments):
    lake = Lakehouse.at(spark, out_dir)
    lake.replace(TRANSACTION_BRONZE, make_bronze_df(spark, *payments))
    assert transactions.build_gold(lake).isEmpty()
    report_df = read_gold_report(spark, out_dir)
    assert collect_rows(report_df) == [{"row_count": 0}] and report_df.dtypes == [
        ("row_count", "bigint")
    ]


def test_merge_scans_staged_rows_once(spark, tmp_path, write_scans):
    lake = Lakehouse.at(spark, str(tmp_path / "a lake"))
    edge_cases = [
        make_payment(None),
        make_payment(None),
        make_payment("twice"),
        make_payment("twice", None),
    ]
    existing_df = make_large_date_partition(spark).union(
        make_bronze_df(spark, *edge_cases, make_payment("moved", at(days=2)))
    )
    lake.replace(TRANSACTION_BRONZE, existing_df)
    lines = make_delivery_rows([make_csv_line("twice"), make_csv_line("moved", day=11)])

    merged_df = deliveries.merge_deliveries(
        lake, make_df(spark, schemas.DELIVERY_LINES, lines)
    )

    assert (
        sum(count for path, count in write_scans if "_rewrites" in path)
        == LARGE_ROW_COUNT + 4
    )
    daily_counts_df = merged_df.groupBy(
        F.col("transaction_date").cast("string")
    ).count()
    assert dict(daily_counts_df.collect()) == {
        "2024-01-10": LARGE_ROW_COUNT + 3,
        "2024-01-11": 1,
    }
    assert merged_df.filter(F.isnull("transaction_id")).count() == 2


@pytest.mark.parametrize("listed_pieces, rows_read", [(100, 20), (2, 25)])
def test_repartition_by_date_preserves_rows_from_mixed_date_files(
    spark, out_dir, monkeypatch, listed_pieces, rows_read
):
    monkeypatch.setattr(dated, "_LARGE_PIECE_ROWS", 3)
    monkeypatch.setattr(dated, "_LISTED_PIECES", listed_pieces)
    first_day = date(2024, 1, 10)
    second_day = date(2024, 1, 11)
    all_large = [first_day] * 5 + [None] * 4
    all_small = [first_day, second_day, None]
    for days in (all_large, all_small, [second_day] * 3 + [None]):
        df = make_df(spark, "day date, id string", [(day, "repeated") for day in days])
        df.coalesce(1).write.parquet(out_dir, mode="append")
    source_df = spark.read.parquet(out_dir)
    repartitioned_df = dated.repartition_by_date(source_df, "day")
    assert_same_rows(repartitioned_df, source_df)
    assert sum(count for _, count in scans(repartitioned_df)) == rows_read


@pytest.fixture
def odd_requests(tmp_path):
    duplicate = make_request(2, trace_id="retried")
    invalid = make_request(4, transaction_id=None)
    requests = [
        make_request(1, device_id=None),
        duplicate,
        duplicate,
        make_request(3, trace_id="retried"),
    ]
    return write_tables(tmp_path / "in", score_requests=[*requests, invalid])


def assert_all_closed(result_df, out_dir):
    expected_agents = dict.fromkeys((1, 2, 3), ["triage", "orchestrator"])
    assert (
        collect_column_by_key(result_df, "agents", by="request_id") == expected_agents
    )
    log_files = list_data_files(f"{out_dir}/final_audit/audit_log")
    assert sum(path.read_text().count("\n") for path in log_files) == 8


def test_new_decisions_are_closed_without_being_read_back(
    spark, odd_requests, out_dir, monkeypatch
):
    original_read, logs_read = AppendLog.read, set()

    def spy_read(log, *args):
        if log.exists():
            logs_read.add(log.path.rpartition("/")[2])
        return original_read(log, *args)

    monkeypatch.setattr(AppendLog, "read", spy_read)
    assert_all_closed(audit.final_decision_audit(spark, odd_requests, out_dir), out_dir)
    assert not logs_read & {"decisions", "audit_log"}


def test_backfills_missing_closing_events_for_stored_decisions(
    spark, odd_requests, out_dir
):
    analysis.decide_request_table(spark, odd_requests, f"{out_dir}/final_audit")
    assert_all_closed(audit.final_decision_audit(spark, odd_requests, out_dir), out_dir)


def test_retry_after_failed_decision_write_does_not_duplicate_closing_events(
    spark, odd_requests, out_dir, monkeypatch
):
    original_append = AppendLog.append

    def fail_on_decisions(log, *args):
        if log.path.endswith("/decisions"):
            raise OSError("storage went away")
        return original_append(log, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendLog, "append", fail_on_decisions)
        audit.final_decision_audit(spark, odd_requests, out_dir)
    assert_all_closed(audit.final_decision_audit(spark, odd_requests, out_dir), out_dir)


def test_empty_requests_produce_no_final_decisions(spark, tmp_path, out_dir):
    assert audit.final_decision_audit(
        spark, write_tables(tmp_path / "in"), out_dir
    ).isEmpty()
