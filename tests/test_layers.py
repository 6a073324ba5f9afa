import hashlib
import math
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet
import pytest

from riskloom import schemas
from riskloom.operators import layers
from riskloom.operators.quality import QualityError
from riskloom.plans import cards, quality, transactions
from riskloom.sources import csv_files, lakehouse
from riskloom.sources.csv_files import read_card_csv, write_csv
from riskloom.sources.lakehouse import Lakehouse, MissingTableError
from riskloom.sources.tables import read_table
from tests.support import (
    ReferenceSqlRunner,
    assert_same_rows,
    at,
    card,
    list_data_files,
    make_df,
    make_payment,
    collect_rows,
    session_settings,
    write_tables,
)

LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file")

EDGE_CASE_PAYMENTS = [
    make_payment("padded", country=" DE ", channel="  "),
    make_payment("quoted", at(days=1), device_id='tablet 10", écran \\"large\\"'),
    make_payment(
        "broken", at(days=-1, microseconds=7), device_id="two\nlines\r\nand\rmore"
    ),
    make_payment("#comment", customer_id="", merchant_id=None, amount=math.nan),
    make_payment("", amount=-math.inf, label=None),
    make_payment("untimed", "17/01/2024", amount=1000.0),
    make_payment("twice", amount=-0.0),
    make_payment("twice", amount=-0.0),
]


@pytest.fixture
def lake(spark):
    return Lakehouse.at(spark, None)


def report(lake, name):
    (row,) = collect_rows(lake.spark.read.parquet(f"{lake.root}/reports/{name}"))
    return row


def write_card_csv(spark, csv_dir, rows):
    write_csv(make_df(spark, schemas.CARD_ROWS, rows), str(csv_dir))
    return str(csv_dir)


def test_card_timestamp_is_floored_to_seconds_and_null_if_out_of_range(spark):
    expected = {
        86400.9: datetime(2013, 9, 2, tzinfo=UTC),
        -0.1: datetime(2013, 8, 31, 23, 59, 59, tzinfo=UTC),
        252024307199.5: datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
        **dict.fromkeys([252024307200.0, -63513590400.5, 1e300, math.inf, math.nan]),
    }
    raw_df = make_df(spark, schemas.CARD_ROWS, map(card, expected))
    actual = [
        row["transaction_timestamp"]
        for row in collect_rows(layers.card_bronze(raw_df, "test"))
    ]
    assert actual == list(expected.values())


def test_card_pipeline_builds_gold_from_csv(spark, lake, tmp_path):
    rows = [
        card(0.0, 10.0, v1=5e-4),
        card(3600.0, 20.0, fraud=1),
        card(90000.0, 30.0),
        card(1.0, 1e6, v7=None),
        card(2.0, 1e6, v7=math.nan),
        card(math.inf, 1e6),
    ]
    csv_dir = write_card_csv(spark, tmp_path / "cards", rows)
    cards.load_bronze(lake, csv_dir)
    bronze_df = cards.load_bronze(lake, csv_dir)
    assert_same_rows(bronze_df.select(*schemas.CARD_ROWS.names), rows)
    assert [
        row["source_file"]
        for row in collect_rows(bronze_df.select(*LINEAGE_COLUMNS).distinct())
    ] == [csv_dir]
    assert (
        spark.sql(f"SHOW PARTITIONS {lake.sql_name(lakehouse.CARD_BRONZE)}").count()
        == 3
    )

    cards.build_silver(lake)
    gold_rows = collect_rows(cards.build_gold(lake).orderBy("time"))
    assert [row["features"][-2:] for row in gold_rows] == [
        [-1.0, 0.0],
        [0.0, 1.0],
        [1.0, 1.0],
    ]
    assert (
        gold_rows[0]["transaction_id"]
        == hashlib.sha256(b"0.0|10.0|5.0E-4|0.5").hexdigest()
    )
    assert gold_rows[2]["transaction_date"] == date(2013, 9, 2)
    assert spark.table(lake.sql_name(lakehouse.CARD_GOLD)).count() == 3
    assert {
        name: count for name, count in report(lake, "card_silver").items() if count
    } == {"v7": 1, "dropped": 3}
    assert list(report(lake, "card_gold").values()) == [3, 3, 0]


def test_silver_matches_reference_sql(spark, data_dir, plain):
    silver_df = cards.card_silver_clean(spark, data_dir)
    assert_same_rows(silver_df.drop(*LINEAGE_COLUMNS), plain("clean_card_rows"))


def test_silver_is_not_written_if_a_required_value_is_null(spark, lake, tmp_path):
    cards.load_bronze(
        lake, write_card_csv(spark, tmp_path / "cards", [card(), card(amount=None)])
    )
    with pytest.raises(QualityError, match="nulls in amount"):
        cards.build_silver(lake)
    with pytest.raises(MissingTableError, match="silver.creditcard_cleaned"):
        cards.build_gold(lake)


@pytest.mark.parametrize("amounts", [[7.0], [7.0, 7.0]])
def test_zero_variance_amounts_normalise_to_zero(spark, amounts):
    raw_df = make_df(
        spark, schemas.CARD_ROWS, [card(amount=amount) for amount in amounts]
    )
    silver_df = layers.card_silver(layers.card_bronze(raw_df, "test"))
    assert {row["normalised_amount"] for row in collect_rows(silver_df)} == {0.0}
    assert layers.AmountScale.of(silver_df) == layers.AmountScale(7.0, 1.0)


def test_source_check_reports_low_row_count_and_raises_in_strict_mode(spark, tmp_path):
    csv_dir = write_card_csv(
        spark, tmp_path / "cards", [card(), card(), card(fraud=1, v1=None)]
    )
    report_df = cards.check_source(spark, csv_dir, row_floor=3, view="extract")
    assert sorted(map(tuple, report_df.collect())) == [
        (0, 2, 3, False),
        (1, 1, 3, False),
    ]
    assert spark.sql("SELECT sum(Class) FROM extract").first()[0] == 1
    assert (
        cards.check_source(spark, csv_dir, row_floor=2, strict=True).first().enough_rows
    )
    with pytest.raises(QualityError, match="min_rows"):
        cards.check_source(spark, csv_dir, row_floor=3, strict=True)


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    header = ",".join(reversed(schemas.CARD_ROWS.names))
    (tmp_path / "cards.csv").write_text(f"{header}\n{','.join('0' * 31)}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_card_csv(spark, str(tmp_path)).collect()


def test_strict_quality_gate_lists_failed_checks(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, card_rows=[card()], raw_transactions=EDGE_CASE_PAYMENTS
    )
    with pytest.raises(
        QualityError, match=r"not_null:label \(observed 1\).*not_null:merchant_id"
    ):
        quality.quality_gate(spark, input_dir, card_row_floor=0, strict=True)


def test_transactions_round_trip_through_csv_and_reload_idempotently(
    spark, lake, tmp_path
):
    input_dir = write_tables(tmp_path / "tables", raw_transactions=EDGE_CASE_PAYMENTS)
    csv_dir = str(tmp_path / "feed")
    write_csv(read_table(spark, input_dir, "raw_transactions"), csv_dir)
    transactions.load_bronze(lake, csv_dir)
    bronze_df = transactions.load_bronze(lake, csv_dir)
    reference_sql = ReferenceSqlRunner(input_dir)
    assert_same_rows(
        bronze_df.drop(*LINEAGE_COLUMNS, "line_id"), reference_sql("timed_transactions")
    )
    assert bronze_df.select(*LINEAGE_COLUMNS).dropna().distinct().count() == 1
    gold_df = transactions.build_gold(lake)
    assert_same_rows(
        gold_df.drop("line_id"), reference_sql("transaction_gold_features")
    )
    assert report(lake, "transaction_gold") == {"row_count": 5}


def test_unordered_input_writes_one_file_per_small_date_partition(spark, lake):
    rows = [make_payment(str(n), at(days=n % 5)) for n in range(200)]
    raw_df = make_df(spark, schemas.TRANSACTIONS, rows).repartition(16)
    bronze_df = lake.replace(
        lakehouse.TRANSACTION_BRONZE, layers.transaction_bronze(raw_df, "test")
    )
    assert len(bronze_df.inputFiles()) == 5
    lake.read(lakehouse.TRANSACTION_BRONZE, view="payments")
    assert spark.sql("SELECT count(*) FROM payments").first()[0] == 200


def test_export_file_names_sort_chronologically_beyond_1000_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_MOST_TASKS", 1)
    df = spark.range(1005).selectExpr("timestamp_seconds(-id) AS timestamp")
    csv_files.export_in_time_order(
        df, f"{tmp_path}/csv", f"{tmp_path}/parquet", rows_per_file=1
    )
    paths = sorted(list_data_files(tmp_path / "csv"))
    timestamps = [line for path in paths for line in path.read_text().split()[1:]]
    assert len(timestamps) == 1005 and timestamps == sorted(timestamps)


def test_export_is_sorted_by_timestamp_and_overwrites_previous_output(
    spark, data_dir, tmp_path, out_dir
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        transactions.export_transactions(spark, data_dir, out_dir)
    for file_format, read in {
        "csv": pyarrow.csv.read_csv,
        "parquet": pyarrow.parquet.read_table,
    }.items():
        paths = sorted(Path(out_dir, "export", file_format).glob("part-*"))
        timestamps = [
            ts for path in paths for ts in read(path)["timestamp"].to_pylist()
        ]
        assert len(paths) > 1
        assert timestamps == sorted(timestamps)

    input_dir = write_tables(tmp_path / "tables", raw_transactions=EDGE_CASE_PAYMENTS)
    exported_df = transactions.export_transactions(spark, input_dir, out_dir)
    assert_same_rows(exported_df, ReferenceSqlRunner(input_dir)("export_transactions"))
    csv_text = "".join(
        path.read_text() for path in Path(out_dir, "export/csv").glob("part-*")
    )
    assert "2024-01-09T12:00:00.000007+00:00" in csv_text


def test_pseudonymization_is_deterministic_and_stores_no_raw_ids(
    spark, tmp_path, out_dir
):
    customers = ["alice", "alice", "Alice", "", None]
    rows = [make_payment(str(n), customer_id=name) for n, name in enumerate(customers)]
    input_dir = write_tables(tmp_path / "tables", raw_transactions=rows)
    # The salt is a dummy test value.
    transactions.pseudonymize_transactions(spark, input_dir, "pepper", out_dir)
    stored_rows = collect_rows(
        spark.read.parquet(f"{out_dir}/pseudonymized_transactions")
    )
    token, same_id_token, other_id_token, empty_id_token, null_id_token = (
        row["customer_token"] for row in stored_rows
    )
    assert token == same_id_token != other_id_token
    assert empty_id_token is None and null_id_token is None
    assert not {"customer_id", "device_id"} & stored_rows[0].keys()
    assert "alice" not in str(stored_rows) and "pepper" not in str(stored_rows)
