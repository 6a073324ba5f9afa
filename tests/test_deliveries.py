from datetime import date

import pytest

from riskloom import schemas
from riskloom.operators.deliveries import parse_lines
from riskloom.plans import deliveries, inputs
from riskloom.sources import layout
from riskloom.sources.dated import DatePartitionedTable
from riskloom.sources.lakehouse import TRANSACTION_BRONZE, Lakehouse
from riskloom.sources.tables import read_table
from tests.support import (
    ReferenceSqlRunner,
    assert_same_rows,
    at,
    collect_column_by_key,
    list_data_files,
    make_df,
    make_payment,
    collect_rows,
    write_tables,
)


def make_csv_line(transaction_id="t", amount="5", day=10, channel="pos", label="0"):
    timestamp = f"2024-01-{day}T12:00:00Z"
    return f"{transaction_id},c,m,{amount},EUR,DE,{channel},d,{timestamp},{label},legitimate,live"


def make_delivery_rows(lines):
    return [
        {"line_id": line_no, "source_file": "a.csv", "line_no": line_no, "line": text}
        for line_no, text in enumerate(["header", *lines], start=1)
    ]


def test_lines_are_parsed_strictly(spark):
    # Synthetic lines, some deliberately malformed, mapped to (amount, channel, label, malformed).
    expected = {
        make_csv_line(amount=" -1.5e2 ", label=" +1"): (-150.0, "pos", 1, False),
        make_csv_line(amount='".5"', channel='"a, ""b"""'): (0.5, 'a, "b"', 0, False),
        make_csv_line(amount="", channel='""', label=""): (None, None, None, False),
        make_csv_line(channel=" pos "): (5.0, " pos ", 0, False),
        make_csv_line(channel='"' + 'x""' * 20_000 + '"'): (
            5.0,
            'x"' * 20_000,
            0,
            False,
        ),
        make_csv_line(amount="NaN"): (None, "pos", 0, True),
        make_csv_line(amount="5d"): (None, "pos", 0, True),
        make_csv_line(amount=" "): (None, "pos", 0, True),
        make_csv_line(label="1.0"): (5.0, "pos", None, True),
        make_csv_line(label="2147483648"): (5.0, "pos", None, True),
        make_csv_line() + ",": (5.0, "pos", 0, True),
        "t,c,m,5": (5.0, None, None, True),
        "\t": (None, None, None, True),
        make_csv_line(channel='"open'): (None, None, None, True),
        make_csv_line(channel='10"'): (None, None, None, True),
        make_csv_line(channel='"a" '): (None, None, None, True),
    }
    lines_df = make_df(
        spark, schemas.DELIVERY_LINES, make_delivery_rows([*expected, "", "   "])
    )
    actual = {
        row["line"]: (row["amount"], row["channel"], row["label"], row["malformed"])
        for row in collect_rows(parse_lines(lines_df))
    }
    assert actual == expected


@pytest.fixture
def tables(tmp_path):
    existing_rows = [
        make_payment("spared", at(days=1)),
        make_payment("moved", at(days=2)),
        make_payment("twice"),
        make_payment("twice", "unreadable"),
        make_payment("neighbour"),
        make_payment("untimed", None),
    ]
    lines = [
        make_csv_line("moved", day=20),
        make_csv_line("twice", amount="1"),
        make_csv_line("new", day=21),
        make_csv_line("twice", amount="", day=21),
        make_csv_line("twice", amount="bad"),
        make_csv_line(""),
        make_csv_line("new", day=99),
    ]
    return write_tables(
        tmp_path / "in",
        raw_transactions=existing_rows,
        delivery_lines=make_delivery_rows(lines),
    )


@pytest.fixture
def lake(spark, tables, out_dir):
    lake = Lakehouse.at(spark, out_dir)
    lake.replace(TRANSACTION_BRONZE, inputs.transaction_bronze(spark, tables))
    return lake


def assert_merged(bronze_df, tables):
    merged_df = bronze_df.drop("ingestion_timestamp", "source_file")
    assert_same_rows(merged_df, ReferenceSqlRunner(tables)("delivery_merge"))


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tables, lake, out_dir
):
    unaffected_files = {
        path for path in list_data_files(out_dir) if "2024-01-11" in str(path)
    }
    lines_df = read_table(spark, tables, "delivery_lines")
    assert_merged(deliveries.merge_deliveries(lake, lines_df), tables)
    assert_merged(spark.table(lake.sql_name(TRANSACTION_BRONZE)), tables)
    files_after_merge = list_data_files(out_dir)
    assert unaffected_files and unaffected_files <= files_after_merge

    deliveries.merge_deliveries(lake, lines_df)
    assert list_data_files(out_dir) == files_after_merge
    rejection_reasons = collect_column_by_key(
        layout.quarantined_delivery_lines(spark, out_dir).read(),
        "refusal",
        by="line_no",
    )
    assert rejection_reasons == {
        6: "malformed",
        7: "no transaction_id",
        8: "unreadable timestamp",
    }


def test_out_of_order_incremental_merges_match_full_merge(spark, tables, lake):
    lines_df = read_table(spark, tables, "delivery_lines")
    deliveries.merge_deliveries(lake, lines_df.filter("line_id > 3"))
    assert_merged(
        deliveries.merge_deliveries(lake, lines_df.filter("line_id <= 3")), tables
    )


def test_interrupted_merge_recovers_without_data_loss(spark, tables, lake, monkeypatch):
    original_overwrite = DatePartitionedTable.overwrite_dates

    def overwrite_one_partition_and_fail(table, df):
        original_overwrite(table, df.filter(df.transaction_date == date(2024, 1, 21)))
        raise OSError("storage went away")

    lines_df = read_table(spark, tables, "delivery_lines")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            DatePartitionedTable, "overwrite_dates", overwrite_one_partition_and_fail
        )
        deliveries.merge_deliveries(lake, lines_df)
    assert_merged(deliveries.merge_deliveries(lake, lines_df), tables)
