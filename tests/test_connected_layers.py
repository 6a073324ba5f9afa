"""Integration tests for jobs that share tables in one lakehouse. The CSV lines are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from riskloom import schemas
from riskloom.operators import layers
from riskloom.operators.quality import QualityError
from riskloom.plans import deliveries, history, inputs, replay, retention, transactions
from riskloom.sources.dated import DatePartitionedTable
from riskloom.sources.lakehouse import (
    TRANSACTION_BRONZE,
    TRANSACTION_GOLD,
    Lakehouse,
    MissingTableError,
)
from riskloom.streaming.ingest import LandingIngest
from tests.support import (
    assert_same_rows,
    at,
    collect_column_by_key,
    list_data_files,
    make_df,
    make_payment,
    collect_rows,
    write_tables,
)


def csv_line(row: dict) -> str:
    return ",".join(map(str, row.values()))


def write_landing_folder(tmp_path, *rows: dict) -> str:
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(
        "\n".join([",".join(rows[0]), *map(csv_line, rows)])
    )
    return str(tmp_path / "landing")


def test_loaded_merged_and_streamed_rows_are_all_scored(spark, tmp_path):
    corrections = [
        make_payment("corrected", at(days=1), amount=6000.0),
        make_payment("far ahead", "9999-12-31T23:59:59-05:00"),
    ]
    lines = [
        {"line_id": n, "source_file": "a.csv", "line_no": n, "line": csv_line(row)}
        for n, row in enumerate(corrections, start=2)
    ]
    initial_rows = [make_payment("loaded"), make_payment("corrected")]
    lake_dir = write_tables(
        tmp_path / "lake", raw_transactions=initial_rows, delivery_lines=lines
    )
    lake = Lakehouse.at(spark, lake_dir)
    landing_dir = write_landing_folder(tmp_path, make_payment("landed"))
    transactions.transaction_gold_features(spark, lake_dir, lake_dir)
    deliveries.delivery_merge(spark, lake_dir, lake_dir)
    LandingIngest(lake).start(landing_dir).awaitTermination()

    with pytest.raises(MissingTableError, match="out of date"):
        lake.read(TRANSACTION_GOLD)
    with pytest.raises(QualityError, match="merged, landed"):
        transactions.load_bronze(lake, landing_dir)
    assert history.velocity_24h(spark, lake_dir).count() == 4

    bronze_files = list_data_files(f"{lake_dir}/bronze")
    assert (
        transactions.transaction_gold_features(spark, lake_dir, lake_dir).count() == 4
    )
    gold_files = list_data_files(f"{lake_dir}/gold/synthetic_features")
    expected = {
        **dict.fromkeys(["loaded", "far ahead", "landed"], "approve"),
        "corrected": "flag",
    }
    assert (
        collect_column_by_key(
            replay.batch_replay(spark, lake_dir, lake_dir), "decision", "transaction_id"
        )
        == expected
    )
    decisions_df = replay.decide_bronze(lake, inputs.feature_store(spark, lake_dir))
    assert (
        collect_column_by_key(
            decisions_df.drop("transaction_timestamp"), "decision", by="transaction_id"
        )
        == expected
    )
    assert bronze_files | gold_files <= list_data_files(lake_dir)
    assert (
        transactions.load_bronze(lake, landing_dir, discard_changes=True).count() == 1
    )


def test_layers_refresh_when_input_table_changes(spark, tmp_path):
    lake_dir = write_tables(tmp_path, raw_transactions=[make_payment("old")])
    transactions.transaction_gold_features(spark, lake_dir, lake_dir)
    write_tables(tmp_path, raw_transactions=[make_payment("newer")])
    assert inputs.transaction_gold(spark, lake_dir).first().transaction_id == "newer"
    assert (
        transactions.transaction_gold_features(spark, lake_dir, lake_dir).first()[0]
        == "newer"
    )


def test_interrupted_landing_batch_is_ingested_exactly_once(
    spark, tmp_path, monkeypatch
):
    lake = Lakehouse.at(spark, None)
    original_move_in = DatePartitionedTable._move_in
    landing_dir = write_landing_folder(
        tmp_path, make_payment("a"), make_payment("b", at(days=1))
    )

    def move_one_file_and_fail(table, paths):
        if paths:
            original_move_in(table, paths[:1])
            raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DatePartitionedTable, "_move_in", move_one_file_and_fail)
        LandingIngest(lake).start(landing_dir).awaitTermination()
    with pytest.raises(MissingTableError, match="was stopped"):
        lake.read(TRANSACTION_BRONZE)
    LandingIngest(lake).start(landing_dir).awaitTermination()
    assert collect_column_by_key(
        lake.read(TRANSACTION_BRONZE), "amount", "transaction_id"
    ) == {"a": 20, "b": 20}


def test_archiving_does_not_drop_or_duplicate_rows(spark, out_dir, monkeypatch):
    def make_bronze_df(*rows):
        return layers.transaction_bronze(
            make_df(spark, schemas.TRANSACTIONS, rows), "test"
        )

    lake = Lakehouse.at(spark, out_dir)
    as_of = date(2024, 4, 10)
    old_row = make_payment("archive")
    hot_rows = [make_payment("hot", at(days=1)), make_payment("hot", "unreadable")]
    rows = collect_rows(
        lake.replace(
            TRANSACTION_BRONZE,
            make_bronze_df(
                old_row, old_row, make_payment("archive", at(days=-1)), *hot_rows
            ),
        )
    )
    hot_files = {path for path in list_data_files(out_dir) if "2024-01-11" in str(path)}

    original_append = DatePartitionedTable.append
    with monkeypatch.context() as patch, pytest.raises(
        QualityError, match="lacks rows of 2024-01-10"
    ):
        patch.setattr(
            DatePartitionedTable,
            "append",
            lambda table, df: original_append(table, df.distinct()),
        )
        retention.archive_bronze(lake, as_of)
    assert lake.read(TRANSACTION_BRONZE).count() == len(rows)
    with pytest.raises(MissingTableError, match="was stopped"):
        transactions.build_gold(lake)
    assert retention.archive_bronze(lake, as_of) == ["2024-01-09", "2024-01-10"]
    assert retention.archive_bronze(lake, as_of) == []
    assert_same_rows(
        retention.rows_by_tier(lake), [{"tier": r["transaction_id"], **r} for r in rows]
    )
    assert hot_files <= list_data_files(out_dir)

    lake.by_date(TRANSACTION_BRONZE).append(make_bronze_df(old_row))
    assert retention.archive_bronze(lake, as_of) == ["2024-01-10"]
    assert retention.rows_by_tier(lake).filter("tier = 'archive'").count() == 4
    assert transactions.build_gold(lake).count() == 5
