"""Check that merges, gold builds and scoring shuffle only a small fraction of a large stored table."""

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import layers, skew
from riskloom.plans import deliveries, replay
from riskloom.sources.lakehouse import TRANSACTION_BRONZE, Lakehouse
from tests.support import (
    assert_same_rows,
    collect_column_by_key,
    list_data_files,
    make_df,
    make_payment,
    session_settings,
    shuffles,
)
from tests.test_deliveries import make_delivery_rows, make_csv_line


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_regular_join_and_shuffles_few_rows(
    spark, nothing_is_small, how
):
    df = spark.range(6000).selectExpr("id", "string(nullif(id % 3000, 0)) AS key")
    lookup_df = spark.range(0, 4000, 40).selectExpr(
        "string(nullif(id, 0)) AS key", "id AS value"
    )
    joined_df = skew.sparse_lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert sum(count for _, count in shuffles(joined_df)) < 1000


def test_large_date_partition_is_merged_and_scored_without_full_shuffle(
    spark, out_dir, nothing_is_small, write_shuffles
):
    row_count = 25_000
    lake = Lakehouse.at(spark, out_dir)
    columns = {name: F.lit(value) for name, value in make_payment("").items()}
    columns["transaction_id"] = F.concat(F.lit("t"), "id")
    raw_df = spark.range(row_count).withColumns(columns)
    lake.replace(TRANSACTION_BRONZE, layers.transaction_bronze(raw_df, "feed"))
    outlier = {"transaction_id": "t3", "features": {"V14": -9.0}}
    feature_store = make_df(spark, schemas.FEATURE_LOADS, [outlier])
    lines_df = make_df(
        spark,
        schemas.DELIVERY_LINES,
        make_delivery_rows([make_csv_line("t1"), make_csv_line("t2", day=11)]),
    )
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    write_shuffles.clear()

    deliveries.merge_deliveries(lake, lines_df)
    decisions_df = replay.decide_bronze(lake, feature_store)

    assert sum(count for _, count in write_shuffles) < row_count / 10
    expected_amounts = {f"t{n}": 20.0 for n in range(row_count)} | {
        "t1": 5.0,
        "t2": 5.0,
    }
    assert (
        collect_column_by_key(decisions_df, "amount", by="transaction_id")
        == expected_amounts
    )
    gold_file_partitions = [
        path.parent.name for path in list_data_files(f"{out_dir}/gold")
    ]
    assert gold_file_partitions.count("transaction_date=2024-01-11") == 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes
