"""Tests for reading payment CSV files. All files, including the malformed ones, are synthetic."""

import pytest

from riskloom import schemas
from riskloom.operators.quality import QualityError
from riskloom.sources import layout
from riskloom.sources.csv_files import read_transactions_csv
from riskloom.sources.lakehouse import Lakehouse
from riskloom.streaming.ingest import LandingIngest
from tests.support import collect_column_by_key, session_settings

HEADER = ",".join(schemas.TRANSACTIONS.names)


def record(transaction_id, device="d"):
    return f"{transaction_id},c,m,5,EUR,DE,pos,{device},2024-01-10T12:00:00Z,0,legitimate,live"


QUOTED_RECORDS = record(4, '10" wide'), record(5, '"a, ""b"""')
MULTILINE_RECORDS = record(6, '"x\r\n\n""y""\n"'), record(7, '"z\n"')
VALID_FILES = {
    "mixed.csv": f"{HEADER}\r\n{record(1)}\n{record(2)}\r\n   \n\r\n{record(3)}",
    "marked.csv": f"\ufeff{HEADER.upper()}\n{QUOTED_RECORDS[0]}\n{QUOTED_RECORDS[1]}\r\n",
    "wrapped.csv": f"{HEADER}\n{MULTILINE_RECORDS[0]}\r\n \n{MULTILINE_RECORDS[1]}\n{record(8)}",
    "empty.csv": "",
}
EXPECTED_DEVICE_IDS = {
    **dict.fromkeys("1238", "d"),
    "4": '10" wide',
    "5": 'a, "b"',
    "6": 'x\r\n\n"y"\n',
    "7": "z\n",
}
MALFORMED_FILES = {
    "unclosed.csv": "\n".join(
        [HEADER, record(9, '"open'), *map(record, range(10, 110))]
    ),
    "mispaired.csv": "\n".join(
        [HEADER, record(9, '"open'), record(10), record(11, '"again')]
    ),
    "headless.csv": record(9),
}


def write_files(directory, contents_by_name):
    directory.mkdir(exist_ok=True)
    for name, text in contents_by_name.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize("task_bytes", [40, 2**27])
def test_parsed_rows_are_independent_of_split_size(spark, tmp_path, task_bytes):
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(task_bytes)}
    ):
        arrow_table = read_transactions_csv(
            spark, write_files(tmp_path, VALID_FILES)
        ).toArrow()
    assert (
        collect_column_by_key(arrow_table, "device_id", by="transaction_id")
        == EXPECTED_DEVICE_IDS
    )
    assert set(arrow_table["dataset_source"].to_pylist()) == {"live"}


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"large.csv": "\n".join([HEADER, *map(record, range(400))])}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        df = read_transactions_csv(spark, input_dir)
        assert df.rdd.getNumPartitions() >= 5 and df.count() == 400


def test_batch_read_fails_on_unclosed_quote(spark, tmp_path):
    write_files(tmp_path, MALFORMED_FILES)
    with pytest.raises(QualityError, match="unclosed.csv has an unclosed"):
        read_transactions_csv(spark, str(tmp_path / "unclosed.csv"))


def test_stream_matches_batch_read_and_quarantines_malformed_files(spark, tmp_path):
    lake = Lakehouse.at(spark, None)
    job = LandingIngest(lake)
    job.start(write_files(tmp_path, VALID_FILES | MALFORMED_FILES)).awaitTermination()
    assert (
        collect_column_by_key(job.bronze(), "device_id", by="transaction_id")
        == EXPECTED_DEVICE_IDS
    )
    quarantined_rows = (
        layout.quarantined_landing_files(spark, lake.root).read().collect()
    )
    assert sorted(
        row.source_file.rpartition("/")[2] for row in quarantined_rows
    ) == sorted(MALFORMED_FILES)
