import math
import pickle
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from riskloom.operators.arrow_rows import python_rows
from riskloom.sources import chunks
from riskloom.sources.chunks import process_in_chunks
from tests.support import at


def make_features_df(spark, num_rows, value_expr="1.5D"):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id", f"map('a', {value_expr}) AS features"
    )


def make_task_recorder(tasks, failing_task=None):
    """Return a callback that records each task's row IDs in ``tasks`` (empty for the failing task)."""

    def record_task(df):
        if len(tasks) == failing_task:
            tasks.append([])
            raise OSError("storage went away")
        tasks.append([row.id for row in df.collect()])
        return df.select("id")

    return record_task


def test_fast_chunks_are_batched_and_processed_exactly_once_on_resume(spark, out_dir):
    df, tasks = make_features_df(spark, 26), []
    with pytest.raises(OSError):
        process_in_chunks(
            df, make_task_recorder(tasks, failing_task=2), out_dir, 1, chunk_rows=2
        )
    result_df = process_in_chunks(
        df, make_task_recorder(tasks), out_dir, 1, chunk_rows=2
    )
    *data_tasks, _schema_inference_task = tasks
    assert len(data_tasks) < 13
    assert sorted(n for task in data_tasks for n in task) == list(range(26))
    assert sorted(row.id for row in result_df.collect()) == list(range(26))


def test_slow_chunks_run_in_separate_tasks(spark, out_dir, monkeypatch):
    monkeypatch.setattr(chunks, "_TASK_SECONDS", 0)
    tasks = []
    process_in_chunks(
        make_features_df(spark, 12), make_task_recorder(tasks), out_dir, 1, chunk_rows=2
    )
    assert [len(task) for task in tasks[:-1]] == [2] * 6


def test_failed_run_is_not_resumed_when_input_changes(spark, out_dir):
    with pytest.raises(OSError):
        process_in_chunks(
            make_features_df(spark, 4),
            make_task_recorder([], failing_task=1),
            out_dir,
            1,
            chunk_rows=2,
        )
    tasks = []
    process_in_chunks(
        make_features_df(spark, 4, "2.5D"),
        make_task_recorder(tasks),
        out_dir,
        1,
        chunk_rows=2,
    )
    assert tasks[:-1] == [[0, 1], [2, 3]]


def test_empty_input_returns_empty_table(spark, out_dir):
    assert (
        process_in_chunks(
            make_features_df(spark, 0), make_task_recorder([]), out_dir, 2
        ).collect()
        == []
    )


def test_executors_convert_rows_without_library_installed(monkeypatch):
    serialized = cloudpickle.dumps(python_rows)
    monkeypatch.setitem(sys.modules, python_rows.__module__, None)
    assert list(pickle.loads(serialized)(pa.record_batch({"id": [1]}))) == [{"id": 1}]


@pytest.mark.parametrize("skipped", range(5))
def test_python_rows_matches_arrow_to_pylist(skipped):
    maps = [[("a", 1.0)], None, [], [("b", None), ("c", math.nan)]]
    batch = pa.record_batch(
        {
            "text": ["a", None, "", "é"],
            "whole": [1, None, 2**62 + 1, 0],
            "number": [math.inf, None, math.nan, -0.0],
            "flag": [True, None, False, True],
            "time": [at(), None, at(), at(days=1)],
            "features": pa.array(maps, pa.map_(pa.string(), pa.float64())),
        }
    ).slice(skipped)
    assert repr(list(python_rows(batch))) == repr(batch.to_pylist())
