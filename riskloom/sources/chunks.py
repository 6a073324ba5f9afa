"""Resumable chunked processing for expensive transformations, saving each chunk on completion."""

import math
import time
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, MapType, StructField

from riskloom.operators.frames import checksum, row_hash
from riskloom.parallel import run_concurrently
from riskloom.sources import files
from riskloom.sources.stores import replace_table

CHUNK_ROWS = 20_000

_TASK_SECONDS = 30
_MIN_WAVES = 4
_RANGE_SEPARATOR = "..."


def process_in_chunks(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    concurrency: int,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply ``transform`` in chunks, overwrite the table at ``path`` and return the stored result.

    At most ``concurrency`` tasks run at a time. Each processes one chunk or, if the first chunks
    finish quickly, up to 30 seconds' worth. Losing an executor retries only its tasks, and
    rerunning an interrupted run with the same input skips the completed chunks.
    """
    spark = rows.sparkSession
    state_path = f"{path}_chunks/_unfinished"
    incomplete_runs = files.read_metadata(spark, state_path)
    resumed_run_id = incomplete_runs and incomplete_runs.get(_content_checksum(rows))
    run_id = resumed_run_id or uuid.uuid4().hex
    run_dir = f"{path}_chunks/{run_id}"

    def read_chunks(names: Sequence[str] = ("",)) -> DataFrame:
        paths = (f"{run_dir}/waiting/{name}" for name in names)
        return spark.read.schema(rows.schema).parquet(*paths)

    def process_batch(names: Sequence[str]) -> float:
        start_time = time.monotonic()
        chunk_range = f"{names[0]}{_RANGE_SEPARATOR}{names[-1]}"
        transform(read_chunks(names).coalesce(1)).write.parquet(
            f"{run_dir}/done/{chunk_range}", mode="overwrite"
        )
        return time.monotonic() - start_time

    def process_batches(names: Sequence[str], batch_size: int) -> list[float]:
        tasks = (
            partial(process_batch, names[i : i + batch_size])
            for i in range(0, len(names), batch_size)
        )
        return run_concurrently(spark, *tasks, at_once=concurrency)

    def list_completed_ranges() -> list[str]:
        return files.list_folders_with_marker(
            spark, f"{run_dir}/done", files.SUCCESS_MARKER
        )

    if not resumed_run_id:
        first_wave_rows = rows.limit(chunk_rows * concurrency).count()
        chunk_size = max(math.ceil(first_wave_rows / concurrency), 1)
        rows.write.option("maxRecordsPerFile", chunk_size).parquet(f"{run_dir}/waiting")
        files.write_metadata(
            spark, state_path, {_content_checksum(read_chunks()): run_id}
        )

    pending = _chunks_outside_ranges(
        sorted(uri.rpartition("/")[2] for uri in read_chunks().inputFiles()),
        list_completed_ranges(),
    )
    durations = process_batches(pending[:concurrency], batch_size=1)
    if remaining := pending[concurrency:]:
        max_batch_size = math.ceil(len(remaining) / (concurrency * _MIN_WAVES))
        process_batches(
            remaining,
            batch_size=max(min(int(_TASK_SECONDS / max(durations)), max_batch_size), 1),
        )

    result_paths = [
        f"{run_dir}/done/{chunk_range}" for chunk_range in list_completed_ranges()
    ]
    stored_df = replace_table(
        spark.read.schema(transform(read_chunks()).schema).parquet(*result_paths), path
    )
    files.write_metadata(spark, state_path, {})
    if not resumed_run_id:
        fs, run_path = files.hadoop_path(spark, run_dir)
        fs.delete(run_path, True)
    return stored_df


def _chunks_outside_ranges(chunks: Sequence[str], ranges: Iterable[str]) -> list[str]:
    """Return the chunks outside every inclusive name range. ``chunks`` must be sorted."""
    covered = set()
    for bounds in (chunk_range.split(_RANGE_SEPARATOR) for chunk_range in ranges):
        covered.update(
            chunks[bisect_left(chunks, bounds[0]) : bisect_right(chunks, bounds[-1])]
        )
    return [name for name in chunks if name not in covered]


def _content_checksum(rows: DataFrame) -> str:
    """Checksum the rows, hashing atomic values and maps of them without string conversion."""

    def to_hashable_column(field: StructField) -> Column:
        data_type = field.dataType
        column = F.col(field.name)
        is_map = isinstance(data_type, MapType)
        component_types = (
            (data_type.keyType, data_type.valueType) if is_map else (data_type,)
        )
        if not all(
            isinstance(component_type, AtomicType) for component_type in component_types
        ):
            return row_hash([column])
        return F.map_entries(column) if is_map else column

    hash_column = F.xxhash64(
        *map(F.isnull, rows.columns), *map(to_hashable_column, rows.schema)
    )
    return rows.agg(checksum([hash_column])).first()[0]
