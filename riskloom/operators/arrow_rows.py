"""Convert Arrow batches to Python rows. Column-wise conversion is several times faster."""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def python_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Return the same rows as ``to_pylist``, building each row lazily."""
    names = batch.schema.names
    return (
        dict(zip(names, values))
        for values in zip(*map(_to_python_values, batch.columns))
    )


def _to_python_values(column: pa.Array) -> Iterable:
    arrow_type = column.type
    if pa.types.is_string(arrow_type) or pa.types.is_large_string(arrow_type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(arrow_type) or pa.types.is_floating(arrow_type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    if pa.types.is_map(arrow_type):
        return _iter_map_entries(column)
    return column.to_pylist()


def _iter_map_entries(maps: pa.MapArray) -> Iterator[list | None]:
    keys = list(_to_python_values(maps.keys))
    items = list(_to_python_values(maps.items))
    null_mask = maps.is_null().to_numpy(zero_copy_only=False).tolist()
    for is_null, (start, end) in zip(
        null_mask, pairwise(maps.offsets.to_numpy().tolist())
    ):
        yield None if is_null else list(zip(keys[start:end], items[start:end]))
