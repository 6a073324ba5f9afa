"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_MODEL_BYTES = 256 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 4 MB unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_DEFAULT_BATCH_BYTES))


class _PickleByValue:
    """A wrapper that unpickles to the wrapped value, even if its class cannot be imported."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its serialized size against ``MAX_MODEL_BYTES``."""
    wrapped = _PickleByValue(model)
    if len(wrapped.pickled) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(wrapped.pickled)} bytes is too large to broadcast."
        )
    return spark.sparkContext.broadcast(wrapped)


def make_model_udf(
    spark: SparkSession, method: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Broadcast a model method that takes and returns Arrow arrays, and wrap it in an Arrow UDF."""
    limit_arrow_batch_size(spark)
    broadcast_method = broadcast_model(spark, method)

    def apply(*columns: pa.Array) -> pa.Array:
        return broadcast_method.value(*columns)

    return F.arrow_udf(apply, return_type)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into a contiguous byte array and offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def iter_block_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``max_size``; an oversized item gets its own."""
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
            ),
        )
        yield slice(start, stop)
        start = stop
