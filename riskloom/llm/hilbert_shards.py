"""Cluster rows into shards along a Hilbert curve over several metadata columns.

Adjacent points on the curve are close in every dimension, so each shard and file has a small
bounding box, and a filter on any of the columns can skip most of them. Only built-in DataFrame
functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import long_array, unwrap_rows, wrap_rows
from riskloom.llm.ranges import KeyRanges, bisect_bounds
from riskloom.operators.frames import Steps, with_steps
from riskloom.sources.scratch import checkpoint_dataframe

_PAGE_BYTES, _MOST_PAGES = 2048, 2**20


def hilbert_index_steps(axes: Sequence[str], bits: int) -> Steps:
    """Return steps that add ``curve_index`` (Skilling, 2004), overwriting the long ``axes``."""
    if not 0 < len(axes) * bits < 64:
        raise ValueError("The curve needs from 1 to 63 bits over all dimensions.")
    first_axis, steps = F.col(axes[0]), []
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for name in axes:
            axis = F.col(name)
            is_set = F.getbit(axis, F.lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(axis).bitwiseAND(low_mask)
            updates = {name: axis.bitwiseXOR(F.when(is_set, 0).otherwise(swap_mask))}
            updates[axes[0]] = first_axis.bitwiseXOR(
                F.when(is_set, low_mask).otherwise(swap_mask)
            )
            steps.append(updates)
    bit_positions = enumerate(
        (level, name) for level in range(bits) for name in reversed(axes)
    )
    gray_code = sum(
        F.shiftleft(F.getbit(name, F.lit(level)).cast("long"), position)
        for position, (level, name) in bit_positions
    )
    index = F.col("curve_index")
    decode_steps = (
        {"curve_index": index.bitwiseXOR(F.shiftright(index, 2**n))} for n in range(6)
    )
    return [*steps, {"curve_index": gray_code}, *decode_steps]


def _build_quantisers(
    points: DataFrame, axes: Sequence[str], bits: int
) -> dict[str, Column]:
    """Build a quantile bin column per axis: the exact fraction of smaller values, in ``bits`` bits."""

    def build_axis_key(axis: str) -> Column:
        values = (F.when(F.lit(name == axis), F.col(name)).alias(name) for name in axes)
        return F.struct(F.lit(axes.index(axis)).alias("axis"), *values)

    keys = points.select(F.explode(F.array(*map(build_axis_key, axes))).alias("key"))
    counts = checkpoint_dataframe(keys.groupBy("key").agg(F.count("*").alias("weight")))
    ranges = KeyRanges.measure(counts)
    n_rows = max(ranges.total_weight // len(axes), 1)
    bin_id = F.expr(
        f"CAST(weight_before % {n_rows} AS DECIMAL(19)) * {2**bits} DIV {n_rows}"
    )
    bins = ranges.place(counts).groupBy("key.axis", bin_id).agg(F.to_json(F.min("key")))
    lower_bounds = sorted(bins.collect())

    def build_quantiser(axis: str) -> Column:
        bounds = [row for row in lower_bounds if axes[row[0]] == axis]
        index = bisect_bounds(
            build_axis_key(axis), [row[2] for row in bounds], counts.schema[0].dataType
        )
        return F.get(long_array([0, *(row[1] for row in bounds)]), index)

    return {f"{axis}_cell": build_quantiser(axis) for axis in axes}


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: Column | None = None,
    tie_break: str = "doc_id",
    bits: int = 8,
    row_bytes: Column | None = None,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot``, the sequential row index in a shard.

    Each dimension, of any sortable type, is binned by its exact quantiles over all rows; null sorts
    first and NaN last. Rows are ordered by curve index and ``tie_break``, then split into
    contiguous shards whose row counts differ by at most one. With a ``weight`` such as bytes, each
    shard is instead within one row's weight of the mean. Null weights and those below 1 count as 1.

    A skewed grid cell is split across tasks and shards by ``tie_break``. Duplicate rows get
    consecutive slots. With fewer rows than shards, some shards are empty. Full rows are shuffled
    once; a ``row_bytes`` estimate balances that shuffle's tasks and files without affecting the
    result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    axes = [f"axis{i}" for i in range(len(dimensions))]
    curve_steps = hilbert_index_steps([f"{axis}_cell" for axis in axes], bits)
    row_weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    coordinates = dict(zip(axes, map(F.col, dimensions)))
    pages = F.least(
        F.greatest(F.lit(row_bytes), F.lit(0)) / _PAGE_BYTES, F.lit(_MOST_PAGES)
    )
    size_cols = {"weight": row_weight.cast("long"), "bulk": pages.cast("int") + 1}
    wrapped = wrap_rows(df, tie=F.col(tie_break), **size_cols, **coordinates)
    points = checkpoint_dataframe(wrapped.drop("row"))

    sort_key = F.struct("curve_index", "tie", "weight")
    key_steps = [_build_quantisers(points, axes, bits), *curve_steps, {"key": sort_key}]
    keys = checkpoint_dataframe(with_steps(points, key_steps).select("key", *size_cols))
    ranges = KeyRanges.measure(keys, F.col("bulk"))
    shard_sql = f"CAST(weight_before AS DECIMAL(19)) * {shards} DIV {max(ranges.total_weight, 1)}"
    shard = F.expr(shard_sql).cast("int")
    shard_offsets = dict(
        ranges.place(keys).groupBy(shard).agg(F.min("rows_before")).collect()
    )
    shard_offset = F.get(
        long_array([shard_offsets.get(i, 0) for i in range(shards)]), shard
    )

    assigned = ranges.place(with_steps(wrapped, key_steps))
    assigned = assigned.withColumns(
        {"shard": shard, "slot": F.col("rows_before") - shard_offset}
    )
    return unwrap_rows(assigned, "curve_index", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, and read it back.

    Each file covers a contiguous range of the curve, so Parquet min/max statistics can prune it.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def get_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the ``min`` and ``max`` of every dimension per shard, for shard pruning."""
    bounds = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(*bounds)
