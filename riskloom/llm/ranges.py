"""Exact running totals over a global ordering, without moving all rows to a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from riskloom.llm.frames import long_array, get_shuffle_partitions


def bisect_bounds(key: Column, bounds: Sequence[str], key_type: DataType) -> Column:
    """Count the ``bounds`` (JSON-encoded structs) that are <= ``key``, using binary search."""
    sorted_bounds = F.sort_array(
        F.from_json(F.lit(f"[{','.join(bounds)}]"), ArrayType(key_type))
    )
    strides = long_array(
        [2**power for power in reversed(range(len(bounds).bit_length()))]
    )

    def bisect_step(count: Column, stride: Column) -> Column:
        candidate = count + stride.cast("int")
        return F.when(F.get(sorted_bounds, candidate - 1) <= key, candidate).otherwise(
            count
        )

    return F.aggregate(strides, F.lit(0), bisect_step)


@dataclass(frozen=True)
class KeyRanges:
    """Range partitions of a struct column ``key``, with the row count and ``weight`` before each.

    Ranges are computed on a narrow projection and then applied to the wide rows in one shuffle.
    There is one range per shuffle partition. The choice of bounds does not affect the totals.
    """

    number: Column
    rows_before: list[int]
    weight_before: list[int]

    @classmethod
    def measure(cls, df: DataFrame, repeats: Column | int = 1) -> "KeyRanges":
        """Split the keys into ranges of roughly equal row count and compute each range's totals.

        Each row counts ``repeats`` times when choosing the range bounds.
        """
        keys = df.select(F.explode(F.array_repeat("key", repeats)).alias("key"))
        keys = keys.repartitionByRange(get_shuffle_partitions(df.sparkSession), "key")
        min_keys = keys.groupBy(F.spark_partition_id()).agg(F.to_json(F.min("key")))
        bounds = [min_key for _, min_key in min_keys.collect()]
        range_id = bisect_bounds(F.col("key"), bounds, df.schema["key"].dataType)
        counts = [0] * (len(bounds) + 1)
        weights = [0] * (len(bounds) + 1)
        totals = df.groupBy(range_id.alias("range")).agg(F.count("*"), F.sum("weight"))
        for index, count, weight in totals.collect():
            counts[index], weights[index] = count, weight
        return cls(range_id, [0, *accumulate(counts)], [0, *accumulate(weights)])

    @property
    def total_weight(self) -> int:
        """The sum of ``weight`` over all rows."""
        return self.weight_before[-1]

    def place(self, df: DataFrame) -> DataFrame:
        """Add the exclusive running totals ``rows_before`` and ``weight_before``.

        ``df`` must have the same keys and weights as the DataFrame passed to ``measure``.
        """
        partitioned = df.withColumn("range", self.number)
        partitioned = partitioned.repartitionById(len(self.rows_before) - 1, "range")
        window = Window.partitionBy("range").orderBy("key")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        row_offset = F.get(long_array(self.rows_before), "range")
        weight_offset = F.get(long_array(self.weight_before), "range")
        totals = {
            "rows_before": row_offset + F.count("*").over(running_window) - 1,
            "weight_before": weight_offset
            + F.sum("weight").over(running_window)
            - F.col("weight"),
        }
        return partitioned.withColumns(totals).drop("range")
