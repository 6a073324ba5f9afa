"""General-purpose DataFrame transformation helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import UTC_TIMESTAMP_OPTIONS

# Ordered groups of column expressions. Each group may reference columns added by earlier groups.
Steps = Sequence[dict[str, Column]]


def with_steps(df: DataFrame, steps: Steps) -> DataFrame:
    """Add each step's columns in order."""
    return reduce(lambda acc, step: acc.withColumns(step), steps, df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter that references it.
    Generator output is not inlined, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add any columns in ``defaults`` that are missing from the DataFrame."""
    existing_cols = set(df.columns)
    missing_cols = (
        expr.alias(name) for name, expr in defaults.items() if name not in existing_cols
    )
    return df.select("*", *missing_cols)


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Return a 64-bit hash of columns of any type, sensitive to the position of nulls."""
    return F.xxhash64(F.to_json(F.struct(*columns), UTC_TIMESTAMP_OPTIONS))


def checksum(columns: Sequence[Column | str]) -> Column:
    """Return an aggregate expression combining the row count and sum of row hashes as a string."""
    return F.concat_ws("_", F.count("*"), F.sum(row_hash(columns).cast("decimal(28)")))
