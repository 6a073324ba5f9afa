"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Return a composite key that distinguishes texts even if ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def wrap_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_rows(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``output_cols``, replacing columns of the same name."""
    row = F.col("row")
    for name in output_cols:
        row = row.withField(name, F.col(name))
    return rows.select(row.alias("row")).select("row.*")


def long_array(values: Sequence[int]) -> Column:
    """Build a constant ``array<long>``, sent to Spark in a single call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")
