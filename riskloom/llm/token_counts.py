"""Compute document lengths in flat, unindexed token files.

Files are split into blocks at fixed offsets, and each task scans its blocks for the end-of-document
id. A prefix scan over one summary row per block then gives each block the number of preceding
documents and the end offset of the last one, so a document may span any number of blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.binary_files import read_bytes, token_dtype
from riskloom.sources.scratch import checkpoint_dataframe

_BLOCK_TOKENS = 2**22
_BLOCKS_PER_TASK = 16


def _plan_blocks(
    spark: SparkSession, path: str, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return each block's ``first`` token offset and ``size`` without opening any files."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_aligned = F.col("length") % token_bytes == 0
    alignment_error = F.raise_error(F.concat("path", F.lit(" ends inside a token.")))
    n_tokens = F.when(is_aligned, F.expr(f"length DIV {token_bytes}")).otherwise(
        alignment_error
    )
    files = listing.filter("length > 0").select(
        F.col("path").alias("file"), n_tokens.alias("tokens")
    )
    offsets = F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens)))
    size = F.least(F.col("tokens") - F.col("first"), F.lit(block_tokens))
    blocks = files.withColumn("first", offsets).withColumn("size", size)
    n_blocks = blocks.count()
    parallelism = spark.sparkContext.defaultParallelism
    return blocks.repartition(
        max(math.ceil(n_blocks / _BLOCKS_PER_TASK), min(n_blocks, parallelism), 1)
    )


def document_lengths(
    spark: SparkSession,
    path: str,
    end_id: int,
    token_bytes: int = 2,
    block_tokens: int = _BLOCK_TOKENS,
) -> DataFrame:
    """Return the location and token count of each document in the files under ``path``.

    The columns are ``file``, ``document`` (zero-based index in the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators delimit an
    empty document. Tokens after a file's last separator form an unterminated document.
    Empty files and directories yield no rows; a file that ends mid-token fails the job.
    The files are read once, and ``block_tokens`` does not affect the result.
    """
    dtype = token_dtype(token_bytes)

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, total_tokens, offset, size in zip(*batch.to_pydict().values()):
                ids = np.frombuffer(
                    read_bytes(file, offset * token_bytes, size * token_bytes), dtype
                )
                ends = offset + np.flatnonzero(ids == end_id)
                if offset + size == total_tokens and ids[-1] != end_id:
                    ends = np.append(ends, total_tokens)
                yield pa.record_batch(
                    {
                        "file": [file],
                        "tokens": [total_tokens],
                        "first": [offset],
                        "ends": [ends],
                    }
                )

    blocks = _plan_blocks(spark, path, token_bytes, block_tokens)
    scanned = blocks.mapInArrow(
        find_document_ends, "file string, tokens long, first long, ends array<long>"
    )
    scanned = checkpoint_dataframe(scanned)
    summaries = scanned.select(
        "file",
        "first",
        F.size("ends").alias("count"),
        F.array_max("ends").alias("last"),
    )
    prefix_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = summaries.select(
        "file",
        "first",
        F.coalesce(F.sum("count").over(prefix_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(prefix_window), F.lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    bounds = F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end"))
    joined = scanned.join(prefix_stats, ["file", "first"])
    start = F.col("col.previous") + 1
    return joined.select(
        "file", "tokens", "documents_before", F.posexplode(bounds)
    ).select(
        "file",
        (F.col("documents_before") + F.col("pos")).alias("document"),
        start.alias("start"),
        (F.col("col.end") - start).alias("n_tokens"),
        (F.col("col.end") < F.col("tokens")).alias("terminated"),
    )
