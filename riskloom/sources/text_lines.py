"""Read text file lines along with their position in the file. Large files are split across tasks."""

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskloom.operators.skew import broadcast_if_small, lookup_join
from riskloom.sources.scratch import checkpoint_dataframe

_BLOCK_KEY = ["source_file", "block"]
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each ``line`` with its ``source_file``, file size (``source_bytes``) and ``block`` offset.

    Lines are split on LF only. A leading byte order mark (BOM) is stripped from each file.
    """
    return reader.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_size").alias("source_bytes"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def with_line_numbers(lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Return the lines of ``source_files`` with a 1-based ``line_no``. Input must be unshuffled."""
    indexed_df = lines.withColumn("_place", F.monotonically_increasing_id())
    file_paths = broadcast_if_small(source_files.select("source_file"))
    indexed_df = checkpoint_dataframe(
        lookup_join(indexed_df, file_paths, ["source_file"], "left_semi")
    )
    blocks = indexed_df.groupBy(*_BLOCK_KEY).agg(
        F.max("_place").alias("last"), F.count("*").alias("size")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("block")
    )
    offsets = broadcast_if_small(
        blocks.select(*_BLOCK_KEY, (running_count - F.col("last")).alias("_shift"))
    )
    line_no = F.col("_place") + F.col("_shift")
    return (
        lookup_join(indexed_df, offsets, _BLOCK_KEY)
        .withColumn("line_no", line_no)
        .drop("_place", "_shift")
    )


def with_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore BOMs stripped on read, detected by comparing file size with total line bytes."""
    file_sizes = lines.groupBy("source_file", "source_bytes").agg(
        F.sum(F.octet_length("line") + 1).alias("explained")
    )
    # A UTF-8 BOM is three bytes, and the last line may have no trailing newline.
    bom_files = checkpoint_dataframe(
        file_sizes.filter("source_bytes - explained IN (2, 3)").select("source_file")
    )
    if bom_files.isEmpty():
        return lines
    bom = F.when(F.col("line_no") == 1, _BYTE_ORDER_MARK).otherwise("")
    restored_df = (
        with_line_numbers(lines, bom_files)
        .withColumn("line", F.concat(bom, "line"))
        .drop("line_no")
    )
    unchanged_df = lookup_join(
        lines, broadcast_if_small(bom_files), ["source_file"], "left_anti"
    )
    return unchanged_df.unionByName(restored_df)
