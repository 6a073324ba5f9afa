"""Date-partitioned Parquet tables with partition-level updates.

Dates are ISO strings, as in the partition paths. Python dates cannot cover the full range: a
timestamp with an offset can fall in UTC year 0 or 10000.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.sources import files
from riskloom.sources.scratch import checkpoint_dataframe

ROWS_PER_FILE = 5_000_000

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_DONE = "_DONE"
_PUBLISHED = "_PUBLISHED"
_APPENDED = "_appended"

_FILE_HASH_EXPR = "xxhash64(_metadata.file_path)"
_LARGE_FILE_BYTES = 2**20
_LARGE_PIECE_ROWS = 20_000
_LISTED_PIECES = 50_000
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SORTABLE_SPLIT_BYTES = 32 * 2**20


def distinct_dates(rows: DataFrame, column: Column | str) -> list[str | None]:
    """Collect a column's distinct dates. Dates have bounded cardinality, so collecting is safe."""
    dates_df = rows.select(column).toDF("day")
    return [
        row[0]
        for row in dates_df.distinct().select(F.col("day").cast("string")).collect()
    ]


def date_partition_filter(column: str, dates: Collection[str | None]) -> Column:
    """Build a partition-pruning predicate for the given dates. None matches null."""
    in_dates = (
        F.expr(f"`{column}` IN ({_date_literals(dates)})") if dates else F.lit(False)
    )
    return in_dates | F.isnull(column) if None in dates else in_dates


def _date_literals(dates: Collection[str | None]) -> str:
    return ", ".join(f"DATE '{day}'" if day else "CAST(NULL AS DATE)" for day in dates)


def file_date_row_counts(df: DataFrame, column: str, counted: str = "*") -> DataFrame:
    """Count ``counted`` per ``file`` and date as ``size``, with each group's hash as ``piece``."""
    groups = df.groupBy(F.expr(_FILE_HASH_EXPR).alias("file"), column)
    row_counts = groups.agg(F.count(counted).alias("size"))
    return row_counts.withColumn("piece", F.xxhash64("file", column))


def repartition_by_date(
    df: DataFrame, column: str, row_counts: DataFrame | None = None
) -> DataFrame:
    """Repartition a file scan so that a date-partitioned write produces few small files.

    Large (file, date) groups stay in the tasks that read them; only the other rows are shuffled.
    Only files with both large and small groups are read twice. Pass ``file_date_row_counts`` output
    as ``row_counts`` if available, and write the result within ``sortable_splits``.
    """
    row_counts = file_date_row_counts(df, column) if row_counts is None else row_counts
    top_groups = (
        row_counts.select("file", "piece", "size")
        .orderBy(F.desc("size"))
        .take(_LISTED_PIECES)
    )
    large_groups = [row for row in top_groups if row.size >= _LARGE_PIECE_ROWS]
    if not large_groups:
        return df.hint("rebalance", column)
    large_group_files = {row.file for row in large_groups}
    small_group_files = {row.file for row in top_groups if row.size < _LARGE_PIECE_ROWS}
    # If the list was truncated, any file may contain a group that was not collected.
    no_shuffle_files = (
        large_group_files - small_group_files
        if len(top_groups) < _LISTED_PIECES
        else set()
    )
    in_no_shuffle_file = _is_in_hashes(_FILE_HASH_EXPR, no_shuffle_files)
    in_large_group = _is_in_hashes(
        f"xxhash64({_FILE_HASH_EXPR}, `{column}`)", [row.piece for row in large_groups]
    )
    # Spark prunes a file without reading it if it fails a predicate on file metadata alone.
    skips_shuffle = _is_in_hashes(_FILE_HASH_EXPR, large_group_files) & (
        in_no_shuffle_file | in_large_group
    )
    shuffle_df = df.filter(~in_no_shuffle_file & ~skips_shuffle)
    return df.filter(skips_shuffle).unionByName(shuffle_df.hint("rebalance", column))


def _is_in_hashes(expression: str, hashes: Collection[int]) -> Column:
    return (
        F.expr(f"{expression} IN ({', '.join(map(str, hashes))})")
        if hashes
        else F.lit(False)
    )


def repartition_small_files(df: DataFrame, column: str) -> DataFrame:
    """Apply ``repartition_by_date`` to small files in a date-partitioned scan with ``_metadata``.

    Each large file is already a single large (file, date) group. Its size comes from the file
    listing, so its rows are not counted and are read only by the task that writes them.
    """
    is_large = F.col("_metadata.file_size") >= _LARGE_FILE_BYTES
    return df.filter(is_large).unionByName(
        repartition_by_date(df.filter(~is_large), column)
    )


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that tasks can sort by date without spilling.

    Rows take about ten times as much space in a sort as in Parquet.
    """
    original_split_size = spark.conf.get(_SPLIT_SETTING)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(original_split_size) <= _SORTABLE_SPLIT_BYTES:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, _SORTABLE_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_split_size)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned table that supports one writer at a time.

    Set ``gather=False`` to skip rebalancing rows that are already partitioned by date.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str
    rows_per_file: int = ROWS_PER_FILE
    gather: bool = True

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return files.empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def overwrite_dates(self, rows: DataFrame) -> None:
        """Overwrite only the date partitions present in ``rows``."""
        self._write(rows, self.path, "dynamic")

    def empty_dates(self, dates: Collection[str | None]) -> None:
        """Truncate the given date partitions, which ``overwrite_dates`` cannot do."""
        empty_df = files.empty_dataframe(self.spark, self.schema).drop(self.date_column)
        for day in dates:
            empty_df.write.parquet(self._folder(day), mode="overwrite")

    def rewrite_dates(self, rows: DataFrame, dates: Collection[str | None]) -> None:
        """Replace the partitions in ``dates`` with ``rows``, which may derive from this table.

        An interrupted overwrite could lose the only copy of some rows. Unless all partitions are
        new, the rows are staged first so that ``finish_changes`` can recover the rewrite.
        """
        if not any(files.exists(self.spark, self._folder(day)) for day in dates):
            self.overwrite_dates(rows)
            return
        date_array = F.expr(f"array({_date_literals(dates)})")
        placeholders = self.spark.range(1).select(
            F.explode(date_array).alias(self.date_column)
        )
        data_df = rows.select(*self.schema.names, F.lit(True).alias("_is_row"))
        staging_dir = f"{self._staging}/{uuid.uuid4().hex}"
        with sortable_splits(self.spark):
            data_df.unionByName(placeholders, allowMissingColumns=True).write.parquet(
                staging_dir
            )
        self._publish(staging_dir)
        self._discard(staging_dir)

    def append(self, rows: DataFrame, batch_name: str | None = None) -> None:
        """Append rows without rewriting existing data. Idempotent for a given ``batch_name``.

        Files are staged and then moved into the table. ``finish_changes`` resumes a partial move.
        """
        staging_dir = f"{self._appends}/{batch_name or uuid.uuid4().hex}"
        marker_paths = (
            f"{staging_dir}/{files.SUCCESS_MARKER}",
            f"{self.path}/{_APPENDED}/{batch_name}",
        )
        is_new = not any(
            files.exists(self.spark, marker_path) for marker_path in marker_paths
        )
        if is_new:
            self._write(rows, staging_dir, "static")
        self._move_in(self._waiting_files())
        if batch_name:
            files.mark(self.spark, f"{self.path}/{_APPENDED}", batch_name)
        if is_new:
            self._discard(staging_dir)

    def has_unfinished_changes(self) -> bool:
        """Return whether a rewrite or append was interrupted, in which case rows may be missing."""
        return bool(self._waiting_rewrites() or self._waiting_files())

    def finish_changes(self) -> None:
        """Recover writes interrupted after staging. Call this before a read-modify-write."""
        for name in self._waiting_rewrites():
            self._publish(f"{self._staging}/{name}")
        self._move_in(self._waiting_files())

    def mark_done(self, checksums_by_date: Mapping[str, str]) -> None:
        """Mark partitions complete with their checksums. Overwriting one clears its marker."""
        for day, checksum in checksums_by_date.items():
            files.write_metadata(
                self.spark, f"{self._folder(day)}/{_DONE}", {"checksum": checksum}
            )

    def done_dates(self) -> dict[str, str]:
        """Return the checksum of each partition marked complete, keyed by date."""
        metadata_by_date = {
            name.partition("=")[2]: files.read_metadata(
                self.spark, f"{self.path}/{name}/{_DONE}"
            )
            for name in files.list_folders_with_marker(self.spark, self.path, _DONE)
        }
        return {
            day: metadata["checksum"]
            for day, metadata in metadata_by_date.items()
            if metadata
        }

    def _write(self, rows: DataFrame, folder: str, overwrite_mode: str) -> None:
        """Write by date. Rebalancing gives small partitions one file each and splits large ones."""
        rows = rows.selectExpr(*self.schema.names)
        writer = (
            rows.hint("rebalance", self.date_column) if self.gather else rows
        ).write
        writer.options(
            partitionOverwriteMode=overwrite_mode, maxRecordsPerFile=self.rows_per_file
        )
        writer.parquet(folder, mode="overwrite", partitionBy=self.date_column)

    def _discard(self, staging_dir: str) -> None:
        """Delete a staging directory the caller just created, removing its success marker first."""
        fs, staging_path = files.hadoop_path(self.spark, staging_dir)
        fs.delete(staging_path.suffix(f"/{files.SUCCESS_MARKER}"), False)
        fs.delete(staging_path, True)

    def _waiting_rewrites(self) -> set[str]:
        staged_rewrites = files.list_folders_with_marker(
            self.spark, self._staging, files.SUCCESS_MARKER
        )
        return set(staged_rewrites) - set(
            files.list_folders_with_marker(self.spark, self._staging, _PUBLISHED)
        )

    def _waiting_files(self) -> list:
        pattern = f"{files.escape_glob(self._appends)}/*/{self.date_column}=*/part-*"
        fs, glob_path = files.hadoop_path(self.spark, pattern)
        paths = (status.getPath() for status in fs.globStatus(glob_path) or [])
        marker = f"/{files.SUCCESS_MARKER}"
        return [
            path
            for path in paths
            if fs.exists(path.getParent().getParent().suffix(marker))
        ]

    def _move_in(self, paths: list) -> None:
        fs, table_path = files.hadoop_path(self.spark, self.path)
        for path in paths:
            partition_path = table_path.suffix(f"/{path.getParent().getName()}")
            fs.mkdirs(partition_path)
            if not fs.rename(path, partition_path.suffix(f"/{path.getName()}")):
                raise OSError(f"Could not move {path} into {self.path}.")

    @property
    def _appends(self) -> str:
        return f"{self.path}/_appends"

    @property
    def _staging(self) -> str:
        return f"{self.path}/_rewrites"

    def _folder(self, day: str | None) -> str:
        return f"{self.path}/{self.date_column}={day or _NULL_PARTITION_NAME}"

    def _publish(self, staging_dir: str) -> None:
        schema = schemas.build_schema(*self.schema, _is_row=schemas.BOOLEAN)
        staged_df = self.spark.read.schema(schema).parquet(staging_dir)
        row_counts = checkpoint_dataframe(
            file_date_row_counts(staged_df, self.date_column, counted="_is_row")
        )
        rows = repartition_by_date(
            staged_df.filter("_is_row").drop("_is_row"), self.date_column, row_counts
        )
        with sortable_splits(self.spark):
            replace(self, gather=False).overwrite_dates(rows)
        counts_by_date = row_counts.groupBy(self.date_column).agg(
            F.sum("size").alias("size")
        )
        self.empty_dates(
            distinct_dates(counts_by_date.filter("size = 0"), self.date_column)
        )
        files.mark(self.spark, staging_dir, _PUBLISHED)
