"""Archive old transactions from the hot bronze table."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.frames import row_hash
from riskloom.operators.quality import QualityError
from riskloom.sources import files, layout
from riskloom.sources.dated import (
    DatePartitionedTable,
    distinct_dates,
    date_partition_filter,
)
from riskloom.sources.lakehouse import TRANSACTION_BRONZE, Lakehouse, MissingTableError

log = logging.getLogger(__name__)

HOT_DAYS = 90


def archive_bronze(lake: Lakehouse, as_of: date, hot_days: int = HOT_DAYS) -> list[str]:
    """Archive rows dated more than ``hot_days`` before ``as_of`` and return the archived dates.

    A date partition is cleared only after all of its rows are verified in the archive. The
    comparison includes lineage columns, so a resumed run is idempotent, while a duplicate ingested
    later is still appended. Rows with a null date stay in the hot table.
    """
    archive_table = layout.bronze_archive(lake.spark, lake.root)
    date_column = TRANSACTION_BRONZE.date_column
    lake.finish_changes(TRANSACTION_BRONZE)
    archive_table.finish_changes()
    is_before_cutoff = F.col(date_column) < str(as_of - timedelta(hot_days))
    dates_to_archive = sorted(
        distinct_dates(
            lake.read(TRANSACTION_BRONZE).filter(is_before_cutoff), date_column
        )
    )
    if dates_to_archive or files.exists(lake.spark, _archive_marker_path(lake)):
        files.write_metadata(
            lake.spark, _archive_marker_path(lake), {"finished": False}
        )
        if dates_to_archive:
            _move_to_archive(
                lake.by_date(TRANSACTION_BRONZE), archive_table, dates_to_archive
            )
            lake.refresh(TRANSACTION_BRONZE)
        files.write_metadata(lake.spark, _archive_marker_path(lake), {"finished": True})
    log.info("Archived %d dates", len(dates_to_archive))
    return dates_to_archive


def _archive_marker_path(lake: Lakehouse) -> str:
    return f"{lake.path(TRANSACTION_BRONZE)}/_ARCHIVED"


def _move_to_archive(
    hot_table: DatePartitionedTable,
    archive_table: DatePartitionedTable,
    dates: list[str],
) -> None:
    date_column = hot_table.date_column
    source_df, archived_df = (
        table.read().filter(date_partition_filter(date_column, dates))
        for table in (hot_table, archive_table)
    )
    archive_table.append(
        source_df if archived_df.isEmpty() else source_df.exceptAll(archived_df)
    )
    archived_df = archive_table.read().filter(date_partition_filter(date_column, dates))
    expected_df, actual_df = (
        df.select(date_column, row_hash(df.columns)) for df in (source_df, archived_df)
    )
    if incomplete_dates := sorted(
        distinct_dates(expected_df.exceptAll(actual_df), date_column)
    ):
        raise QualityError(
            f"The archive lacks rows of {', '.join(incomplete_dates)}; they all stay hot."
        )
    hot_table.empty_dates(dates)


def read_bronze_with_archive(lake: Lakehouse, *hidden_columns: str) -> DataFrame:
    """Read the bronze table including its archived rows, since gold keeps the full history.

    Hidden file columns such as ``_metadata`` are only available if listed in ``hidden_columns``.
    """
    if not files.exists(lake.spark, _archive_marker_path(lake)):
        return lake.read(TRANSACTION_BRONZE).select("*", *hidden_columns)
    if files.read_metadata(lake.spark, _archive_marker_path(lake)) != {
        "finished": True
    }:
        raise MissingTableError(
            f"Archiving {TRANSACTION_BRONZE.name} was stopped. Run it again."
        )
    return rows_by_tier(lake, *hidden_columns).drop("tier")


def rows_by_tier(lake: Lakehouse, *hidden_columns: str) -> DataFrame:
    """Return all transactions with their ``tier`` (hot or archive) and any ``hidden_columns``."""
    hot_df = lake.read(TRANSACTION_BRONZE).select(
        F.lit("hot").alias("tier"), "*", *hidden_columns
    )
    archived_df = (
        layout.bronze_archive(lake.spark, lake.root).read().select("*", *hidden_columns)
    )
    return hot_df.unionByName(archived_df.withColumn("tier", F.lit("archive")))
