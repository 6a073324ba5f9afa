"""Audit log stored as JSON Lines, partitioned by year, month and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.times import utc_date
from riskloom.sources.dated import distinct_dates
from riskloom.sources.stores import AppendLog
from riskloom.sources.text_lines import read_lines

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Matches the last date in a path, formatted as 2024/01/31 or year=2024/month=01/day=31.
_PATH_DATE_PATTERN = r".*/(?:year=)?(\d{4})/(?:month=)?(\d\d?)/(?:day=)?(\d\d?)/.*"


class AuditLog:
    """Log of audit events with a fixed schema, partitioned by UTC event date."""

    def __init__(self, spark: SparkSession, path: str):
        partition_columns = dict.fromkeys(("year", "month", "day"), schemas.STRING)
        schema = schemas.build_schema(*schemas.AUDIT_RECORDS, **partition_columns)
        self.path = path
        self._log = AppendLog(
            spark, path, schema, tuple(partition_columns), "json", _JSON_OPTIONS
        )

    def read(self) -> DataFrame:
        """Read all events with an ``event_date`` column that supports partition pruning."""
        return self._log.read().select(
            *schemas.AUDIT_RECORDS.names, _partition_date().alias("event_date")
        )

    def append(self, events: DataFrame, batch: str | None = None) -> None:
        """Append events as a batch. Reusing a batch name overwrites that batch."""
        self._log.append(_with_partition_columns(events), batch)

    def append_new(self, events: DataFrame) -> None:
        """Append events not already in the log, checking only their dates for duplicates."""
        event_dates = (
            distinct_dates(events, utc_date("timestamp")) if self._log.exists() else []
        )
        self._log.append_new(
            _with_partition_columns(events),
            "event_id",
            within=_partition_date().isin(event_dates),
        )


def _with_partition_columns(events: DataFrame) -> DataFrame:
    date_str = utc_date("timestamp").cast("string")
    return events.withColumns(
        {
            "year": date_str.substr(1, 4),
            "month": date_str.substr(6, 2),
            "day": date_str.substr(9, 2),
        }
    )


def _partition_date() -> Column:
    return F.concat_ws("-", "year", "month", "day").try_cast("date")


def _with_log_date(df: DataFrame) -> DataFrame:
    log_date = F.regexp_replace("source_file", _PATH_DATE_PATTERN, "$1-$2-$3").try_cast(
        "date"
    )
    return df.withColumn("log_date", log_date).filter(F.isnotnull("log_date"))


def list_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ``source_file``, ``source_bytes`` and ``log_date`` without reading it."""
    files_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    metadata_df = files_df.select("_metadata.file_path", "_metadata.file_size")
    return _with_log_date(metadata_df.toDF("source_file", "source_bytes"))


def read_daily_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read each raw ``line`` in the daily partitions. Filtering on ``log_date`` prunes files."""
    return _with_log_date(
        read_lines(spark.read.option("recursiveFileLookup", True), root)
    )
