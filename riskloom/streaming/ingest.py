"""Streaming ingestion of payment files from a landing directory into the bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.numbers import is_finite
from riskloom.operators.layers import transaction_bronze
from riskloom.operators.metrics import is_fraud
from riskloom.sources import files, layout
from riskloom.sources.csv_files import parse_transactions
from riskloom.sources.lakehouse import TRANSACTION_BRONZE, Lakehouse
from riskloom.sources.tables import FILES_PER_BATCH
from riskloom.sources.text_lines import read_lines
from riskloom.streaming.runtime import build_stream_writer


class LandingIngest:
    """Ingests each CSV file in a landing directory into the lakehouse's bronze table exactly once.

    Files are parsed as in a batch load, but malformed files are recorded in a quarantine table
    instead of failing the stream. The checkpoint is stored inside the table directory, so replacing
    the table causes the files to be ingested again.
    """

    def __init__(self, lake: Lakehouse):
        self._lake = lake

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start ingesting files, resuming from the last checkpoint."""
        spark = self._lake.spark
        table_path = self._lake.path(TRANSACTION_BRONZE)
        if not files.exists(spark, table_path):
            self._lake.replace(
                TRANSACTION_BRONZE,
                files.empty_dataframe(spark, TRANSACTION_BRONZE.schema),
            )
        self._lake.by_date(TRANSACTION_BRONZE).finish_changes()
        lines = read_lines(
            spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH), landing_dir
        )
        return (
            build_stream_writer(lines, f"{table_path}/_landing", interval)
            .foreachBatch(self.apply)
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse and append one micro-batch of CSV lines. Idempotent on replay."""
        lake, batch = self._lake, f"stream-{batch_id}"
        transactions, malformed_files = parse_transactions(batch_df)
        if not malformed_files.isEmpty():
            layout.quarantined_landing_files(lake.spark, lake.root).append(
                malformed_files, batch
            )
        lake.by_date(TRANSACTION_BRONZE).append(
            transaction_bronze(transactions, F.col("source_file")), batch
        )
        lake.refresh(TRANSACTION_BRONZE)

    def bronze(self) -> DataFrame:
        """Read the full bronze table."""
        return self._lake.read(TRANSACTION_BRONZE)

    def daily_totals(self) -> DataFrame:
        """Return the row count, fraud count and charged amount per date for source reconciliation."""
        amount = F.col("amount")
        charged_amount = F.when(is_finite(amount) & (amount > 0), amount).otherwise(0.0)
        grouped_by_date = self.bronze().groupBy("transaction_date")
        return grouped_by_date.agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            F.sum(charged_amount).alias("charged_amount"),
        )
