"""Incremental deliveries of new, late-arriving and corrected transactions."""

from operator import gt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import deliveries
from riskloom.operators.upserts import upsert_by_line
from riskloom.plans import inputs
from riskloom.sources import layout
from riskloom.sources.lakehouse import TRANSACTION_BRONZE, Lakehouse
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.tables import read_table


def merge_deliveries(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Upsert delivery lines into the bronze table and return the table.

    The latest valid line for a transaction replaces all of its stored rows. Only date partitions
    that gain or lose a row are rewritten. The merge is idempotent and safe to retry if interrupted.
    """
    bronze = lake.by_date(TRANSACTION_BRONZE)
    parsed = checkpoint_dataframe(deliveries.parse_lines(lines))
    rejected = parsed.withColumn("refusal", deliveries.rejection_reason()).dropna(
        subset="refusal"
    )
    layout.quarantined_delivery_lines(lake.spark, lake.root).append_new(
        rejected, "line_id"
    )
    upsert_by_line(
        bronze, deliveries.get_latest_versions(parsed), "transaction_id", beats=gt
    )
    lake.refresh(TRANSACTION_BRONZE)
    return bronze.read()


def delivery_csv_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse delivery lines with the transaction schema and quarantine the malformed ones."""
    parsed = checkpoint_dataframe(
        deliveries.parse_lines(read_table(spark, data_dir, "delivery_lines"))
    )
    malformed = parsed.filter("malformed").withColumn("refusal", F.lit("malformed"))
    quarantine = layout.quarantined_delivery_lines(
        spark, resolve_output_dir(spark, out_dir)
    )
    quarantine.append_new(malformed, "line_id")
    return parsed.select(
        "line_id", "source_file", *schemas.TRANSACTIONS.names, "malformed"
    )


def delivery_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge delivery lines into the bronze table, seeding it from raw transactions if needed."""
    lake = Lakehouse.at(spark, out_dir)
    inputs.ensure_transaction_bronze(lake, data_dir)
    merged = merge_deliveries(lake, read_table(spark, data_dir, "delivery_lines"))
    return merged.drop("ingestion_timestamp", "source_file")
