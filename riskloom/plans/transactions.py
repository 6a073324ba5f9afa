"""Transaction feed jobs: bronze ingestion, gold build, export and pseudonymization."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.times import parse_instant
from riskloom.operators import layers
from riskloom.operators.frames import union_all
from riskloom.operators.quality import QualityError
from riskloom.plans import inputs
from riskloom.plans.retention import read_bronze_with_archive
from riskloom.sources.csv_files import export_in_time_order, read_transactions_csv
from riskloom.sources.dated import repartition_small_files, sortable_splits
from riskloom.sources.lakehouse import TRANSACTION_BRONZE, TRANSACTION_GOLD, Lakehouse
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.stores import replace_table
from riskloom.sources.tables import read_table


def load_bronze(
    lake: Lakehouse, csv_path: str, discard_changes: bool = False
) -> DataFrame:
    """Overwrite the bronze table from a CSV file or directory and report row counts per scenario.

    Overwriting a table that was modified since its last load requires ``discard_changes``.
    """
    if lake.is_amended(TRANSACTION_BRONZE) and not discard_changes:
        raise QualityError(
            f"{TRANSACTION_BRONZE.name} has merged, landed or archived rows, which a load would "
            "undo. Ask to discard the changes if that is meant."
        )
    raw_df = read_transactions_csv(lake.spark, csv_path)
    bronze_df = lake.replace(
        TRANSACTION_BRONZE, layers.transaction_bronze(raw_df, csv_path)
    )
    lake.report(
        "transaction_bronze", bronze_df.groupBy("scenario_type", "label").count()
    )
    return bronze_df


def build_gold(lake: Lakehouse) -> DataFrame:
    """Rebuild the gold table from the valid stored bronze rows and report the row count."""
    lake.finish_changes(TRANSACTION_BRONZE)
    bronze_df = read_bronze_with_archive(lake, "_metadata")
    observation = Observation()
    repartitioned_df = repartition_small_files(bronze_df, TRANSACTION_GOLD.date_column)
    with sortable_splits(lake.spark):
        transformed_df = layers.transaction_gold(
            repartitioned_df, layers.AmountScale.of(bronze_df)
        )
        observed_df = transformed_df.observe(observation, F.count("*").alias("rows"))
        gold_df = lake.replace(TRANSACTION_GOLD, observed_df, gather=False)
    row_count = F.lit(observation.get["rows"]).cast("long").alias("row_count")
    lake.report(
        "transaction_gold", lake.spark.range(1, numPartitions=1).select(row_count)
    )
    return gold_df


def transaction_gold_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the raw transactions through bronze into a gold table that is ready for training.

    A bronze table that contains merged or landed rows is used as is rather than reloaded.
    """
    lake = Lakehouse.at(spark, out_dir)
    inputs.ensure_transaction_bronze(lake, data_dir)
    return build_gold(lake).drop("line_id")


def export_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export transactions with a non-null timestamp to CSV and Parquet, sorted by timestamp.

    Reads both exports back and returns their union, tagged with ``file_format``.
    """
    output_root = resolve_output_dir(spark, out_dir)
    csv_dir = f"{output_root}/export/csv"
    parquet_dir = f"{output_root}/export/parquet"
    export_df = (
        inputs.transaction_bronze(spark, data_dir)
        .withColumnRenamed("transaction_timestamp", "timestamp")
        .filter(F.isnotnull("timestamp"))
        .selectExpr(*schemas.TRANSACTIONS.names)
    )
    export_in_time_order(export_df, csv_dir, parquet_dir)
    csv_df = read_transactions_csv(spark, csv_dir)
    exports = {
        "csv": csv_df.withColumn("timestamp", parse_instant(F.col("timestamp"))),
        "parquet": spark.read.schema(export_df.schema).parquet(parquet_dir),
    }
    return union_all(
        df.select(F.lit(file_format).alias("file_format"), "*")
        for file_format, df in exports.items()
    )


def pseudonymize_transactions(
    spark: SparkSession, data_dir: str, salt: str, out_dir: str | None = None
) -> DataFrame:
    """Write the transactions with customer and device ids replaced by salted tokens.

    Rows can still be joined by customer or device, but the raw ids and the salt are not written.
    """
    tokenized_df = layers.pseudonymize_ids(
        read_table(spark, data_dir, "raw_transactions"), salt
    )
    return replace_table(
        tokenized_df, f"{resolve_output_dir(spark, out_dir)}/pseudonymized_transactions"
    )
