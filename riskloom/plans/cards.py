"""Card extract pipeline: source validation and the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import layers, quality, reports
from riskloom.plans import inputs
from riskloom.sources.csv_files import read_card_csv
from riskloom.sources.lakehouse import CARD_BRONZE, CARD_GOLD, CARD_SILVER, Lakehouse
from riskloom.sources.scratch import checkpoint_dataframe


def check_source(
    spark: SparkSession,
    csv_path: str,
    row_floor: int = quality.CARD_ROW_COUNT_THRESHOLD,
    strict: bool = False,
    view: str = "raw_card_rows",
) -> DataFrame:
    """Return a card CSV's row count and class balance, and register it as the temp view ``view``.

    An extract with ``row_floor`` rows or fewer is flagged, or raises ``QualityError`` if ``strict``.
    """
    raw = read_card_csv(spark, csv_path)
    raw.createOrReplaceTempView(view)
    has_enough_rows = F.col("total_rows") > row_floor
    balance = quality.class_balance(raw, "class").withColumn(
        "enough_rows", has_enough_rows
    )
    if strict:
        balance = checkpoint_dataframe(balance)
        row_count = balance.agg(F.sum("row_count")).first()[0] or 0
        if row_count <= row_floor:
            raise quality.QualityError(
                f"{csv_path} fails min_rows: {row_count} <= {row_floor}"
            )
    return balance


def load_bronze(lake: Lakehouse, csv_path: str) -> DataFrame:
    """Overwrite the bronze table from a card CSV and report row and fraud counts per date."""
    raw = read_card_csv(lake.spark, csv_path)
    bronze = lake.replace(CARD_BRONZE, layers.card_bronze(raw, csv_path))
    lake.report(
        "card_bronze", reports.daily_volume(bronze.withColumnRenamed("class", "label"))
    )
    return bronze


def build_silver(lake: Lakehouse) -> DataFrame:
    """Overwrite the silver table, or raise ``QualityError`` if a required bronze column has nulls.

    Also reports the null count per column and the number of incomplete rows dropped.
    """
    bronze = lake.read(CARD_BRONZE)
    checked_cols = (*quality.REQUIRED_CARD_COLUMNS, *schemas.COMPONENTS)
    counts = bronze.agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in checked_cols),
        (F.count("*") - F.count_if(layers.is_complete_card_row())).alias("dropped"),
    )
    null_counts = lake.report("card_silver", counts).first()
    if failed_cols := [
        name for name in quality.REQUIRED_CARD_COLUMNS if null_counts[name]
    ]:
        raise quality.QualityError(
            f"{CARD_BRONZE.name} has nulls in {', '.join(failed_cols)}"
        )
    return lake.replace(CARD_SILVER, layers.card_silver(bronze))


def build_gold(lake: Lakehouse) -> DataFrame:
    """Overwrite the gold table and report duplicate ``transaction_id`` counts."""
    gold = lake.replace(CARD_GOLD, layers.card_gold(lake.read(CARD_SILVER)))
    lake.report("card_gold", quality.duplicate_key_stats(gold, "transaction_id"))
    return gold


def card_silver_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize card bronze, then validate and clean it into the silver table."""
    lake = Lakehouse.at(spark, out_dir)
    inputs.materialize_layer(lake, CARD_BRONZE, data_dir)
    return build_silver(lake)


def card_gold_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize card silver, then build the gold table with IDs and feature vectors."""
    lake = Lakehouse.at(spark, out_dir)
    inputs.materialize_layer(lake, CARD_SILVER, data_dir)
    return build_gold(lake)
