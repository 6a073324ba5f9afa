"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.sources import files

INPUT_TABLES = {
    "raw_transactions": schemas.TRANSACTIONS,
    "card_rows": schemas.CARD_ROWS,
    "delivery_lines": schemas.DELIVERY_LINES,
    "score_requests": schemas.SCORE_REQUESTS,
    "feature_loads": schemas.FEATURE_LOADS,
    "customer_profiles": schemas.CUSTOMER_PROFILES,
    "review_replies": schemas.REVIEW_REPLIES,
    "audit_lines": schemas.AUDIT_LINES,
    "review_cases": schemas.REVIEW_CASES,
    "case_updates": schemas.CASE_UPDATES,
    "model_runs": schemas.MODEL_RUNS,
}

FILES_PER_BATCH = 1000
BYTES_PER_TASK = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table only if it has a few small files, to parallelise expensive per-row work."""
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = 2 * len(paths) < parallelism
    if has_few_files and all(
        files.size(spark, path) <= BYTES_PER_TASK for path in paths
    ):
        return df.repartition(parallelism)
    return df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table's existing and newly arriving files as a stream."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    pattern = table_path(files.escape_glob(str(data_dir)), f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
