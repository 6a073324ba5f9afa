"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet to truncate
the lineage, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, decontamination, language_id, simhash
from riskloom.llm.queries import read_corpus_table
from riskloom.sources.scratch import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the document labels and drop texts in unknown languages.

    Null texts and texts with no letters are also dropped. A document's label may be null.
    """
    return language_id.filter_by_language(docs, language_id.fit_languages(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, adding ``n_tokens`` and a ``round_trip`` check."""
    decoded_df = bpe.encode_and_decode(docs, bpe.Tokenizer.from_file())
    check_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trip": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"),
    }
    return decoded_df.withColumns(check_columns).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents table, writing each to a new directory under ``out_dir``."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
