"""Queries that run each corpus operator on a full input table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    bpe,
    decontamination,
    hamming_search,
    hilbert_shards,
    language_id,
    main_text,
    simhash,
    subword_lattice,
    training_order,
    word_counts,
)
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.tables import repartition_if_small, table_path

# Brute-force DuckDB reference implementation of nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH codes AS (
    SELECT vec_id,
           list_filter(range(1, len(embedding) + 1),
                       lambda i: embedding[i] > 0 AND NOT isnan(embedding[i])) AS ones
    FROM embeddings
    WHERE len(embedding) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
           (len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)))::INT AS distance
    FROM codes q, codes c
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank,
       neighbor_id, distance
FROM pairs
QUALIFY rank <= 10
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, repartitioning it across the cores if small."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the k nearest neighbours of every twentieth embedding by sign-bit Hamming distance.

    All rows are candidates, including the query itself.
    """
    code = hamming_search.binary_quantize(F.col("embedding")).alias("code")
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select(F.col("vec_id").alias("id"), code)
    return hamming_search.find_nearest_codes(
        codes.filter(F.col("id") % 20 == 0), codes, k
    )


def encoding_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.from_file(rank_file)
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(documents, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = language_id.fit_languages(documents.filter(~held_out))
    predictions = language_id.identify_languages(
        documents.select("doc_id", "text"), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 24
) -> DataFrame:
    """Write documents to shards of equal row count, clustered by language, source and length.

    Returns a manifest of the rows in the written files.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = hilbert_shards.assign_shards(
        documents, ["lang", "source", "n_chars"], shards, row_bytes=F.col("n_chars")
    )
    output_path = f"{resolve_output_dir(spark, out_dir)}/document_shards"
    stored = hilbert_shards.write_shards(sharded, output_path)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Score every document with subword and word models trained on six sevenths of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.select("doc_id", _is_held_out(7, 2).alias("held_out"), "text")
    counts = word_counts.count_words(documents.filter("NOT held_out"))
    model = subword_lattice.adapt_scores(
        subword_lattice.SubwordModel.from_file(model_file), counts
    )
    scored = word_counts.with_laplace_scores(
        subword_lattice.score_texts(documents, model), counts
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, with the match and its position."""
    return decontamination.flag_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text, using weights fitted on the pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = "epoch-0",
    rank_file: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards, then read back one row per sequence."""
    tokenizer = bpe.Tokenizer.from_file(rank_file)
    documents = read_corpus_table(spark, data_dir, "documents")
    layout = training_order.SequenceLayout(end_id=tokenizer.first_free_id)
    output_path = f"{resolve_output_dir(spark, out_dir)}/training_order"
    index = training_order.write_training_order(
        documents, output_path, layout, key, tokenizer
    )
    stored = training_order.read_training_order(spark, output_path).select(
        "slot",
        F.expr(f"int(slot DIV {layout.shard_sequences})").alias("shard"),
        (F.col("slot") % layout.shard_sequences * layout.stride).alias("byte_offset"),
        F.crc32("tokens").alias("tokens_crc32"),
    )
    return stored.join(index, "slot")
