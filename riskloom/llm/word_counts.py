"""Exact corpus word counts and a Laplace-smoothed (add-one) baseline model for scoring."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import limit_arrow_batch_size, make_model_udf
from riskloom.llm.frames import unwrap_rows, wrap_rows
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import checkpoint_dataframe

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""

_MAX_COMMON_WORDS = 500_000
_MAX_COMMON_WORD_BYTES = 64


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Lower-case A-Z, split on ASCII whitespace and return each word's row index and bytes."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.not_equal(words, END_TOKEN)
    row_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return row_indices, words.filter(is_word).dictionary_encode()


def count_words(documents: DataFrame) -> DataFrame:
    """Return a checkpointed ``count`` per ``word``, counting ``END_TOKEN`` once per input row."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, words = split_words(batch["text"])
            yield pa.record_batch(
                {"word": words.dictionary, "count": np.bincount(words.indices)}
            )
            yield pa.record_batch({"word": [END_TOKEN], "count": [len(batch)]})

    limit_arrow_batch_size(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        count_batches, "word binary, count long"
    )
    return checkpoint_dataframe(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class _CommonWordCounts:
    """Counts of frequent words, broadcast so that only rare words need a join."""

    words: pa.Array
    counts: np.ndarray

    def look_up(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, sum of log10(count + 1) and unmatched (rare) words."""
        row_indices, words = split_words(texts)
        tokens = pa.concat_arrays([words.dictionary, pa.array([END_TOKEN])])
        vocab_indices = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        log_counts = np.log10(np.append(self.counts, 0)[vocab_indices] + 1)
        is_rare = (vocab_indices < 0)[words.indices]
        rare_offsets = np.searchsorted(row_indices[is_rare], np.arange(len(texts) + 1))
        columns = {
            "n_tokens": np.bincount(row_indices, minlength=len(texts)) + 1,
            "log_counts": np.bincount(
                row_indices, log_counts[words.indices], len(texts)
            )
            + log_counts[-1],
            "rare": pa.ListArray.from_arrays(
                rare_offsets, words.filter(is_rare).dictionary_decode()
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _collect_common_words(counts: DataFrame, limit: int) -> _CommonWordCounts:
    """Collect ``END_TOKEN`` and the most frequent short words.

    The count threshold is the lowest power of two that selects at most ``limit`` words.
    """
    log2_bucket = F.floor(F.log2("count"))
    is_short = F.length("word") <= _MAX_COMMON_WORD_BYTES
    histogram = counts.filter(is_short).groupBy(log2_bucket).agg(F.count("*")).collect()
    top_buckets = [
        power
        for power, _ in histogram
        if sum(n for p, n in histogram if p >= power) <= limit
    ]
    table = counts.filter(
        is_short & log2_bucket.isin(top_buckets) | (F.length("word") == 0)
    ).toArrow()
    return _CommonWordCounts(table["word"].combine_chunks(), table["count"].to_numpy())


def with_laplace_scores(
    documents: DataFrame, counts: DataFrame, max_common_words: int = _MAX_COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score sums log10((c + 1) / (N + V + 1)) over a text's words and end token, where c is the
    token's count, N the total token count and V the vocabulary size. A null text is treated as
    empty and has only the end token. All rows are preserved, including duplicates; existing columns
    with the same name as an output column are overwritten.

    Up to ``max_common_words`` frequent words are broadcast, which also keeps them out of the
    shuffle. The remaining words are joined, so every count is exact.
    """
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    common_counts = _collect_common_words(counts, max_common_words)
    schema = "n_tokens long, log_counts double, rare array<binary>"
    lookup_result = make_model_udf(
        documents.sparkSession, common_counts.look_up, schema
    )("text")
    rows = wrap_rows(
        documents, found=lookup_result, place=F.monotonically_increasing_id()
    )
    row_without_text = F.col("row").withField("text", F.lit("")).alias("row")
    rows = checkpoint_dataframe(rows.select(row_without_text, "place", "found.*"))

    rare_counts = lookup_join(
        rows.select("place", F.explode("rare").alias("word")), counts, ["word"], "inner"
    )
    rare_sums = rare_counts.groupBy("place").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    n_tokens = F.col("n_tokens")
    common_known = n_tokens - F.size("rare") - int(total_tokens == 0)
    rows = rows.withColumn("common_known", common_known).drop("rare")
    rows = rows.join(rare_sums, "place", "left")
    log_count_sum = F.col("log_counts") + F.zeroifnull("rare_logs")
    output_columns = {
        "n_known": F.col("common_known") + F.zeroifnull("rare_known"),
        "train_tokens": F.lit(total_tokens).cast("long"),
        "base_score": log_count_sum
        - n_tokens * float(np.log10(total_tokens + vocab_size + 1)),
    }
    return unwrap_rows(
        rows.withColumns(output_columns), "n_tokens", *output_columns
    ).drop("text")
