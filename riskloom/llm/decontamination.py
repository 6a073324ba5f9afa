"""Detect benchmark passages in training text, tolerating a few word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, 2002). The masks are chosen so that any allowed substitutions in a window leave one
seed intact. Documents and benchmark items are joined on the seed, and each candidate is verified
against its surrounding words, so the result matches an all-pairs comparison of windows. Only
built-in DataFrame functions are used.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import document_key, unwrap_rows, wrap_rows
from riskloom.operators.skew import broadcast_if_small
from riskloom.sources.scratch import checkpoint_dataframe

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_CHUNK_WORDS = 64
_BROADCAST_THRESHOLD_BYTES = 64 * 2**20
_BLOOM_FILTER_SLOTS = 2**22


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks, validated to produce no false negatives.

    An overlap is ``window`` consecutive words of an item, of which at most ``substitutions`` differ
    in the document or fall outside its bounds. A shorter item must match exactly and in full. Items
    with fewer than ``min_words`` words are too common to indicate contamination and never match.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self):
        if not self.shortest_mask <= self.min_words <= self.window <= 31:
            raise ValueError(
                "Required: the shortest mask <= min_words <= window <= 31."
            )
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
            if mask.startswith("1")
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"The masks miss substitutions at the positions {changed}."
                )

    @property
    def shortest_mask(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def context(self) -> range:
        """The word offsets, relative to a seed's start, that a window containing it can cover."""
        return range(self.shortest_mask - self.window, self.window)


def _chunk_word_hashes(df: DataFrame, id_col: Column, scheme: SpacedSeeds) -> DataFrame:
    """Split word hashes into chunks with context, so downstream rows never carry a full text."""
    words = F.regexp_extract_all(F.upper("text"), F.lit(_WORD_PATTERN), 0)
    padding = F.array_repeat(F.lit(None).cast("long"), -scheme.context.start)
    hashes = F.concat(padding, F.transform(words, lambda word: F.xxhash64(word)))
    n_words = F.size("hashes") + scheme.context.start
    last_position = F.greatest(n_words - scheme.shortest_mask, F.lit(0))

    def build_chunk(start: Column) -> Column:
        return F.struct(
            start.alias("first"),
            F.least(start + _CHUNK_WORDS - 1, last_position).alias("last"),
            F.slice("hashes", start + 1, _CHUNK_WORDS + len(scheme.context)).alias(
                "words"
            ),
            n_words.alias("n_words"),
        )

    chunks = F.transform(
        F.sequence(F.lit(0), last_position, F.lit(_CHUNK_WORDS)), build_chunk
    )
    hashed = df.select(id_col, hashes.alias("hashes"))
    return hashed.select("*", F.inline(chunks)).drop("hashes")


def _extract_seeds(df: DataFrame, id_col: Column, scheme: SpacedSeeds) -> DataFrame:
    """Return one ``seed`` per word ``position`` and mask, with surrounding words as ``context``."""
    chunk_pos = F.col("place")

    def hash_seed(mask_id: int, mask: str) -> Column:
        offsets = (i - scheme.context.start for i, bit in enumerate(mask) if bit == "1")
        return F.xxhash64(
            F.lit(mask_id), *(F.get("words", chunk_pos + offset) for offset in offsets)
        )

    seeds = F.array(
        *(hash_seed(mask_id, mask) for mask_id, mask in enumerate(scheme.masks))
    )
    return (
        _chunk_word_hashes(df, id_col, scheme)
        .select(
            "*", F.posexplode(F.sequence("first", "last")).alias("place", "position")
        )
        .withColumn("seed", F.explode(seeds))
        .withColumn("context", F.slice("words", chunk_pos + 1, len(scheme.context)))
        .drop("first", "last", "words", "place")
    )


def _extract_benchmark_seeds(benchmark: DataFrame, scheme: SpacedSeeds) -> DataFrame:
    """Return distinct seeds and contexts, with the range of item windows containing each seed."""
    length = F.least("n_words", F.lit(scheme.window))
    window_cols = {
        "length": length,
        "allowed": F.when(length == scheme.window, scheme.substitutions).otherwise(0),
        "earliest": F.greatest(-F.col("position"), F.lit(scheme.context.start)),
        "latest": F.least(F.col("n_words") - length - F.col("position"), F.lit(0)),
    }
    seeds = _extract_seeds(benchmark, F.col("item_id").cast("long"), scheme)
    eligible = seeds.filter(F.col("n_words") >= scheme.min_words).withColumns(
        window_cols
    )
    grouped = eligible.groupBy("seed", F.col("context").alias("expected"), *window_cols)
    return checkpoint_dataframe(grouped.agg(F.min("item_id").alias("item_id")))


def _join_on_seed(
    doc_seeds: DataFrame, item_seeds: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Broadcast join on ``seed``, or apply a fixed-size Bloom filter before a shuffle join."""
    if use_broadcast:
        return doc_seeds.join(F.broadcast(item_seeds), "seed")
    slot = F.pmod("seed", F.lit(_BLOOM_FILTER_SLOTS)).alias("slot")
    bits = F.expr(
        " | ".join(f"shiftleft(1L, int(seed >> {n} & 63))" for n in (32, 40, 48))
    )
    bloom_filter = item_seeds.groupBy(slot).agg(F.bit_or(bits).alias("bits"))
    candidates = doc_seeds.select("*", slot).join(F.broadcast(bloom_filter), "slot")
    return candidates.filter(F.col("bits").bitwiseAND(bits) == bits).join(
        item_seeds, "seed"
    )


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    scheme: SpacedSeeds,
    broadcast_bytes: int,
) -> DataFrame:
    """Return verified overlaps as document ``key``, ``item_id`` and word range [start, stop)."""
    item_seeds = _extract_benchmark_seeds(benchmark, scheme)
    row_bytes = 8 * len(scheme.context) + 96
    doc_seeds = _extract_seeds(documents, document_key().alias("key"), scheme)
    hits = _join_on_seed(
        doc_seeds, item_seeds, item_seeds.count() * row_bytes <= broadcast_bytes
    )

    matches = F.zip_with(
        "context", "expected", lambda a, b: F.when(a == b, 1).otherwise(0)
    )
    match_bits = F.aggregate(
        F.reverse(matches), F.lit(0).cast("long"), lambda acc, bit: 2 * acc + bit
    )
    windows = hits.withColumn("agreeing", match_bits).withColumn(
        "shift", F.explode(F.sequence("earliest", "latest"))
    )
    window_bits = F.expr(
        f"agreeing >> (shift + {-scheme.context.start}) & ((1L << length) - 1)"
    )
    start = F.col("position") + F.col("shift")
    return windows.filter(
        F.col("length") - F.bit_count(window_bits) <= F.col("allowed")
    ).select(
        "key",
        "item_id",
        F.greatest(start, F.lit(0)).alias("start"),
        F.least(start + F.col("length"), "n_words").alias("stop"),
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    scheme: SpacedSeeds = SpacedSeeds(),
    broadcast_bytes: int = _BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids``, ``overlap_words`` and ``spans`` per row.

    Words are runs of letters and digits, compared case-insensitively by 64-bit hash. A span is a
    word range [start, stop) of merged overlaps. A passage shared by several items is reported
    under the smallest ``item_id``. Null and empty texts never match on either side. An item with a
    null id flags documents but is omitted from ``item_ids``. Duplicate rows each get a result.

    The corpus is not shuffled if the benchmark seeds are estimated to fit in ``broadcast_bytes``.
    """
    overlaps = _find_overlaps(documents, benchmark, scheme, broadcast_bytes).distinct()
    window_spec = Window.partitionBy("key").orderBy("start", "stop", "item_id")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = overlaps.withColumn(
        "opens", F.col("start") > prev_max_stop
    ).withColumn("number", F.count_if("opens").over(window_spec))
    spans = with_span_ids.groupBy("key", "number").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.collect_set("item_id").alias("items"),
    )
    summary = spans.groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias(
            "item_ids"
        ),
        F.sum(F.col("stop") - F.col("start")).alias("overlap_words"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
    )
    joined = documents.select(document_key().alias("key")).join(summary, "key", "left")
    return joined.select(
        "key.doc_id",
        F.isnotnull("spans").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("overlap_words").alias("overlap_words"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    scheme: SpacedSeeds = SpacedSeeds(),
    broadcast_bytes: int = _BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    flagged = (
        _find_overlaps(documents, benchmark, scheme, broadcast_bytes)
        .select("key")
        .distinct()
    )
    wrapped = wrap_rows(documents, key=document_key())
    return unwrap_rows(wrapped.join(broadcast_if_small(flagged), "key", "left_anti"))
