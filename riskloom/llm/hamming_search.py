"""Exact Hamming k-NN search by incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments, with one index per segment. Two codes less than m(r + 1) bits
apart differ in at most r bits of some segment. So after probing every segment up to radius r, a
query whose k-th verified distance is below m(r + 1) is guaranteed to have found its nearest
neighbors, including ties. The remaining queries continue to the next radius.

Each index is bucketed by all but the last two bytes of its segment. A query is replicated to the
buckets within the radius, where a task probes a lookup table keyed on the trailing bytes and
verifies the candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    iter_block_slices,
    limit_arrow_batch_size,
    flatten_to_bytes,
    concat_ranges,
)
from riskloom.llm.frames import long_array, get_shuffle_partitions
from riskloom.operators.skew import top_n_per_key, lookup_join
from riskloom.sources.scratch import checkpoint_dataframe

_BUCKET_KEYS = ["segment", "prefix"]
_CHUNK_ROWS = 2**15
_CANDIDATE_BATCH_SIZE = 2**18


def binary_quantize(vector: Column) -> Column:
    """Pack a vector into bytes, setting a bit for each positive component. Null and NaN map to 0.

    Returns null for a null or empty vector.
    """

    def to_hex_byte(start: Column) -> Column:
        components = (F.nanvl(F.get(vector, start + n), F.lit(0.0)) for n in range(8))
        value = sum(
            F.when(x > 0, 128 >> n).otherwise(0) for n, x in enumerate(components)
        )
        return F.lpad(F.hex(value), 2, "0")

    starts = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0, F.unhex(F.array_join(F.transform(starts, to_hex_byte), ""))
    )


def _bit_flip_masks(width: int, n_bits: int) -> np.ndarray:
    """Return all masks of ``width`` bytes with exactly ``n_bits`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(256**width)) == n_bits)


@dataclass(frozen=True)
class _SegmentLayout:
    """Layout that splits each code into ``count`` segments of ``width`` bytes."""

    count: int
    width: int

    @property
    def prefix_width(self) -> int:
        return max(self.width - 2, 0)

    def cells(self, df: DataFrame, radius: int) -> DataFrame:
        """Replicate each row to every bucket within ``radius`` bits of its segment prefixes."""
        prefix_hex = F.hex(
            F.substring("code", F.col("segment") * self.width + 1, self.prefix_width)
        )
        prefix = F.conv(F.concat(F.lit("0"), prefix_hex), 16, 10).cast("long")
        masks = np.concatenate(
            [_bit_flip_masks(self.prefix_width, n_bits) for n_bits in range(radius + 1)]
        )
        return (
            df.withColumn(
                "segment", F.explode(F.sequence(F.lit(0), F.lit(self.count - 1)))
            )
            .withColumn("flip", F.explode(long_array(masks.tolist())))
            .withColumn("prefix", prefix.bitwiseXOR(F.col("flip")))
            .withColumn("radius_left", radius - F.bit_count("flip"))
        )

    def _unpacked(
        self, chunk: pa.StructArray, segment: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes as rows of 64-bit words, and their lookup keys within the bucket."""
        codes = flatten_to_bytes(chunk.field("code"))[0].reshape(len(chunk), -1)
        suffix = codes[
            :, segment * self.width + self.prefix_width : (segment + 1) * self.width
        ]
        words = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
        return words, suffix @ 256 ** np.arange(suffix.shape[1])

    def probe(
        self, segment: int, entries: pa.StructArray, queries: pa.StructArray, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Verify entries exactly at the segment radius and yield each query's top k per batch."""
        entry_words, entry_keys = self._unpacked(entries, segment)
        query_words, query_keys = self._unpacked(queries, segment)
        ids = entries.field("id").to_numpy()
        bounds = queries.field("bound").to_numpy()
        radii = queries.field("radius_left").to_numpy()
        for query_idx, entry_idx in _iter_candidate_pairs(
            entry_keys, query_keys, radii, self.width - self.prefix_width
        ):
            distances = np.bitwise_count(
                query_words[query_idx] ^ entry_words[entry_idx]
            ).sum(1, dtype=np.int32)
            hits = np.flatnonzero(distances <= bounds[query_idx])
            hits = hits[
                np.lexsort((ids[entry_idx[hits]], distances[hits], query_idx[hits]))
            ]
            hits = hits[
                np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits])
                < k
            ]
            code = queries.field("code").take(query_idx[hits])
            yield pa.record_batch(
                {"code": code, "distance": distances[hits], "id": ids[entry_idx[hits]]}
            )


def _iter_candidate_pairs(
    entry_keys: np.ndarray, query_keys: np.ndarray, radii: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, entry) indices whose key distance is the query's radius."""
    sort_order = np.argsort(entry_keys)
    sizes = np.bincount(entry_keys, minlength=256**width)
    starts = np.cumsum(sizes) - sizes
    for radius in np.unique(radii):
        masks = _bit_flip_masks(width, radius)
        query_idx = np.flatnonzero(radii == radius)
        for query_block in iter_block_slices(
            np.full(len(query_idx), len(masks)), _CANDIDATE_BATCH_SIZE
        ):
            probe_query_idx = np.repeat(query_idx[query_block], len(masks))
            probe_keys = (query_keys[query_idx[query_block], None] ^ masks).ravel()
            for block in iter_block_slices(
                hit_counts := sizes[probe_keys], _CANDIDATE_BATCH_SIZE
            ):
                positions = concat_ranges(starts[probe_keys[block]], hit_counts[block])
                yield np.repeat(probe_query_idx[block], hit_counts[block]), sort_order[
                    positions
                ]


def _chunk_buckets(
    df: DataFrame, output_col: str, fields: list[str], pack_rows: int
) -> DataFrame:
    """Collect each bucket into arrays of up to about ``pack_rows`` rows, salting large buckets."""
    chunk_counts = df.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / pack_rows).alias("packs")
    )
    salt = F.pmod(F.xxhash64(*fields), F.col("packs")).alias("number")
    chunks = lookup_join(df, chunk_counts, _BUCKET_KEYS).groupBy(*_BUCKET_KEYS, salt)
    return chunks.agg(F.collect_list(F.struct(*fields)).alias(output_col)).drop(
        "number"
    )


def _probe_at_radius(
    queries: DataFrame,
    index: DataFrame,
    layout: _SegmentLayout,
    radius: int,
    k: int,
    pack_rows: int,
) -> DataFrame:
    """Probe the index at ``radius`` and merge the hits into each query's top k in ``best``."""

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, entry_chunk, query_chunk in zip(*batch.columns):
                yield from layout.probe(
                    segment.as_py(), entry_chunk.values, query_chunk.values, k
                )

    bound = F.coalesce(F.get("best", k - 1)["distance"], 8 * F.length("code")).alias(
        "bound"
    )
    probes = layout.cells(queries.select("code", bound), radius)
    chunk_pairs = index.join(
        _chunk_buckets(probes, "queries", ["code", "bound", "radius_left"], pack_rows),
        _BUCKET_KEYS,
    )
    chunk_pairs = chunk_pairs.drop("prefix").repartition(
        get_shuffle_partitions(index.sparkSession)
    )
    new_hits = chunk_pairs.mapInArrow(
        probe_batches, "code binary, distance int, id long"
    )
    prev_hits = queries.select("code", F.inline_outer("best"))
    neighbor = F.when(F.isnotnull("id"), F.struct("distance", "id"))
    top_k = F.slice(F.sort_array(F.collect_set(neighbor)), 1, k).alias("best")
    return checkpoint_dataframe(
        prev_hits.unionByName(new_hits).groupBy("code").agg(top_k)
    )


def find_nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    segment_bytes: int | None = None,
    pack_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Return each query's k nearest codes: ``query_id``, ``rank``, ``neighbor_id``, ``distance``.

    Both inputs have an integer ``id`` and a binary ``code``. Rows with a null in either column are
    dropped, and shorter codes are zero-padded. Ties go to the smaller id. Self-matches are
    included. Duplicate (id, code) rows in ``codes`` count once; duplicate queries each get results.
    If there are fewer than k codes, all are returned.

    Segments have about log2(rows) bits unless overridden by ``segment_bytes`` (1 to 4).
    ``pack_rows`` is the target number of bucket rows that a task processes at a time. Neither
    parameter affects the result.
    """
    if k < 1 or segment_bytes not in (None, 1, 2, 3, 4):
        raise ValueError(
            "k must be positive and a segment must have from 1 to 4 bytes."
        )
    limit_arrow_batch_size(codes.sparkSession)
    queries, codes = (
        checkpoint_dataframe(df.select(F.col("id").cast("long"), "code")).dropna()
        for df in (queries, codes)
    )
    # Among rows with the same code, only the k smallest ids can appear in a result.
    codes = checkpoint_dataframe(top_n_per_key(codes.distinct(), "code", ["id"], k))
    n_codes = codes.count()
    max_code_bytes = queries.union(codes).agg(F.max(F.length("code"))).first()[0] or 1
    width = segment_bytes or min(
        max(round(math.log2(n_codes + 1) / 8), 1), 4, max_code_bytes
    )
    layout = _SegmentLayout(math.ceil(max_code_bytes / width), width)
    padded_code = F.rpad("code", layout.count * width, F.lit(b"\0"))
    queries, codes = (df.withColumn("code", padded_code) for df in (queries, codes))

    index = checkpoint_dataframe(
        _chunk_buckets(layout.cells(codes, 0), "entries", ["code", "id"], pack_rows)
    )
    empty_neighbors = F.array().cast("array<struct<distance: int, id: long>>")
    pending = queries.select("code").distinct().withColumn("best", empty_neighbors)
    completed = pending.limit(0)
    max_distance = F.lit(8 * max_code_bytes if n_codes else 0)
    kth_distance = F.coalesce(
        F.get("best", min(k, n_codes) - 1)["distance"], max_distance
    )
    for radius in range(8 * width + 1):
        pending = _probe_at_radius(pending, index, layout, radius, k, pack_rows)
        is_done = kth_distance < layout.count * (radius + 1)
        completed = completed.union(pending.filter(is_done))
        pending = pending.filter(~is_done)
        if pending.isEmpty():
            break
    results = lookup_join(
        queries.withColumnRenamed("id", "query_id"), completed, ["code"], "inner"
    )
    return results.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("neighbor_id"),
        "col.distance",
    )
