"""Near-duplicate detection using 64-bit SimHash fingerprints and a binary trie self-join.

The trie holds the distinct fingerprints, most significant bit first. Node pairs are traversed
top-down and pruned once the Hamming distance between their prefixes exceeds the maximum. Spark
expands the upper levels as a DataFrame of node pairs. Once both subtrees of a pair are small, a
single task traverses the remaining levels. Dense regions stay in the DataFrame for more levels.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import limit_arrow_batch_size, make_model_udf
from riskloom.llm.frames import (
    document_key,
    get_shuffle_partitions,
    unwrap_rows,
    wrap_rows,
)
from riskloom.operators.frames import union_all
from riskloom.operators.linkage import connected_components
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import checkpoint_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_LEVELS_PER_STEP = 4
_SUBTREE_SIZE = 2**16
_BATCH_SIZE = 2**15


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_simhash(text or b"", shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles count every time. A
    text shorter than ``shingle_words`` is a single shingle; null or blank text has fingerprint 0.
    """
    batch_fn = partial(_compute_simhash_batch, shingle_words=shingle_words)
    fingerprint_udf = make_model_udf(documents.sparkSession, batch_fn, "long")
    return documents.withColumn(
        "fingerprint", fingerprint_udf(F.col("text").cast("binary"))
    )


def join_subtrees(
    left: np.ndarray, right: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs within ``max_distance``, smaller value first, from two subtrees.

    Both subtrees are rooted at ``depth`` and may be the same. A subtree is a sorted array of
    unsigned fingerprints, and a node is an index range in it. Traversal is depth-first over bounded
    batches of node pairs. Pairs of single-fingerprint nodes are compared directly.
    """

    @cache
    def bit_prefix_sums(level: int) -> list[np.ndarray]:
        bit = np.uint64(1 << 63 - level)
        return [
            np.append(0, np.cumsum(side & bit != 0)).astype(np.int32)
            for side in (left, right)
        ]

    prefix_distance = np.bitwise_count((left[0] ^ right[0]) >> np.uint64(64 - depth))
    stack = [
        (
            depth,
            np.array(
                [[0], [len(left)], [0], [len(right)], [prefix_distance]], np.int32
            ),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        first = left[pairs[0, is_leaf_pair]]
        second = right[pairs[2, is_leaf_pair]]
        if (
            is_match := (first < second)
            & (np.bitwise_count(first ^ second) <= max_distance)
        ).any():
            yield first[is_match], second[is_match]
        if is_leaf_pair.all():
            continue
        a_start, a_stop, b_start, b_stop, distances = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        a_ones, b_ones = bit_prefix_sums(level)
        a_bounds = a_start, a_stop - (a_ones[a_stop] - a_ones[a_start]), a_stop
        b_bounds = b_start, b_stop - (b_ones[b_stop] - b_ones[b_start]), b_stop
        children = []
        for a, b in product((0, 1), repeat=2):
            child = np.stack(
                [*a_bounds[a : a + 2], *b_bounds[b : b + 2], distances + (a != b)]
            )
            is_valid = (
                (child[0] < child[1])
                & (child[2] < child[3])
                & (child[4] <= max_distance)
            )
            if a > b:
                is_valid &= left[a_start] != right[b_start]
            children.append(child.compress(is_valid, axis=1))
        child_pairs = np.hstack(children)
        for start in range(0, child_pairs.shape[1], _BATCH_SIZE):
            stack.append((level + 1, child_pairs[:, start : start + _BATCH_SIZE]))


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Return the descendant pairs within ``max_distance``, and whether each ``fits`` in a task."""
    for side in ("left", "right"):
        parent = F.shiftrightunsigned("node", _LEVELS_PER_STEP).alias(side)
        pairs = pairs.join(
            nodes.select(parent, F.struct("*").alias(f"{side}_child")), side
        )
    left = F.col("left_child.node")
    right = F.col("right_child.node")
    is_mirrored = (F.col("left") == F.col("right")) & (left > right)
    fits_in_task = F.col("left_child.fits") & F.col("right_child.fits")
    candidates = pairs.filter(
        (F.bit_count(left.bitwiseXOR(right)) <= max_distance) & ~is_mirrored
    )
    return candidates.select(
        left.alias("left"), right.alias("right"), fits_in_task.alias("fits")
    )


def _join_subtree_pairs(
    pairs: DataFrame, subtrees: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Return the fingerprint pairs within ``max_distance`` for each pair of small subtrees."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                sides = (side.values.to_numpy().view(np.uint64) for side in pair)
                for edges in join_subtrees(*sides, depth, max_distance):
                    yield pa.record_batch(
                        [col.view(np.int64) for col in edges], ["left", "right"]
                    )

    with_left_tree = pairs.join(subtrees.toDF("left", "left_tree"), "left")
    with_left_tree = with_left_tree.repartition(
        get_shuffle_partitions(pairs.sparkSession), "right"
    )
    joined = with_left_tree.join(subtrees.toDF("right", "right_tree"), "right")
    return joined.select("left_tree", "right_tree").mapInArrow(
        join_partition, "left long, right long"
    )


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = _SUBTREE_SIZE,
) -> DataFrame:
    """Return one (left, right) row per pair of distinct fingerprints within ``max_distance``.

    Identical fingerprints are deduplicated, so they do not pair with each other. No task holds more
    than twice ``subtree_size`` fingerprints at a time, and the result does not depend on that size.
    """
    spark = fingerprints.sparkSession
    limit_arrow_batch_size(spark)
    leaves = fingerprints.select("fingerprint").dropna().distinct()
    pairs = spark.range(1).select(F.col("id").alias("left"), F.col("id").alias("right"))
    edges = []
    for depth in range(_LEVELS_PER_STEP, 65, _LEVELS_PER_STEP):
        node = F.shiftrightunsigned("fingerprint", 64 - depth)
        leaves = checkpoint_dataframe(leaves.withColumn("node", node))
        nodes = checkpoint_dataframe(
            leaves.groupBy("node").agg((F.count("*") <= subtree_size).alias("fits"))
        )
        pairs = checkpoint_dataframe(_expand_node_pairs(pairs, nodes, max_distance))
        subtree_leaves = lookup_join(
            leaves, nodes.filter("fits"), ["node"], "left_semi"
        )
        subtrees = subtree_leaves.groupBy("node").agg(
            F.sort_array(F.collect_list("fingerprint"))
        )
        edges.append(
            _join_subtree_pairs(pairs.filter("fits"), subtrees, depth, max_distance)
        )
        pairs = pairs.filter("NOT fits")
        if pairs.isEmpty():
            break
        pending_nodes = pairs.select(
            F.explode(F.array("left", "right")).alias("node")
        ).distinct()
        leaves = lookup_join(leaves, pending_nodes, ["node"], "left_semi")
    return union_all(edges)


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, ...]:
    """Cluster documents into connected components of similar fingerprints.

    Returns three DataFrames: each row's id and fingerprint, each fingerprint's component root, and
    each root's minimum document key (``first``), with null ids ordered last.
    """
    hashed = with_fingerprints(documents.select("doc_id", "text"), shingle_words)
    hashed = checkpoint_dataframe(
        hashed.select(document_key().alias("first"), "fingerprint")
    )
    min_key = F.min_by("first", F.struct(F.isnull("first.doc_id"), "first")).alias(
        "first"
    )
    leaves = checkpoint_dataframe(hashed.groupBy("fingerprint").agg(min_key))
    roots = connected_components(find_similar_fingerprints(leaves, max_distance))
    leaves = leaves.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    leaves = checkpoint_dataframe(
        leaves.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    fingerprints = hashed.select("first.doc_id", "fingerprint")
    return fingerprints, leaves.drop("first"), leaves.groupBy("root").agg(min_key)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and blank texts share fingerprint 0 and are matched like any other text. Duplicate rows are
    preserved. Null ids are ignored, so a group with only null ids has a null ``component_id``.
    """
    fingerprints, roots, groups = _cluster_documents(
        documents, shingle_words, max_distance
    )
    joined = lookup_join(
        fingerprints, lookup_join(roots, groups, ["root"]), ["fingerprint"]
    )
    return joined.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, deduplicated."""
    _, _, groups = _cluster_documents(documents, shingle_words, max_distance)
    deduplicated = wrap_rows(documents, first=document_key()).dropDuplicates(["first"])
    return unwrap_rows(deduplicated.join(groups.select("first"), "first"))
