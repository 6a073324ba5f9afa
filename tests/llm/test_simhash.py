import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskloom.llm import queries, simhash
from tests.llm.support import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_similar_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprints a few bits from cluster centres, including 64-bit boundary values."""
    rng = random.Random(seed)
    centres = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    flippable_bits = [0, 1, 17, 40, 55, 59, 60, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
        for _ in range(400)
    )
    return [rng.choice(centres) ^ mask for mask in flip_masks]


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_subtree_join_matches_brute_force(budget):
    leaves = np.unique(np.array(generate_clustered_fingerprints(budget), np.uint64))
    pair_batches = simhash.join_subtrees(leaves, leaves, 0, budget)
    actual = [
        pair
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == reference_similar_pairs(leaves.tolist(), budget)


def test_splitting_oversized_subtrees_preserves_all_pairs(spark):
    fingerprints = generate_clustered_fingerprints(9)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = make_df(spark, "fingerprint long", zip([*signed, None]))
    pairs = simhash.find_similar_fingerprints(df, subtree_size=12).collect()
    assert sorted(
        (left % 2**64, right % 2**64) for left, right in pairs
    ) == reference_similar_pairs(fingerprints, 2)


@pytest.fixture(scope="module")
def odd_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO "),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, long_text),
        (9, f"{long_text} more"),
        (10, "twice"),
        (10, "twice"),
        (10, "same id"),
    ]
    rows += [(None, "twice"), (None, "nameless")]
    return with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint first root row component_id"
    )


def test_assigns_edge_case_rows_to_expected_groups(odd_rows):
    result = simhash.near_duplicate_groups(odd_rows).collect()
    components = [1, 1, 1, 4, 4, 6, 7, 8, 8, 10, 10, 10, 10, None]
    expected = [
        (r.doc_id, reference_fingerprint(r.text), c)
        for r, c in zip(odd_rows.collect(), components)
    ]
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_one_unchanged_row_per_group(odd_rows):
    rows = collect_rows(odd_rows)
    expected = [rows[index] for index in (0, 3, 5, 6, 7, 9, 11, 13)]
    assert_same_rows(simhash.drop_near_duplicates(odd_rows), expected)


def test_near_duplicates_query_matches_brute_force_with_chained_edits(
    spark, tmp_path, table
):
    rows = table("documents")
    truncated_texts = (
        row["text"][offset:] for row in rows[:20] for offset in range(10, 200, 10)
    )
    rows += [
        {"doc_id": -n, "text": text} for n, text in enumerate(truncated_texts, start=1)
    ]
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    component_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    edges = reference_similar_pairs(component_ids, 2)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    expected = (
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": component_ids[value],
        }
        for doc_id, value in fingerprints.items()
    )
    assert edges
    assert_same_rows(
        queries.near_duplicates(spark, write_corpus(tmp_path, documents=rows)), expected
    )
