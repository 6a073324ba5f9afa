import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.hamming_search import find_nearest_codes, binary_quantize
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df

CODES_SCHEMA = "id long, code binary"


def reference_nearest_neighbours(query_codes, codes, k: int) -> list[tuple]:
    def to_int_codes(rows):
        return [
            (n, int.from_bytes(code, "little"))
            for n, code in rows
            if None not in (n, code)
        ]

    neighbours = []
    for query_id, query in to_int_codes(query_codes):
        ranked = sorted(
            ((query ^ code).bit_count(), n) for n, code in set(to_int_codes(codes))
        )
        neighbours += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbours)


def search(spark, query_codes, codes, k: int, **options) -> list[tuple]:
    dfs = (
        with_conflicting_columns(
            make_df(spark, CODES_SCHEMA, rows), "best segment rank"
        )
        for rows in (query_codes, codes)
    )
    return sorted(map(tuple, find_nearest_codes(*dfs, k, **options).collect()))


@pytest.mark.parametrize(("code_bytes", "segment_bytes"), [(4, 1), (11, 3), (16, 4)])
def test_search_matches_brute_force_with_ties_and_skew(
    spark, code_bytes, segment_bytes
):
    rng = random.Random(code_bytes)
    bits = 8 * code_bytes
    centres = [rng.getrandbits(bits) for _ in range(6)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(bits), rng.randrange(8)))
        for _ in range(200)
    )
    values = [rng.choice(centres) ^ mask for mask in flip_masks] + centres[:1] * 100
    rng.shuffle(values)
    codes = [
        (n, value.to_bytes(code_bytes, "little")) for n, value in enumerate(values)
    ]
    actual = search(
        spark, codes[::5], codes, 4, segment_bytes=segment_bytes, pack_rows=16
    )
    assert actual == reference_nearest_neighbours(codes[::5], codes, 4)


def test_handles_edge_case_rows_and_fewer_codes_than_k(spark):
    codes = [
        (1, b"\1\0\0"),
        (1, b"\1\0\0"),
        (2, b"\3"),
        (3, b""),
        (4, None),
        (None, b"\1\0\0"),
    ]
    assert search(spark, codes, codes, 10) == reference_nearest_neighbours(
        codes, codes, 10
    )


def test_empty_codes_table_returns_no_neighbours(spark):
    assert search(spark, [(1, b"\1")], [], 3) == []


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, math.nan, None, math.inf, 0.0, 2.0, 3.0], [], None]
    codes_df = make_df(spark, "vector array<float>", zip(vectors)).select(
        binary_quantize(F.col("vector"))
    )
    assert [code for (code,) in codes_df.collect()] == [
        bytes([0b10000101, 0b10000000]),
        None,
        None,
    ]


def test_nearest_embeddings_query_has_full_recall(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)
