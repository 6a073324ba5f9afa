import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.llm import hilbert_shards, queries
from riskloom.operators.frames import with_steps
from tests.llm.support import (
    get_physical_plan,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import list_data_files, make_df, collect_rows


def assert_contiguous_slots(rows: list[dict]) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["curve_index"] for row in sorted_rows] == sorted(
        row["curve_index"] for row in rows
    )
    shard_sizes = Counter(row["shard"] for row in sorted_rows)
    assert [row["slot"] for row in sorted_rows] == [
        slot for n in shard_sizes.values() for slot in range(n)
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = list("wxyz"[:dimensions])
    cells = product(range(2**bits), repeat=dimensions)
    grid_df = make_df(spark, ", ".join(f"{axis} long" for axis in axes), cells)
    indexed_df = with_steps(
        grid_df.withColumn("cell", F.array(*axes)),
        hilbert_shards.hilbert_index_steps(axes, bits),
    )
    path = sorted(indexed_df.select("curve_index", "cell").collect())
    assert [index for index, _ in path] == list(range(2 ** (bits * dimensions)))
    assert all(math.dist(prev.cell, curr.cell) == 1 for prev, curr in pairwise(path))


def test_skewed_grid_is_sharded_into_squares_and_written_in_order(spark, out_dir):
    cells = enumerate(product(range(16), repeat=2))
    points = [(n, 2.0**x, f"https://host/{y:02d}") for n, (x, y) in cells]
    grid_df = make_df(spark, "doc_id long, x double, y string", points)
    sharded_df = hilbert_shards.assign_shards(grid_df, ["x", "y"], shards=16, bits=4)
    assert (
        not uses_python_workers(sharded_df)
        and get_physical_plan(sharded_df).count("Exchange") == 1
    )
    stored_df = hilbert_shards.write_shards(sharded_df, out_dir)
    bounding_boxes = hilbert_shards.get_shard_bounds(stored_df, ["x", "y"]).collect()
    assert len(bounding_boxes) == 16
    assert {
        (box.x.max / box.x.min, int(box.y.max[-2:]) - int(box.y.min[-2:]))
        for box in bounding_boxes
    } == {(8, 3)}
    for path in list_data_files(out_dir):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_shards_are_balanced_by_weight_with_edge_case_rows(spark):
    rng = random.Random(0)
    values = [None, math.nan, -math.inf, 0.0, 1.5]
    rows = [
        (n, rng.choice(values), rng.choice([None, "", "é"]), n % 50) for n in range(200)
    ]
    rows += [(7, 1.5, "hot", 10)] * 100 + [(None, None, None, None)] * 3
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, x double, y string, size long", rows),
        "key row slot",
    )
    result = collect_rows(
        hilbert_shards.assign_shards(df, ["x", "y"], 7, F.col("size"), bits=3)
    )
    assert len(result) == len(rows) and {row["key"] for row in result} == {"own key"}
    assert_contiguous_slots(result)
    shard_weights = defaultdict(int)
    for row in result:
        shard_weights[row["shard"]] += row["size"] or 1
    assert all(
        abs(weight - sum(shard_weights.values()) / 7) <= 49
        for weight in shard_weights.values()
    )


def test_document_shards_query_distributes_rows_evenly(spark, data_dir, table):
    result = collect_rows(queries.document_shards(spark, data_dir))
    texts = {row["doc_id"]: row["text"].encode() for row in table("documents")}
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in result
    ) == sorted((doc_id, len(text) + 8, crc32(text)) for doc_id, text in texts.items())
    shard_sizes = Counter(row["shard"] for row in result)
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert_contiguous_slots(result)


def test_rejects_hilbert_index_wider_than_63_bits(spark):
    with pytest.raises(ValueError, match="63 bits"):
        hilbert_shards.hilbert_index_steps(["x", "y"], 32)
