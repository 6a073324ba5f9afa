from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.training_order import (
    SequenceLayout,
    permute,
    read_training_order,
    concat_with_end_ids,
    write_training_order,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_rows

LAYOUT = SequenceLayout(
    end_id=70_000, sequence_tokens=8, shard_sequences=5, token_bytes=4
)
DOCUMENTS = [
    (1, None),
    (2, []),
    (None, [1, 2]),
    (4, [3] * 7),
    (4, [3] * 7),
    (5, list(range(300))),
]


def get_permuted_slots(count: int, key: str) -> np.ndarray:
    return permute(pa.array(range(count), pa.int64()), count, key).to_numpy()


def read_sequences(folder: str, layout: SequenceLayout) -> np.ndarray:
    data = b"".join(
        path.read_bytes() for path in sorted(Path(folder, "shards").iterdir())
    )
    return np.frombuffer(data, f"<u{layout.token_bytes}").reshape(
        -1, layout.sequence_tokens
    )


def write(spark, folder: str, key: str) -> list[dict]:
    docs_df = make_df(spark, "doc_id long, ids array<int>", DOCUMENTS).coalesce(1)
    index_df = write_training_order(
        with_conflicting_columns(docs_df, "slot part number"), folder, LAYOUT, key
    )
    return sorted(collect_rows(index_df), key=lambda row: row["sequence_id"])


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("order"))
    return folder, write(spark, folder, "first")


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permute_assigns_unique_slots(count):
    assert sorted(get_permuted_slots(count, "key")) == list(range(count))


def test_permutations_are_uncorrelated_with_input_and_each_other():
    orders = np.array(
        [
            np.arange(20_000),
            get_permuted_slots(20_000, "a"),
            get_permuted_slots(20_000, "b"),
        ]
    )
    assert (
        np.abs(np.corrcoef([*orders, np.roll(orders[1], 1)]) - np.eye(4)).max() < 0.03
    )
    assert 0 <= permute(pa.array([10**15 - 1]), 10**15, "a")[0].as_py() < 10**15


def test_shards_contain_every_token_exactly_once(written):
    folder, index = written
    tokens = [token for _, ids in DOCUMENTS for token in (*(ids or []), LAYOUT.end_id)]
    restored = read_sequences(folder, LAYOUT)[[row["slot"] for row in index]].ravel()
    assert restored.tolist() == tokens + [LAYOUT.end_id] * (-len(tokens) % 8)
    assert [row["slot"] for row in index] == get_permuted_slots(
        len(index), "first"
    ).tolist()
    assert sum(row["n_tokens"] for row in index) == len(tokens)
    assert [row["doc_ids"] for row in index[:3]] == [[1, 2, None, 4], [4, 4], [4, 5]]
    shard_sizes = [
        path.stat().st_size for path in sorted(Path(folder, "shards").iterdir())
    ]
    assert shard_sizes == [5 * LAYOUT.stride] * 8 + [LAYOUT.stride]


@pytest.mark.parametrize("first_slot", [0, 13, 99])
def test_reading_resumes_at_any_slot(spark, written, first_slot):
    folder, _ = written
    expected = list(enumerate(row.tobytes() for row in read_sequences(folder, LAYOUT)))
    remaining_rows = read_training_order(spark, folder, first_slot).collect()
    assert list(map(tuple, remaining_rows)) == expected[first_slot:]


@pytest.mark.parametrize("sequence_tokens", [1000, 300_000])
def test_sequence_ids_are_contiguous_across_blocks_and_partitions(
    spark, out_dir, sequence_tokens
):
    layout = SequenceLayout(0, sequence_tokens, shard_sequences=700, token_bytes=4)
    size = 700_000
    ids_expr = f"sequence(int(id * {size} + 1), int(id * {size} + {size})) AS ids"
    docs_df = spark.range(3, numPartitions=4).selectExpr("id AS doc_id", ids_expr)
    index = (
        write_training_order(docs_df, out_dir, layout, "key")
        .orderBy("sequence_id")
        .collect()
    )
    sequences = read_sequences(out_dir, layout)
    tokens = np.concatenate([sequences[row.slot, : row.n_tokens] for row in index])
    assert [row.sequence_id for row in index] == list(range(len(sequences)))
    assert np.array_equal(
        tokens, np.insert(np.arange(3 * size) + 1, np.arange(1, 4) * size, 0)
    )


def test_incomplete_output_is_unreadable_and_can_be_overwritten(
    spark, written, tmp_path
):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "shard-00000002.bin").write_bytes(b"left by a stopped run")
    with pytest.raises(FileNotFoundError):
        read_training_order(spark, str(tmp_path))
    write(spark, str(tmp_path), "first")
    assert np.array_equal(
        read_sequences(tmp_path, LAYOUT), read_sequences(written[0], LAYOUT)
    )
    with pytest.raises(FileExistsError):
        write(spark, str(tmp_path), "second")


@pytest.mark.parametrize("token", [None, -1, 65_536])
def test_rejects_null_or_out_of_range_token_ids(token):
    with pytest.raises(ValueError, match="does not fit"):
        concat_with_end_ids(pa.array([[1, token]]), end_id=9, token_bytes=2)


def test_documents_table_round_trips(
    spark, data_dir, out_dir, table, tokenizer, encode_plainly
):
    index = sorted(
        collect_rows(queries.training_sequences(spark, data_dir, out_dir)),
        key=lambda row: row["sequence_id"],
    )
    sequences = read_sequences(
        f"{out_dir}/training_order", SequenceLayout(tokenizer.first_free_id)
    )
    assert all(row["tokens_crc32"] == crc32(sequences[row["slot"]]) for row in index)
    texts = {row["doc_id"]: row["text"] for row in table("documents")}
    doc_order = dict.fromkeys(doc_id for row in index for doc_id in row["doc_ids"])
    assert doc_order.keys() == texts.keys()
    tokens = np.concatenate(
        [sequences[row["slot"], : row["n_tokens"]] for row in index]
    )
    encoded_docs = (
        [*encode_plainly(texts[doc_id]), tokenizer.first_free_id]
        for doc_id in doc_order
    )
    assert tokens.tolist() == [token for ids in encoded_docs for token in ids]
