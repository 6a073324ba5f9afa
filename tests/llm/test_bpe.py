import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import bpe, queries
from riskloom.llm.batches import to_binary_array, flatten_to_bytes
from riskloom.llm.pieces import SPLIT_PATTERN, character_classes, find_piece_offsets
from tests.llm.support import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

TEXT_STRATEGY = st.text("   '''strelvdmaaa\n\t\r12é!=\xa0\u3000漢😀\0", max_size=24)
CHARACTER_CLASSES = character_classes()


@pytest.mark.parametrize("span_bytes", [1, 5, 2**17])
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY))
def test_pretokenization_matches_split_pattern(texts, span_bytes):
    data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
    pieces = to_binary_array(
        data, find_piece_offsets(data, offsets, CHARACTER_CLASSES, span_bytes)
    ).to_pylist()
    assert pieces == [
        match.encode() for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(TEXT_STRATEGY | st.text(st.characters(exclude_categories=["Cs"])))
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, encode_plainly, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode_plainly(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_all_code_points(tokenizer, encode_plainly):
    """A contraction is a separate piece only after a letter, a number or whitespace."""
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    for start in range(0, len(code_points), 2**16):
        text = "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 2**16]
        )
        ids = tokenizer.encode(pa.array([text])).flatten()
        assert ids.equals(pa.array(encode_plainly(text), pa.int32())), hex(
            code_points[start]
        )


def test_encoding_matches_tiktoken_for_vocabulary_tokens(tokenizer, encode_plainly):
    texts = [token.decode(errors="ignore") * 2 for token in tokenizer.merges.tokens]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(encode_plainly, texts)
    )


@settings(deadline=None)
@given(parts=st.lists(st.text("aaabethin", max_size=9), max_size=6))
def test_prefix_table_append_and_truncate_match_reference(
    tokenizer, encode_plainly, parts
):
    table = bpe.PrefixTable(tokenizer.merges)
    for part in parts:
        previous_tokens = list(table.last_tokens)
        table.append(part.encode())
        assert table.last_tokens[: len(previous_tokens)] == previous_tokens
    for size in reversed(range(len(table.data) + 1)):
        table.truncate(size)
        assert table.ids() == encode_plainly("".join(parts)[:size])


@settings(max_examples=300, deadline=None)
@given(prefix=TEXT_STRATEGY, old=TEXT_STRATEGY, suffix=TEXT_STRATEGY, new=TEXT_STRATEGY)
def test_incremental_edit_matches_full_reencoding(
    tokenizer, encode_plainly, prefix, old, suffix, new
):
    ids = pa.array([encode_plainly(prefix + old + suffix)], pa.list_(pa.int32()))
    edit_args = (pa.array([value]) for value in (len(prefix), len(prefix + old), new))
    assert tokenizer.edit(ids, *edit_args).to_pylist() == [
        encode_plainly(prefix + new + suffix)
    ]


def in_two_steps(rows, tokenizer):
    return bpe.decode_ids(bpe.encode_texts(rows, tokenizer), tokenizer)


@pytest.mark.parametrize("round_trip", [in_two_steps, bpe.encode_and_decode])
def test_edge_case_rows_round_trip_without_shuffle(
    spark, tokenizer, encode_plainly, round_trip
):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "twice",
        "twice",
        "ab" * 9000,
        generate_text(1, 100_000),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "ids decoded row"
    )
    result = round_trip(df, tokenizer)
    assert "Exchange" not in get_physical_plan(result)
    assert [(row.ids, row.decoded, row.row) for row in result.collect()] == [
        (encode_plainly(text or ""), (text or "").encode(), "own row") for text in texts
    ]


def test_encoded_ids_support_edits_and_appends(spark, tokenizer, encode_plainly):
    cases = {
        "the wonderful day": ("the wonder day", 10, None, "ful"),
        "a café": ("a big café", 2, 6, None),
        "new": (None, 5, 9, "new"),
        "x": ("all of it", -3, 99, "x"),
    }
    df = make_df(
        spark, "text string, start int, stop int, added string", cases.values()
    )
    encoded_df = bpe.encode_texts(df.coalesce(1), tokenizer)
    edited_df = bpe.edit_ids(
        encoded_df, tokenizer, F.col("start"), F.col("stop"), F.col("added")
    )
    appended_df = bpe.append_text(edited_df, tokenizer, F.lit("s"))
    assert [row.ids for row in appended_df.collect()] == [
        encode_plainly(f"{text}s") for text in cases
    ]


def test_decode_skips_null_ids_and_rejects_unknown_ids(tokenizer):
    assert tokenizer.decode(pa.array([None, [None, 0]])).to_pylist() == [b"", b"!"]
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([[tokenizer.first_free_id]]))


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="abc"):
        bpe.Merges(single_bytes | {b"abc": 256})


def test_encoding_digests_query_matches_reference(
    spark, data_dir, table, encode_plainly
):
    def compute_digests(row):
        ids = encode_plainly(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(row["text"].encode()).hexdigest(),
        }

    result = queries.encoding_digests(spark, data_dir)
    assert (
        get_physical_plan(result).count("makeValid") == 1
    ), "Each text is encoded once."
    assert_same_rows(result, map(compute_digests, table("documents")))
