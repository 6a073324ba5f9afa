import random
import re
from itertools import combinations

import pytest

from riskloom.llm import queries
from riskloom.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.support import (
    TABLE_SCHEMAS,
    make_documents_df,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column_by_key, make_df, collect_rows


def reference_overlap(text: str, items: list[str]) -> set[int]:
    """Return the word positions that overlap a benchmark item, comparing all window pairs."""
    words = dict(enumerate(text.split()))
    covered = set()
    for item in map(str.split, items):
        length, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
        for item_start in range(len(item) - length + 1 if length >= 8 else 0):
            for start in range(-max_mismatches, len(words)):
                if (
                    sum(
                        words.get(start + n) != item[item_start + n]
                        for n in range(length)
                    )
                    <= max_mismatches
                ):
                    covered |= words.keys() & range(start, start + length)
    return covered


def test_flags_overlaps_with_at_most_two_substitutions(spark):
    item = generate_text(1, 13).split()
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = (
        " ".join("other" if n in positions else w for n, w in enumerate(item))
        for positions in substitutions
    )
    benchmark_df = make_df(spark, TABLE_SCHEMAS["benchmark"], [(5, " ".join(item))])
    flags_df = flag_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert not uses_python_workers(flags_df)
    assert collect_column_by_key(flags_df, "contaminated", "doc_id") == {
        n: len(s) < 3 for n, s in enumerate(substitutions)
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_spans_match_brute_force_with_and_without_broadcast(spark, broadcast_bytes):
    rng = random.Random(3)
    items = [" ".join(rng.choices("abc", k=size)) for size in (5, 8, 10, 13, 20, 40)]
    texts = [
        " ".join(rng.choices("abc", k=rng.randrange(120))) for _ in range(60)
    ] + items
    benchmark_df = make_df(spark, TABLE_SCHEMAS["benchmark"], enumerate(items))
    flags_df = flag_contamination(
        make_documents_df(spark, enumerate(texts)),
        benchmark_df,
        broadcast_bytes=broadcast_bytes,
    )
    result = flags_df.collect()
    assert (
        len(result) == len(texts) and 10 < sum(row.contaminated for row in result) < 50
    )
    for row in result:
        covered = [position for span in row.spans for position in range(*span)]
        assert covered == sorted(reference_overlap(texts[row.doc_id], items))
        assert row.overlap_words == len(covered)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    leaked_text = generate_text(1, 20) + " straße"
    null_id_text = generate_text(2, 15)
    items = [
        (4, leaked_text),
        (9, leaked_text),
        (9, leaked_text),
        (None, null_id_text),
        (1, None),
        (2, ""),
        (3, "too short"),
    ]
    clean = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (7, "same id"),
        (None, "no id"),
        (None, "no id"),
    ]
    uppercase_text = leaked_text.upper().replace(" ", "!!\n")
    long_text = f"{generate_text(3, 100_000)} {leaked_text}"
    contaminated = [
        (7, uppercase_text),
        (8, long_text),
        (8, long_text),
        (None, null_id_text),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, clean + contaminated),
        "key row seed words item_id contaminated",
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["benchmark"], items), "doc_id seed position"
    )
    expected = [(doc_id, False, [], 0) for doc_id, _ in clean]
    expected += [
        (7, True, [4], 21),
        (8, True, [4], 21),
        (8, True, [4], 21),
        (None, True, [], 15),
    ]
    actual = map(tuple, flag_contamination(df, benchmark_df).drop("spans").collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_same_rows(
        drop_contaminated(df, benchmark_df), collect_rows(df)[: len(clean)]
    )


def test_rejects_masks_that_could_miss_an_overlap():
    assert SpacedSeeds(substitutions=0, masks=("1111111",))
    with pytest.raises(ValueError, match="miss substitutions"):
        SpacedSeeds(masks=("1111111",))


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, data_dir, table
):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].upper()), ""])

    items = {row["item_id"]: normalize_text(row) for row in table("benchmark")}
    texts = {row["doc_id"]: normalize_text(row) for row in table("documents")}
    expected = {
        doc_id: [n for n in sorted(items) if items[n] in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_column_by_key(
            queries.benchmark_contamination(spark, data_dir), "item_ids", "doc_id"
        )
        == expected
    )
