import math
import re
import struct
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries, subword_lattice, word_counts
from riskloom.llm.subword_lattice import SubwordModel
from tests.llm.support import make_documents_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

SMALL_MODEL = SubwordModel.from_weights(
    {
        b"a": 5,
        b"b": 4,
        b" ": 3,
        b"ab": 2,
        b" a": 2,
        b"bab": 1,
        b" abab": 1,
        "é".encode(): 1,
        b"a b": 9,
    }
)
PIECE_PROBABILITIES = dict(
    zip(SMALL_MODEL.pieces, np.exp(SMALL_MODEL.log_probabilities))
)


def tokenise(text: str | None) -> list[bytes]:
    return [
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        word_counts.END_TOKEN,
    ]


def enumerate_segmentations(data: bytes) -> list[list[bytes]]:
    prefixes = [
        piece for piece in PIECE_PROBABILITIES if piece and data.startswith(piece)
    ]
    return (
        [
            [p, *rest]
            for p in prefixes
            for rest in enumerate_segmentations(data[len(p) :])
        ]
        if data
        else [[]]
    )


def chance(pieces: list[bytes]) -> float:
    return math.prod(PIECE_PROBABILITIES[piece] for piece in pieces)


def reference_baseline(text: str | None, counts: Counter) -> dict:
    tokens, total = tokenise(text), counts.total()
    return {
        "n_tokens": len(tokens),
        "n_known": sum(token in counts for token in tokens),
        "train_tokens": total,
        "base_score": sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        ),
    }


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aabbAé?\0 \n\v", max_size=9), min_size=1))
def test_score_sums_over_all_segmentations(texts):
    normalized = (
        b"".join(b" " + word for word in tokenise(text)[:-1]) for text in texts
    )
    expected = [
        math.log10(
            sum(map(chance, enumerate_segmentations(data))) * PIECE_PROBABILITIES[b""]
        )
        for data in normalized
    ]
    assert SMALL_MODEL.score(pa.array(texts, pa.string())).to_pylist() == pytest.approx(
        expected
    )


def serialise_unigram_model(probabilities: dict[str, float]) -> bytes:
    """Encode a SentencePiece unigram model in protobuf wire format."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        text_bytes = text.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text_bytes),
            text_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    normal_type, unknown_type = 1, 2
    pieces = (
        encode_piece(text, math.log(prob), normal_type)
        for text, prob in probabilities.items()
    )
    return encode_piece("<unk>", 0, unknown_type) + b"".join(pieces)


def test_unigram_file_scores_weight_segmentations(tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialise_unigram_model({"▁": 0.1, "a": 0.2, "b": 0.3, "▁a": 0.15, "ab": 0.25})
    )
    model = SubwordModel.from_file(str(path))
    # The 248 other bytes a word can contain each get the rarest piece's weight; the end token gets 0.001.
    total = 1 + 248 * 0.1 + 0.001
    word_prob = 0.1 * 0.2 * 0.3 / total**3 + (0.15 * 0.3 + 0.1 * 0.25) / total**2
    assert b"<unk>" not in model.pieces
    score = model.score(pa.array(["AB"]))[0].as_py()
    assert score == pytest.approx(math.log10(word_prob * 0.001 / total))


def test_expected_piece_counts_weight_all_segmentations():
    counts = {b"abab": 3, b"bab": 1, b"": 2}
    expected = Counter({b"": 2})
    for word in (b"abab", b"bab"):
        segmentations = enumerate_segmentations(b" " + word)
        for segmentation in segmentations:
            for piece in segmentation:
                expected[piece] += (
                    counts[word]
                    * chance(segmentation)
                    / sum(map(chance, segmentations))
                )
    actual = SMALL_MODEL.expected_uses(
        pa.array(counts.keys()), np.array(list(counts.values()))
    )
    assert actual.tolist() == pytest.approx(
        [expected[piece] for piece in SMALL_MODEL.pieces]
    )


def test_long_word_results_match_batched_and_unbatched(monkeypatch):
    words = pa.array([b"abab" * 40, b"ab", b"bab" * 30])
    counts = np.array([1, 2, 3])

    def compute_results():
        return [
            *SMALL_MODEL.score(words.cast("string")).to_pylist(),
            *SMALL_MODEL.expected_uses(words, counts),
        ]

    batched_results = compute_results()
    monkeypatch.setattr(subword_lattice, "_SHORT_WORD_BYTES", 10)
    assert compute_results() == pytest.approx(batched_results)


def test_adaptation_preserves_vocabulary_and_improves_held_out_score(spark):
    base_model = SubwordModel.from_file()
    counts = word_counts.count_words(
        make_documents_df(spark, [(n, generate_text(n, 300)) for n in range(20)])
    )
    adapted_model = subword_lattice.adapt_scores(base_model, counts)
    assert adapted_model.pieces == base_model.pieces
    assert np.exp(adapted_model.log_probabilities).sum() == pytest.approx(1)
    held_out = pa.array([generate_text(99, 200), generate_text(99, 200)[::-1]])
    forward_score, reversed_score = adapted_model.score(held_out).to_pylist()
    assert (
        forward_score > base_model.score(held_out)[0].as_py()
        and forward_score > reversed_score
    )


@pytest.mark.parametrize("common_words", [0, 40])
def test_scores_edge_case_rows_with_and_without_broadcast_words(spark, common_words):
    train_texts = [generate_text(1, 400), "The the THE É é", None, "x" * 5000]
    texts = [
        *train_texts,
        "",
        " \t",
        "unseen the",
        "unseen the",
        generate_text(2, 50_000),
    ]
    counts = word_counts.count_words(make_documents_df(spark, enumerate(train_texts)))
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]),
        "place rare n_known score",
    )
    result = word_counts.with_laplace_scores(
        subword_lattice.score_texts(df, SMALL_MODEL), counts, common_words
    )
    reference_counts = Counter(
        token for text in train_texts for token in tokenise(text)
    )
    scores = SMALL_MODEL.score(pa.array(texts)).to_pylist()
    assert all(-math.inf < score < 0 for score in scores)
    expected = [
        {
            **reference_baseline(text, reference_counts),
            "score": score,
            "rare": "own rare",
        }
        for text, score in zip(texts, scores)
    ]
    assert_same_rows(result.select(*expected[0]), expected)


def test_handles_empty_training_set(spark):
    counts = word_counts.count_words(make_documents_df(spark, []))
    result = word_counts.with_laplace_scores(
        make_documents_df(spark, [(1, "two words")]).select("text"), counts
    )
    assert_same_rows(result, [reference_baseline("two words", Counter())])
    adapted_model = subword_lattice.adapt_scores(SMALL_MODEL, counts, passes=1)
    assert adapted_model.log_probabilities == pytest.approx(
        SMALL_MODEL.log_probabilities
    )


def test_document_likelihoods_query_fits_only_on_training_split(spark, data_dir, table):
    rows = [
        {**row, "held_out": crc32(b"%d" % row["doc_id"]) % 7 == 2}
        for row in table("documents")
    ]
    counts = Counter(
        token for row in rows if not row["held_out"] for token in tokenise(row["text"])
    )
    expected = (
        {
            "doc_id": row["doc_id"],
            "held_out": row["held_out"],
            **reference_baseline(row["text"], counts),
        }
        for row in rows
    )
    assert_same_rows(
        queries.document_likelihoods(spark, data_dir).drop("score"), expected
    )
