import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from riskloom.llm import language_id, queries
from tests.llm.support import make_documents_df, generate_text, with_conflicting_columns
from tests.support import collect_rows

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ba ke li mo nu", "bb": "sch pfü tz ei ung", "cc": "жа ко ми ту ще"}


def reference_phrase_starts(sample: str, text: str) -> list[int]:
    starts, start = [], 0
    while start < len(text):
        starts.append(start)
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        start = stop
    return starts


@settings(max_examples=60, deadline=None)
@given(st.text("abc", max_size=60), st.text("abcd", min_size=1, max_size=60))
@example("ababababa", "ab" * 1500)
@example(generate_text(1, 500), generate_text(2, 900))
@example(generate_text(1, 500), generate_text(1, 500) * 2)
def test_phrases_are_the_longest_matches(sample, text):
    automaton = language_id.build_suffix_automaton(sample.encode())
    start_mask = language_id.mark_phrase_starts(
        automaton, np.frombuffer(text.encode(), np.uint8)
    )
    assert np.flatnonzero(start_mask).tolist() == reference_phrase_starts(sample, text)


def test_phrase_starts_stay_aligned_in_long_periodic_text():
    automaton = language_id.build_suffix_automaton(b"a" * 7)
    start_mask = language_id.mark_phrase_starts(
        automaton, np.full(2_000_000, ord("a"), np.uint8)
    )
    assert np.array_equal(np.flatnonzero(start_mask), np.arange(0, 2_000_000, 7))


@pytest.fixture(scope="module")
def labelled():
    """Return training rows with a 10:1 class imbalance and one heavily duplicated text."""
    doc_counts = {"aa": 40, "bb": 4, "cc": 4}
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    return (
        rows
        + rows[:1] * 50
        + [(None, None, "dd"), (None, "123", "ee"), (None, "words", None)]
    )


@pytest.fixture(scope="module")
def model(spark, labelled):
    return language_id.fit_languages(make_documents_df(spark, labelled))


def test_fit_uses_only_labelled_text_containing_letters(model):
    assert [language.name for language in model.languages] == ["aa", "bb", "cc"]


def test_sample_is_bounded_and_ignores_row_order_and_duplicates(spark, labelled):
    first, second = (
        language_id.fit_languages(
            make_documents_df(spark, rows), sample_passages=3
        ).languages
        for rows in (labelled, sorted(set(labelled), key=repr))
    )
    assert all(
        np.array_equal(a.cells, b.cells) for a, b in zip(first, second, strict=True)
    )
    assert first[0].sample_bytes <= 3 * 260


def test_identifies_and_filters_edge_case_rows(spark, model):
    mixed_text = (
        generate_text(7, 300, SYLLABLES["aa"])
        + " "
        + generate_text(8, 200_000, SYLLABLES["bb"])
    )
    uppercase_text = generate_text(9, 6, SYLLABLES["cc"]).upper().replace(" ", "!!! ")
    texts = [
        None,
        "",
        "12 + 3\0",
        mixed_text,
        uppercase_text,
        uppercase_text,
        "漢字だけ",
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]),
        "score row prediction",
    )
    result = collect_rows(language_id.identify_languages(df, model))
    assert [row["lang_pred"] for row in result[:6]] == ["und"] * 3 + ["bb", "cc", "cc"]
    assert [row["score"] > 0.3 for row in result] == [False] * 3 + [True] * 3 + [False]
    assert {row["prediction"] for row in result} == {"own prediction"}
    assert (
        collect_rows(language_id.filter_by_language(df, model)) == collect_rows(df)[3:6]
    )
    assert language_id.filter_by_language(df, model, languages=["cc"]).count() == 2


def test_predictions_are_independent_of_batching(model):
    texts = [generate_text(n, 30 * n, SYLLABLES["aa"]).encode() for n in range(1, 9)]
    unbatched = [model.predict(pa.array([text]))[0].as_py() for text in texts]
    assert model.predict(pa.array(texts)).to_pylist() == unbatched


def test_ties_are_broken_by_language_name(spark):
    tied_model = language_id.fit_languages(
        make_documents_df(spark, [(1, "same", "y"), (2, "same", "x")])
    )
    assert tied_model.predict(pa.array([b"same"])).to_pylist() == [
        {"lang_pred": "x", "score": 0.0}
    ]


def test_empty_model_predicts_undetermined(spark):
    df = make_documents_df(spark, [(1, "some words")])
    result = language_id.identify_languages(df, language_id.fit_languages(df))
    assert result.select("lang_pred", "score").first() == ("und", 0.0)


def test_fit_rejects_too_many_languages(spark, labelled):
    with pytest.raises(ValueError, match="more than 2"):
        language_id.fit_languages(make_documents_df(spark, labelled), max_languages=2)


def test_document_languages_query_is_accurate_on_held_out_split(spark, data_dir, table):
    labels = {row["doc_id"]: row["lang"] for row in table("documents")}
    result = collect_rows(queries.document_languages(spark, data_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in result if row["held_out"]
    ]
    assert len(result) == len(labels) and 0.25 < len(is_correct) / len(labels) < 0.4
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row["score"] <= 1 for row in result)
