"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from a sample of its labelled text. A text is greedily
parsed into the longest phrases that occur in that sample. Cross-entropy is estimated as
phrase count * bits per phrase / text length, and the language with the lowest value is predicted.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import automata
from riskloom.llm.batches import iter_block_slices, make_model_udf
from riskloom.llm.frames import unwrap_rows, wrap_rows
from riskloom.operators.skew import top_n_per_key

UNDETERMINED = "und"
MIN_SCORE = 0.02

_PASSAGE_PATTERN = r"[^\n]{1,256}"
_LETTER_PATTERN = r"\p{L}"
_BOUNDARY, _SPACE = 0, ord(" ")
_RAW_BITS = 8.0
_BLOCK_CHARACTERS = 2 * 2**20
_LANE, _RUN_UP = 512, 48


def _folding() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
        for c in characters
    )
    return np.fromiter(folded, "<u4")


def _normalise_texts(texts: Sequence[str], fold_table: np.ndarray) -> np.ndarray:
    """Encode each text as UTF-8: a boundary byte, then lowercase words between single spaces."""
    padded = [f"  {text} " for text in texts]
    code_points = fold_table[np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")]
    code_points[np.cumsum([0, *map(len, padded)])[:-1]] = _BOUNDARY
    is_space = code_points == _SPACE
    collapsed = code_points[~(is_space & np.roll(is_space, 1))]
    return np.frombuffer(collapsed.tobytes().decode("utf-32-le").encode(), np.uint8)


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Build a packed automaton of all substrings without a boundary byte (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    for outgoing in transitions:
        outgoing.pop(_BOUNDARY, None)
    return automata.pack_transitions(transitions)[0]


def mark_phrase_starts(transitions: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which one longest match ends and the next begins.

    The bytes are split into lanes for a vectorised scan. Each lane speculates its entry state from
    the preceding bytes and is rescanned if the previous lane exits in a different state. Remaining
    mismatches, as in periodic text, are fixed sequentially, so the result equals a single pass.
    """
    restart_states = automata.next_states(
        transitions, np.full(256, automata.ROOT), np.arange(256)
    )
    lanes = np.pad(data, (0, -len(data) % _LANE)).reshape(-1, _LANE).T.copy()

    def scan_lanes(
        states: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mask = np.empty(rows.shape, bool)
        for row, match_ended in zip(rows, mask):
            states = automata.next_states(transitions, states, row)
            np.equal(states, automata.DEAD, out=match_ended)
            states += restart_states.take(row) * match_ended
        return states, mask

    def scan_single_lane(state: int, lane: np.ndarray) -> tuple[int, list[bool]]:
        mask = []
        for byte in lane.tolist():
            state = automata.next_state(transitions, state, byte)
            mask.append(state == automata.DEAD)
            state = restart_states.item(byte) if mask[-1] else state
        return state, mask

    speculative_states, _ = scan_lanes(
        np.full(lanes.shape[1], automata.DEAD), lanes[-_RUN_UP:]
    )
    entries = np.append(automata.DEAD, speculative_states[:-1])
    exits, starts = scan_lanes(entries, lanes)
    if len(invalid := np.flatnonzero(entries[1:] != exits[:-1]) + 1):
        entries[invalid] = exits[invalid - 1]
        exits[invalid], starts[:, invalid] = scan_lanes(
            entries[invalid], lanes[:, invalid]
        )
    for lane in range(1, len(entries)):
        if entries[lane] != exits[lane - 1]:
            exits[lane], starts[:, lane] = scan_single_lane(
                int(exits[lane - 1]), lanes[:, lane]
            )
    return starts.T.ravel()[: len(data)]


@dataclass(frozen=True)
class Language:
    """A language label with the size and suffix automaton of its training sample."""

    name: str
    sample_bytes: int
    cells: np.ndarray


class LanguageModel:
    """A classifier over the fitted languages, which are sorted by name."""

    def __init__(self, languages: Sequence[Language], fold_table: np.ndarray):
        self.languages = sorted(languages, key=lambda language: language.name)
        self._folding = fold_table

    def entropies(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the cross-entropy, in bits per byte, for each language and text.

        Each phrase is encoded as either an offset into the sample or a literal byte.
        """
        data = _normalise_texts(texts, self._folding)
        offsets = np.flatnonzero(data == _BOUNDARY)
        bits = [
            (
                np.add.reduceat(
                    mark_phrase_starts(language.cells, data), offsets, dtype=np.int32
                )
                - 1
            )
            * np.log2(language.sample_bytes + 256)
            for language in self.languages
        ]
        return np.array(bits) / (np.diff(offsets, append=len(data)) - 1)

    def predict(self, column: pa.Array) -> pa.Array:
        """Return the predicted language and score for each UTF-8 encoded text."""
        texts = [(text or b"").decode(errors="replace") for text in column.to_pylist()]
        names = np.array([language.name for language in self.languages], object)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        scorable = np.flatnonzero(
            [len(names) and any(map(str.isalpha, text)) for text in texts]
        )
        for block in iter_block_slices(
            np.array([len(texts[row]) for row in scorable]), _BLOCK_CHARACTERS
        ):
            rows = scorable[block]
            bits = self.entropies([texts[row] for row in rows])
            sorted_bits = np.sort(bits, axis=0)
            predictions[rows] = names[bits.argmin(axis=0)]
            scores[rows] = 1 - sorted_bits[0] / sorted_bits[1:].min(
                axis=0, initial=_RAW_BITS
            )
        columns = [pa.array(predictions, pa.string()), pa.array(scores.clip(0, 1))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_languages(
    labelled: DataFrame,
    sample_texts: int = 400,
    sample_passages: int = 1000,
    max_languages: int = 64,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null label or no letters.

    The sample size is bounded per language. About ``sample_texts`` distinct texts are split into
    lines of up to 256 characters, of which at most ``sample_passages`` distinct ones are kept.
    Both steps sample by hash, so duplicates and row order have no effect. More than
    ``max_languages`` labels raise a ValueError; to fit more, increase the limit and sample fewer
    passages.
    """
    valid = (
        labelled.select("lang", "text")
        .dropna()
        .filter(F.col("text").rlike(_LETTER_PATTERN))
    )
    counts = valid.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    sizes = counts.limit(max_languages + 1).toArrow()
    if len(sizes) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    sampled = valid.join(
        F.broadcast(labelled.sparkSession.createDataFrame(sizes)), "lang"
    ).filter(F.pmod(F.xxhash64("text"), F.col("texts")) < sample_texts)
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    passages = (
        sampled.select("lang", passage)
        .distinct()
        .withColumn("draw", F.xxhash64("passage"))
    )
    fold_table = _folding()

    def fit_group(group: pa.Table) -> pa.Table:
        sample = _normalise_texts(
            sorted(group["passage"].to_pylist()), fold_table
        ).tobytes()
        packed = build_suffix_automaton(sample).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "size": [len(sample)], "cells": [packed]}
        )

    samples = top_n_per_key(passages, "lang", ["draw", "passage"], sample_passages)
    fitted = samples.groupBy("lang").applyInArrow(
        fit_group, "lang string, size long, cells binary"
    )
    languages = [
        Language(name, size, np.frombuffer(packed, np.int64))
        for name, size, packed in fitted.collect()
    ]
    return LanguageModel(languages, fold_table)


def _predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    predict_udf = make_model_udf(
        documents.sparkSession, model.predict, "lang_pred string, score double"
    )
    wrapped = wrap_rows(documents, prediction=predict_udf(F.col("text").cast("binary")))
    return wrapped.select("row", F.inline(F.array("prediction")))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, using the full ``text`` as the only input.

    The score, from 0 to 1, is the fraction of bits the predicted language saves over the runner-up
    or over raw bytes, whichever is less. It is near 0 for unknown scripts and evenly mixed texts.
    Ties are broken by language name. Null texts and texts with no letters get ``und`` and 0, as do
    all texts if the model is empty. Preserves all rows, including duplicates, and does not shuffle.
    """
    return unwrap_rows(_predict_languages(documents, model), "lang_pred", "score")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of ``languages`` with at least ``min_score``.

    By default, every language in the model is allowed.
    """
    allowed = (
        [language.name for language in model.languages]
        if languages is None
        else languages
    )
    is_accepted = F.col("lang_pred").isin(list(allowed)) & (F.col("score") >= min_score)
    return unwrap_rows(_predict_languages(documents, model).filter(is_accepted))
