"""Text likelihood under a unigram subword model, summed over all segmentations (Kudo, 2018).

The model samples pieces independently until it emits the end token. Texts are normalised to
lower-cased words, each prefixed with one space. Pieces never cross word boundaries, so a text's
lattice is a chain of word lattices and the forward algorithm runs once per distinct word per batch.
"""

import math
import os
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from riskloom.llm.automata import NO_MATCH, Trie
from riskloom.llm.batches import (
    iter_block_slices,
    broadcast_model,
    flatten_to_bytes,
    make_model_udf,
)
from riskloom.llm.word_counts import END_TOKEN, split_words

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_END_PIECE = 0
_END_SHARE = 1e-3
_BLOCK_BYTES = 2**17
_SHORT_WORD_BYTES = 2**13


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model: subword pieces, normalised natural-log probabilities and a lookup trie."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray
    trie: Trie

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> "SubwordModel":
        """Build a model by normalising positive piece weights.

        Missing single bytes get the minimum weight, so every text has non-zero probability.
        """
        byte_fallback = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        )
        candidates = {
            END_TOKEN: _END_SHARE * sum(weights.values()),
            **byte_fallback,
            **weights,
        }
        pieces = tuple(piece for piece in candidates if _is_within_word(piece))
        piece_weights = np.array([candidates[piece] for piece in pieces])
        return cls(pieces, np.log(piece_weights / piece_weights.sum()), Trie(pieces))

    @classmethod
    def from_file(cls, path: str | None = None) -> "SubwordModel":
        """Load pieces and scores from a SentencePiece model, by default in ``$TOKENIZER_DIR``.

        Unigram scores are log probabilities and are used directly. BPE scores are integer ranks
        and are converted to probabilities using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        sp_model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            sp_model.is_control,
            sp_model.is_unknown,
            sp_model.is_unused,
            sp_model.is_byte,
        )
        ids = [
            n
            for n in range(len(sp_model))
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array([sp_model.get_score(n) for n in ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
        pieces = (sp_model.id_to_piece(n).replace("▁", " ").encode() for n in ids)
        return cls.from_weights(dict(zip(pieces, weights)))

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, "_Lattice"]]:
        for block in iter_block_slices(
            pc.binary_length(words).to_numpy() + 2, _BLOCK_BYTES
        ):
            yield block, _Lattice(self, words[block])

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the log10 probability of each text."""
        row_indices, words = split_words(texts)
        word_log_probs = np.zeros(len(words.dictionary))
        for block, lattice in self._lattices(words.dictionary):
            word_log_probs[block] = lattice.forward()[lattice.ends]
        text_log_probs = np.bincount(
            row_indices, word_log_probs[words.indices], len(texts)
        )
        return pa.array(
            (text_log_probs + self.log_probabilities[_END_PIECE]) / np.log(10)
        )

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        is_end = pc.binary_length(words).to_numpy() == 0
        piece_counts = np.zeros(len(self.pieces))
        piece_counts[_END_PIECE] = counts[is_end].sum()
        for block, lattice in self._lattices(words):
            piece_counts += lattice.expected_uses(np.where(is_end, 0, counts)[block])
        return piece_counts


def _is_within_word(piece: bytes) -> bool:
    unprefixed = piece.removeprefix(b" ")
    return unprefixed == b"".join(unprefixed.split())


def _forward_log_probs(
    incoming_weights: Iterable[list[float]], max_piece_len: int
) -> Iterator[float]:
    """Run the forward algorithm on one word, given each node's incoming log weights by length."""
    alphas = deque([0.0], max_piece_len)
    for weights in incoming_weights:
        scores = [
            alpha + weight
            for alpha, weight in zip(alphas, weights)
            if weight > -math.inf
        ]
        max_score = max(scores)
        alphas.appendleft(
            max_score + math.log(sum([math.exp(score - max_score) for score in scores]))
        )
        yield alphas[0]


class _Lattice:
    """Segmentation lattice for a block of words. Node i precedes byte i of " word\\n word\\n..."."""

    def __init__(self, model: SubwordModel, words: pa.Array):
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(b" ", words, b"\n", b"")
        )
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self._nodes = len(data)
        self._weights = np.append(model.log_probabilities, -np.inf)
        self._edges = model.trie.matches(data)

    def _sweep(self, origins: np.ndarray, direction: int) -> np.ndarray:
        """Return the log of the total path weight between each node and its word's origin.

        The pass is vectorised across words. Very long words are faster to process individually.
        """
        incoming = np.full((len(self._edges), self._nodes), NO_MATCH, np.int32)
        for length, (nodes, pieces) in enumerate(self._edges, 1):
            incoming[length - 1, nodes + length * (direction > 0)] = pieces
        lookback = direction * np.arange(1, len(incoming) + 1)[:, None]
        log_probs = np.zeros(self._nodes)
        sizes = self.ends - self.starts
        is_long = sizes > _SHORT_WORD_BYTES
        for origin, size in zip(origins[is_long], sizes[is_long]):
            nodes = origin + direction * np.arange(1, size + 1)
            weights = (self._weights.take(incoming[:, node]).tolist() for node in nodes)
            log_probs[nodes] = np.fromiter(
                _forward_log_probs(weights, len(incoming)), float, size
            )
        origins = origins[~is_long]
        sizes = sizes[~is_long]
        for step in range(1, sizes.max(initial=0) + 1):
            origins = origins[sizes >= step]
            sizes = sizes[sizes >= step]
            nodes = origins + direction * step
            scores = (
                log_probs[nodes - lookback[:step]]
                + self._weights[incoming[:step, nodes]]
            )
            max_scores = scores.max(axis=0)
            log_probs[nodes] = max_scores + np.log(
                np.exp(scores - max_scores).sum(axis=0)
            )
        return log_probs

    def forward(self) -> np.ndarray:
        """Return the log probability of the word prefix ending at each node."""
        return self._sweep(self.starts, 1)

    def expected_uses(self, counts: np.ndarray) -> np.ndarray:
        """Sum the forward-backward edge posteriors by piece, weighted by word count."""
        alpha = self.forward()
        beta = self._sweep(self.ends, -1)
        node_to_word = np.repeat(np.arange(len(counts)), self.ends - self.starts + 1)
        log_z = alpha[self.ends]
        piece_counts = np.zeros(len(self._weights) - 1)
        for length, (nodes, pieces) in enumerate(self._edges, 1):
            words = node_to_word[nodes]
            log_joint = alpha[nodes] + self._weights[pieces] + beta[nodes + length]
            piece_counts += np.bincount(
                pieces,
                counts[words] * np.exp(log_joint - log_z[words]),
                len(piece_counts),
            )
        return piece_counts


def adapt_scores(
    model: SubwordModel,
    counts: DataFrame,
    passes: int = 2,
    prior_strength: float = 1000.0,
) -> SubwordModel:
    """Fit the piece scores to the full output of ``count_words`` by expectation-maximisation.

    The vocabulary is fixed. The model's scores initialise the fit and act as a prior with a total
    pseudo-count of ``prior_strength``, so no piece gets zero probability and an empty corpus leaves
    the model unchanged. Each pass collects one value per piece to the driver.
    """
    prior = prior_strength * np.exp(model.log_probabilities)
    for _ in range(passes):
        piece_counts = prior + _expected_piece_counts(model, counts)
        model = replace(
            model, log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    return model


def _expected_piece_counts(model: SubwordModel, counts: DataFrame) -> np.ndarray:
    model_bc = broadcast_model(counts.sparkSession, model)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model_bc.value.pieces))
        for batch in batches:
            piece_counts += model_bc.value.expected_uses(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = counts.mapInArrow(aggregate_partition, "piece long, uses double")
    totals = partial_counts.groupBy("piece").sum("uses").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(model.pieces))


def score_texts(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add or replace ``score``, the log10 probability of the whole ``text``, without a shuffle.

    Scores are always finite. Null, empty and blank texts are scored as the end token alone.
    All rows, including duplicates, and all other columns are preserved.
    """
    score_udf = make_model_udf(documents.sparkSession, model.score, "double")
    return documents.withColumn("score", score_udf("text"))
