"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning its bytes encode back to the same two tokens (Berglund and van der Merwe, 2023). Every
prefix therefore has exactly one valid last token: the one compatible with the last token of the
preceding bytes. Storing that token for each prefix means an append only processes the new bytes,
and an edit can reuse all entries before it.
"""

import base64
import os
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.automata import Trie
from riskloom.llm.batches import (
    iter_block_slices,
    limit_arrow_batch_size,
    broadcast_model,
    to_binary_array,
    flatten_to_bytes,
    make_model_udf,
)
from riskloom.llm.frames import unwrap_rows, wrap_rows
from riskloom.llm.pieces import (
    character_classes,
    mark_character_starts,
    find_piece_offsets,
)

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_SHORT_PIECE_BYTES = 512
_BLOCK_BYTES = 2**18
_PAIR_CACHE_SIZE = 4_194_301


class Merges:
    """A vocabulary in which a token's id is its rank: lower ranks merge first, leftmost first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._halves = {
            rank: self._split(token) for token, rank in ranks.items() if len(token) > 1
        }

    def _split(self, token: bytes) -> tuple[int, int]:
        """Return the pair of ids that merge into ``token``, by replaying lower-ranked merges."""
        rank = self.ranks[token]
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                self.ranks.get(left + right, rank)
                for left, right in zip(parts, parts[1:])
            ]
            if min(pair_ranks) >= rank:
                raise ValueError(
                    f"Merges of lower rank do not lead to the token {token!r}."
                )
            i = pair_ranks.index(min(pair_ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def longest_suffix(self, token: bytes) -> int:
        """Return the id of the longest proper suffix in the vocabulary, or -1 for a single byte."""
        suffixes = (token[start:] for start in range(1, len(token)))
        return next(
            (self.ranks[suffix] for suffix in suffixes if suffix in self.ranks), -1
        )

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are the BPE encoding of their concatenated bytes.

        Merges are undone in reverse order. The pair is incompatible if, at any step, the two
        parts at the boundary would have merged before the merge that was just undone.
        """
        merge_pairs = self._halves
        rank_limit = len(self.tokens)
        while (
            self.ranks.get(self.tokens[left] + self.tokens[right], rank_limit)
            >= rank_limit
        ):
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    @cached_property
    def _verdicts(self) -> np.ndarray:
        return np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def all_stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply ``stay_apart`` element-wise, memoizing the results in a fixed-size cache."""
        pair_keys = left * len(self.tokens) + right
        entries = self._verdicts.take(pair_keys % _PAIR_CACHE_SIZE)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            computed = new_keys << 1 | [
                self.stay_apart(*divmod(key, len(self.tokens)))
                for key in new_keys.tolist()
            ]
            self._verdicts[new_keys % _PAIR_CACHE_SIZE], entries[misses] = (
                computed,
                computed[inverse],
            )
        return entries & 1 == 1


class PrefixTable:
    """Incremental encoder that stores the valid last token of every prefix of one piece."""

    def __init__(self, merges: Merges, data: bytes = b""):
        self._merges = merges
        self.data = b""
        self.last_tokens: list[int] = []
        self.append(data)

    def append(self, new_bytes: bytes) -> None:
        """Append bytes without recomputing the entries for existing prefixes."""
        self.data += new_bytes
        last_tokens = self.last_tokens
        is_compatible = lru_cache(2**16)(self._merges.stay_apart)
        for end in range(len(last_tokens) + 1, len(self.data) + 1):
            for start in reversed(range(end)):
                token = self._merges.ranks.get(self.data[start:end])
                if token is not None and (
                    start == 0 or is_compatible(last_tokens[start - 1], token)
                ):
                    last_tokens.append(token)
                    break

    def truncate(self, size: int) -> None:
        """Truncate to the first ``size`` bytes without re-encoding."""
        self.data = self.data[:size]
        del self.last_tokens[size:]

    def ids(self) -> list[int]:
        """Return the token ids of the whole piece by backtracking from the end."""
        token_ids, end = [], len(self.data)
        while end:
            token_ids.append(self.last_tokens[end - 1])
            end -= len(self._merges.tokens[token_ids[-1]])
        return token_ids[::-1]


class Tokenizer:
    """Encodes, decodes and edits batches of texts. Text is never parsed as a special token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.merges = Merges(ranks)
        self._trie = Trie(self.merges.tokens)
        self._bytes = pa.array(
            [token or None for token in self.merges.tokens], pa.large_binary()
        )
        self._sizes = np.array([len(token) for token in self.merges.tokens])
        self._suffixes = np.array(
            [self.merges.longest_suffix(token) for token in self.merges.tokens]
        )
        self._classes = character_classes()

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a file of ``<base64 token> <rank>`` lines, by default from ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        ) as lines:
            return cls(
                {
                    base64.b64decode(text): int(rank)
                    for text, rank in map(str.split, lines)
                }
            )

    @property
    def first_free_id(self) -> int:
        """The first id after the vocabulary, usable as an end-of-document token."""
        return len(self._bytes)

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the concatenated prefix tables of many pieces, one prefix length at a time.

        Each entry starts as the longest token ending at that position and falls back to shorter
        suffixes until one is valid.
        """
        last_tokens = np.empty(len(data), np.int64)
        sizes = np.diff(offsets)
        for depth, (starts, tokens) in enumerate(self._trie.matches(data)):
            last_tokens[starts + depth] = tokens
        for prefix_size in range(1, sizes.max() + 1):
            ends = offsets[:-1].compress(sizes >= prefix_size) + prefix_size - 1
            while len(ends):
                tokens = last_tokens.take(ends)
                token_sizes = self._sizes.take(tokens)
                valid = token_sizes == prefix_size
                partial = np.flatnonzero(token_sizes < prefix_size)
                prev_tokens = last_tokens.take((ends - token_sizes).take(partial))
                valid[partial] = self.merges.all_stay_apart(
                    prev_tokens, tokens.take(partial)
                )
                ends = ends.compress(~valid)
                last_tokens[ends] = self._suffixes.take(last_tokens.take(ends))
        return last_tokens

    def _encode_short(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(pieces)
        last_tokens = self._last_tokens(data, offsets)
        is_token_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:] - 1
        while len(ends):
            is_token_end[ends] = True
            ends = ends - self._sizes[last_tokens[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        token_ends = np.flatnonzero(is_token_end)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets),
            last_tokens[token_ends].astype(np.int32),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode short pieces in batches, and long ones individually to avoid stalling a batch."""
        sizes = pc.binary_length(pieces).to_numpy()
        is_long = sizes > _SHORT_PIECE_BYTES
        short_pieces = pieces.filter(~is_long)
        encoded = [
            self._encode_short(short_pieces[block])
            for block in iter_block_slices(sizes[~is_long], _BLOCK_BYTES)
        ]
        long_piece_ids = [
            PrefixTable(self.merges, piece).ids()
            for piece in pieces.filter(is_long).to_pylist()
        ]
        encoded.append(pa.array(long_piece_ids, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct piece in the batch once."""
        data, offsets = flatten_to_bytes(texts)
        piece_offsets = find_piece_offsets(data, offsets, self._classes)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        text_starts = encoded.offsets.take(np.searchsorted(piece_offsets, offsets))
        return pa.ListArray.from_arrays(text_starts, encoded.values)

    def _spell(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._bytes.take(ids)
        if tokens.null_count > ids.null_count:
            raise IndexError("An id is not in the vocabulary.")
        return flatten_to_bytes(tokens)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, offsets = self._spell(ids.flatten())
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        return to_binary_array(data, offsets[np.append(0, ends)]).cast(pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return a struct of each text's ``ids`` and the bytes ``decoded`` from those ids."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _edit(
        self, ids: list | None, start: int | None, stop: int | None, text: str | None
    ):
        """Apply one edit. A space before printable ASCII always starts a piece, so only the bytes
        between the nearest such boundaries around the edit need to be re-encoded.
        """
        ids = ids or []
        data, offsets = self._spell(pa.array(ids, pa.int32()))
        char_offsets = np.flatnonzero(mark_character_starts(data))
        start = len(data) if start is None else char_offsets.take(start, mode="clip")
        stop = (
            start if stop is None else max(char_offsets.take(stop, mode="clip"), start)
        )
        boundaries = np.flatnonzero(
            (data[:-1] == ord(" ")) & (data[1:] > ord(" ")) & (data[1:] < 0x7F)
        )
        left = boundaries[boundaries + 1 < start].max(initial=0)
        right = boundaries[boundaries >= stop].min(initial=len(data))
        window = (
            data[left:start].tobytes()
            + (text or "").encode()
            + data[stop:right].tobytes()
        )
        token_start, token_stop = np.searchsorted(offsets, [left, right])
        return (
            ids[:token_start]
            + self.encode(pa.array([window]))[0].as_py()
            + ids[token_stop:]
        )

    def edit(
        self, ids: pa.Array, starts: pa.Array, stops: pa.Array, texts: pa.Array
    ) -> pa.Array:
        """Return each list of token ids after replacing a character range with new text."""
        columns = (column.to_pylist() for column in (ids, starts, stops, texts))
        return pa.array(list(map(self._edit, *columns)), pa.list_(pa.int32()))


def encode_texts(
    rows: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Add or replace ``ids`` with the token ids of the full text, without a shuffle.

    Null and empty texts produce an empty list. Invalid UTF-8 is replaced with U+FFFD.
    All rows, including duplicates, and all other columns are preserved.
    """
    encode_udf = make_model_udf(rows.sparkSession, tokenizer.encode, "array<int>")
    return rows.withColumn("ids", encode_udf(F.make_valid_utf8(text)))


def map_encoded(
    documents: DataFrame,
    tokenizer: Tokenizer,
    map_func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over ``doc_id`` and the ``ids`` that ``encode_texts`` would add.

    Encoding and mapping share one Python worker. Separate workers would each use their own
    memory and pass every id through the JVM.
    """
    limit_arrow_batch_size(documents.sparkSession)
    encoder = broadcast_model(documents.sparkSession, tokenizer.encode)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.value(batch["text"])}
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        lambda batches: map_func(map(encode_batch, batches)), schema
    )


def decode_ids(
    rows: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded``, which is binary because a list of ids may end mid-character.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    decode_udf = make_model_udf(rows.sparkSession, tokenizer.decode, "binary")
    return rows.withColumn("decoded", decode_udf(ids_col))


def encode_and_decode(
    rows: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Add or replace ``ids`` and ``decoded``, as ``encode_texts`` and then ``decode_ids`` would.

    Use this when you need both columns: chaining the two calls makes Spark encode once per column.
    """
    schema = "ids array<int>, decoded binary"
    round_trip_udf = make_model_udf(rows.sparkSession, tokenizer.round_trip, schema)
    wrapped = wrap_rows(rows, both=round_trip_udf(F.make_valid_utf8(text)))
    return unwrap_rows(wrapped.select("row", "both.*"), "ids", "decoded")


def edit_ids(
    rows: DataFrame, tokenizer: Tokenizer, start: Column, stop: Column, text: Column
) -> DataFrame:
    """Update the ``ids`` from ``encode_texts`` by replacing characters [start, stop) with ``text``.

    Only the words around the edit are re-encoded, and the result matches a full re-encoding.
    Offsets are zero-based and clamped to the text. A null start means the end of the text, a null
    stop deletes nothing and a null text inserts nothing.
    """
    edit_udf = make_model_udf(rows.sparkSession, tokenizer.edit, "array<int>")
    return rows.withColumn(
        "ids", edit_udf("ids", start.cast("long"), stop.cast("long"), text)
    )


def append_text(rows: DataFrame, tokenizer: Tokenizer, text: Column) -> DataFrame:
    """Update ``ids`` by appending ``text``, which may change the last word's tokens."""
    return edit_ids(rows, tokenizer, F.lit(None), F.lit(None), text)
