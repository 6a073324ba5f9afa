"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

import re
import sys
from collections.abc import Iterator

import numpy as np
import tiktoken

# The split pattern the rank files expect. ``find_piece_offsets`` matches it over a whole batch.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_BLANK, _LETTER, _NUMBER = 1, 2, 3
# A space before printable ASCII always starts a piece, regardless of the surrounding text.
_SAFE_BOUNDARY_PATTERN = re.compile(rb" [!-~]")
_SPAN_BYTES = 2**17


def character_classes() -> np.ndarray:
    """Build a table classifying each code point as whitespace, letter, number or other (0).

    The set of letters depends on the Unicode version, so the classes come from tiktoken's regex
    engine: with one token per byte, it returns only the characters that a pattern matches.
    """
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    classes = np.zeros(len(characters), np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for class_id, pattern in {
        _BLANK: r"\s",
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
    }.items():
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(characters)).decode()
        classes[list(map(ord, matched_chars))] = class_id
    return classes


def mark_character_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte of each UTF-8 character, plus the end of the buffer."""
    return np.append(data & 0xC0 != 0x80, True)


def find_piece_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    classes: np.ndarray,
    span_bytes: int = _SPAN_BYTES,
) -> np.ndarray:
    """Return the byte offsets of piece boundaries, given a UTF-8 buffer and its text offsets.

    Decodes about ``span_bytes`` at a time, even within a text. This does not affect the result.
    """
    mask = np.ones(len(data) + 1, bool)
    for start, stop in _iter_spans(data, offsets, span_bytes):
        span_offsets = offsets[slice(*np.searchsorted(offsets, [start, stop]))]
        relative_offsets = np.append(span_offsets, [start, stop]) - start
        mask[start : stop + 1] = _mark_piece_starts(
            data[start:stop], relative_offsets, classes
        )
    return np.flatnonzero(mask)


def _iter_spans(
    data: np.ndarray, offsets: np.ndarray, size: int
) -> Iterator[tuple[int, int]]:
    """Yield byte ranges, each up to the first text end or safe boundary after ``size`` bytes."""
    start = 0
    while start < len(data):
        min_stop = min(start + size, len(data))
        text_end = offsets[np.searchsorted(offsets, min_stop)]
        safe_boundary = _SAFE_BOUNDARY_PATTERN.search(data.data, min_stop, text_end)
        stop = safe_boundary.start() if safe_boundary else text_end
        yield start, stop
        start = stop


def _mark_piece_starts(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the first byte of each piece, plus the end of the buffer.

    A piece is a run of one character class. The last whitespace character before non-whitespace is
    split from its run and, if it is a space, prepended to the next piece. A piece that starts with
    a contraction ends after it.
    """
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_char_start = mark_character_starts(data)
    mask = np.zeros(len(data) + 1, bool)
    mask[offsets] = True
    is_text_start = mask[is_char_start]
    class_ids = classes[code_points]
    is_last_blank = (
        (class_ids[:-1] == _BLANK) & (class_ids[1:] != _BLANK) & ~is_text_start[1:-1]
    )

    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= (class_ids[1:] != class_ids[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_piece_start[:-2] |= is_last_blank
    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for lookahead, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + lookahead]]
            matches = matches[code_points[matches + lookahead] == letter]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    mask[is_char_start] = is_piece_start
    return mask
