"""Tokenize HTML into a flat list of tags and text runs, each labeled with its page zone."""

import html
import re
from collections import Counter
from typing import NamedTuple

from riskloom.llm.page_zones import (
    ARTICLE,
    BOILERPLATE_ZONES,
    OUTSIDE,
    UNMARKED,
    Element,
    assign_zones,
)

WORDS, LINK_WORDS = "#words", "#link words"

# HTML tags grouped by structural role.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center nav aside header footer form fieldset address menu "
    "dialog details summary figure hgroup hr ul ol dl table thead tbody tfoot tr".split()
)
INLINE_TAGS = frozenset(
    "a b i u s q em strong span small sub sup code mark abbr cite time br img".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd td th tr option a".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    """An HTML tag or text run. A tag's ``kind`` is its name, prefixed with "/" for closing tags."""

    zone: str
    kind: str
    text: str = ""
    words: int = 0
    ends_block: bool = False


def _unescape_html(raw: str) -> str:
    return (
        html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
    )


def _count_words(text: str) -> int:
    """Estimate the word count, with a length-based minimum for languages written without spaces."""
    words = text.split()
    return max(len(words), len(text) // 12) if words else 0


def tokenize(page: str) -> list[Token]:
    """Tokenize any input as HTML in linear time, skipping comments, scripts and styles.

    A closing tag also closes any unclosed descendants. An unmatched closing tag closes nothing.
    """
    elements = [Element()]
    tokens = []
    stack = elements.copy()
    open_counts = Counter()

    def close_tag(name: str) -> None:
        while open_counts[name]:
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                return

    parts = _MARKUP_PATTERN.split(page) + [None] * 4
    for raw, slash, name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if raw:
            n_words = _count_words(text := _unescape_html(raw))
            stack[-1].words += n_words
            tokens.append(
                (
                    stack[-1],
                    LINK_WORDS if open_counts["a"] else WORDS,
                    text,
                    n_words,
                    False,
                )
            )
        if not name:
            continue
        name = name.lower()
        is_block = name in PARAGRAPH_TAGS or name in CONTAINER_TAGS
        if is_block and not slash:
            close_tag("p")
        if slash or name in _SIBLING_CLOSED_TAGS and stack[-1].name == name:
            close_tag(name)
        kind = slash + (name if is_block or name in INLINE_TAGS else "other")
        tokens.append((stack[-1], kind, " " if name == "br" else "", 0, is_block))
        if (
            not slash
            and name not in _VOID_TAGS
            and (is_block or not attributes.endswith("/"))
        ):
            elements.append(stack[-1].child(name, attributes))
            stack.append(elements[-1])
            open_counts[name] += 1
    assign_zones(elements)
    return [Token(parent.zone, *fields) for parent, *fields in tokens]


def strip_article_markup(tokens: list[Token]) -> list[Token]:
    """Relabel token zones as if the page had no article element."""
    return [
        Token(UNMARKED, *t[1:]) if t.zone in (ARTICLE, OUTSIDE) else t for t in tokens
    ]


def render_text(tokens: list[Token]) -> str:
    """Render non-boilerplate text as whitespace-normalized blocks separated by blank lines."""
    blocks: list[list[str]] = [[]]
    for token in tokens:
        if token.ends_block and blocks[-1]:
            blocks.append([])
        elif token.text and token.zone not in BOILERPLATE_ZONES:
            blocks[-1].append(token.text)
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
