"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Labelled pages give the probability that each kind of token, in each zone, is in the content region.
A word scores that probability, which is positive, and a tag scores its logarithm, which is
negative. A single scan finds the contiguous token span with the highest sum.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import limit_arrow_batch_size, make_model_udf
from riskloom.llm.html_tokens import (
    CONTAINER_TAGS,
    INLINE_TAGS,
    LINK_WORDS,
    PARAGRAPH_TAGS,
    WORDS,
    Token,
    render_text,
    tokenize,
    strip_article_markup,
)
from riskloom.llm.page_zones import ARTICLE, BOILERPLATE_ZONES, INSET, OUTSIDE, UNMARKED

# The score of one word or tag, keyed by (zone, kind).
Weights = Mapping[tuple[str, str], float]

_PRIOR_TOKENS = 20
_TEXT_TOKEN_KINDS = (WORDS, LINK_WORDS)
_TEXT_TAGS = PARAGRAPH_TAGS | INLINE_TAGS


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the earliest slice with the highest sum, or an empty one if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = stop, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, stop)
            best_sum = running_sum
    return best_span


def _tokenize_page(page: bytes | None) -> list[Token]:
    return tokenize((page or b"").decode("utf-8-sig", errors="replace"))


def _token_size(token: Token) -> int:
    return token.words if token.kind in _TEXT_TOKEN_KINDS else 1


def _find_labelled_region(tokens: list[Token], main_text: str) -> range:
    """Return the token range matching ``main_text``, including the surrounding text-level tags.

    The range is empty if there is no match.
    """
    token_texts = [
        "" if t.zone in BOILERPLATE_ZONES else "".join(t.text.split()) for t in tokens
    ]
    target = "".join(main_text.split())
    offset = "".join(token_texts).find(target)
    if offset < 0 or not target:
        return range(0)
    ends = list(accumulate(map(len, token_texts)))
    start = bisect_right(ends, offset)
    stop = bisect_left(ends, offset + len(target)) + 1
    while start and tokens[start - 1].kind in _TEXT_TAGS:
        start -= 1
    while stop < len(tokens) and tokens[stop].kind.lstrip("/") in _TEXT_TAGS:
        stop += 1
    return range(start, stop)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens per (zone, kind), both in total and inside the content region.

    A page with an article element is also counted as it would appear without that markup.
    """
    totals, inside = Counter(), Counter()
    for batch in batches:
        for page, main_text in zip(*batch.to_pydict().values()):
            tokens = _tokenize_page(page)
            if main_text is None:
                main_text = render_text(
                    [token for token in tokens if token.zone == ARTICLE]
                )
            if not (region := _find_labelled_region(tokens, main_text)):
                continue
            for index, variants in enumerate(zip(tokens, strip_article_markup(tokens))):
                for token in set(variants):
                    totals[token[:2]] += _token_size(token)
                    inside[token[:2]] += _token_size(token) * (index in region)
    if totals:
        columns = [
            *zip(*totals),
            list(totals.values()),
            [inside[feature] for feature in totals],
        ]
        yield pa.record_batch(
            list(map(pa.array, columns)), ["zone", "kind", "seen", "inside"]
        )


def _content_prior(zone: str, kind: str) -> float:
    """Return the prior probability that a token is in the content region."""
    if zone == ARTICLE or zone == INSET and kind not in _TEXT_TOKEN_KINDS:
        return 0.995
    if zone != UNMARKED:
        return 0.05
    if kind == LINK_WORDS:
        return 0.02
    return 0.9 if kind == WORDS or kind.lstrip("/") in _TEXT_TAGS else 0.2


def fit_weights(
    pages: DataFrame, label_col: str | None = None, sample_pages: int = 2000
) -> Weights:
    """Fit token weights on about ``sample_pages`` distinct pages, sampled by a hash of ``html``.

    ``label_col`` names the column of ground-truth main text. If it is omitted or its value is null,
    the page's article or main element, if any, is used as the label. Pages that do not contain
    their label are skipped, and unseen token kinds fall back to the prior.
    """
    limit_arrow_batch_size(pages.sparkSession)
    main_text = F.col(label_col) if label_col else F.lit(None).cast("string")
    labelled = pages.select(F.col("html").cast("binary"), main_text.alias("main_text"))
    num_pages = max(labelled.agg(F.approx_count_distinct("html")).first()[0], 1)
    sample = labelled.filter(
        F.pmod(F.xxhash64("html"), F.lit(num_pages)) < sample_pages
    ).distinct()
    counts = sample.mapInArrow(
        _count_tokens, "zone string, kind string, seen long, inside long"
    )
    feature_counts = {
        row[:2]: row[2:] for row in counts.groupBy("zone", "kind").sum().collect()
    }

    def compute_weight(zone: str, kind: str) -> float:
        total, inside = feature_counts.get((zone, kind), (0, 0))
        prob = (inside + _PRIOR_TOKENS * _content_prior(zone, kind)) / (
            total + _PRIOR_TOKENS
        )
        return prob if kind in _TEXT_TOKEN_KINDS else math.log(prob)

    tags = map("".join, product(("", "/"), _TEXT_TAGS | CONTAINER_TAGS | {"other"}))
    features = product(
        (ARTICLE, OUTSIDE, UNMARKED, *BOILERPLATE_ZONES), (*_TEXT_TOKEN_KINDS, *tags)
    )
    return {feature: compute_weight(*feature) for feature in features}


def _expand_to_blocks(tokens: list[Token], span: slice) -> list[Token]:
    """Return the tokens in ``span``, extended to block boundaries at both ends."""
    start, stop = span.start, span.stop
    while start and not tokens[start].ends_block:
        start -= 1
    while start < stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    return tokens[start:stop]


def _extract_batch(pages: pa.Array, weights: Weights) -> pa.Array:
    def extract_page_text(page: bytes | None) -> str:
        tokens = _tokenize_page(page)
        span = find_max_subarray(
            weights[token[:2]] * _token_size(token) for token in tokens
        )
        return render_text(_expand_to_blocks(tokens, span))

    return pa.array(
        [extract_page_text(page) for page in pages.to_pylist()], pa.string()
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace ``text`` with the top-scoring span of the full ``html``, minus boilerplate.

    Character references are decoded, and whitespace and line breaks within a block collapse to one
    space. Blocks are never truncated and are separated by a blank line. Null pages, empty pages and
    pages without content yield an empty string. Malformed markup never raises an error. Preserves
    all rows and does not shuffle.
    """
    extract = make_model_udf(
        pages.sparkSession, partial(_extract_batch, weights=weights), "string"
    )
    return pages.withColumn("text", extract(F.col("html").cast("binary")))
