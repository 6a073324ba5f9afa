import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import main_text, queries
from riskloom.llm.html_tokens import render_text, tokenize
from tests.llm.support import TABLE_SCHEMAS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_column_by_key, make_df

# Synthetic HTML pages mapped to their expected main text.
BODY = generate_text(1, 80)
PAGES = {
    f"""<html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar">
    <header><h1>Site name</h1></header><div id="cookie-notice">{generate_text(2, 300)}</div>
    <div class="x7">{generate_text(3, 30)}</div>
    <article class="post category-social"><header><h1>Title</h1></header>
    <p>Fish &amp; <b>ch</b>ips,\n  <a href="/a>b">twice</a> &lt;p&gt;<br>daily.<!-- <p>no</p> -->
    <div class="ad"><p>Buy now</div><script>let a = "</p><p>no";</script>
    <ul><li>one<li>two</ul><p hidden>no</p><form><label>Mail</label></form><p><a>End</a></article>
    <section class="comments"><article><p>{generate_text(4, 500)}</p></article></section>
    <footer>{generate_text(5, 40)}""": "Title\n\nFish & chips, twice <p> daily.\n\none\n\ntwo\n\nEnd",
    f"""<div><ul><li><a href=/>Home</a><li><a href=/n>All news</a></ul></div>
    <div><div><h2>Plain page</h2><p>{BODY}</p><aside>{generate_text(6, 20)}</aside><p>{BODY}</p></div></div>
    <div><div>Small print</div></div>""": f"Plain page\n\n{BODY}\n\n{BODY}",
    "<form><div class=sidebar-layout><MAIN><P>Wrapped 1 < 2 &#x1F600;</MAIN>": "Wrapped 1 < 2 😀",
    "no markup at all": "no markup at all",
    "<nav>only a menu</nav>": "",
    "</p></div><p>cut off <a href='": "cut off",
    "": "",
    None: "",
}


def extract_article_text(page: str) -> str:
    blocks = re.split(
        r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[main_text.find_max_subarray(scores)]) == max(sums)


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &#;!-px9İ", "<script", "<p", "</p", "<!--"])
    ).map("".join)
)
def test_render_text_normalizes_whitespace_for_any_markup(page):
    assert all(
        block == " ".join(block.split())
        for block in render_text(tokenize(page)).split("\n\n")
    )


@pytest.mark.parametrize(
    "piece", ["<", "<!--", "<a b='", "<div>", "</div>", "<script", "9", "<p a "]
)
def test_tokenizes_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    tokenize("&#" + piece * 50_000)
    assert time.process_time() - start_time < 5


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return main_text.fit_weights(
        queries.read_corpus_table(spark, data_dir, "pages"), sample_pages=60
    )


def test_extracts_main_text_from_edge_cases_and_unseen_layouts(spark, weights):
    long_page = f"<article>{f'<p>{BODY}</p>' * 3000}"
    pages = [*PAGES, long_page, long_page]
    df = with_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["pages"], [(None, None, page) for page in pages]),
        "text",
    )
    texts = [row.text for row in main_text.extract_main_text(df, weights).collect()]
    assert texts[:-2] == list(PAGES.values())
    assert texts[-2:] == ["\n\n".join([BODY] * 3000)] * 2


def test_supervised_fit_learns_content_boundaries_without_semantic_tags(spark):
    def make_page(n):
        blocks = [
            generate_text(n, 4),
            generate_text(n + 1, 60),
            generate_text(n + 2, 2),
        ]
        content_html = "".join(f"<p>{block}</p>" for block in blocks)
        return (
            n,
            f"<center>{generate_text(n + 3, 6)}</center><div>{content_html}</div>",
            "\n\n".join(blocks),
        )

    pages_df = make_df(
        spark, "page_id long, html string, truth string", map(make_page, range(300))
    )
    train_df = pages_df.filter("page_id < 250")
    test_df = pages_df.filter("page_id >= 250")
    correct_counts = {
        label_col: main_text.extract_main_text(
            test_df, main_text.fit_weights(train_df, label_col)
        )
        .filter("text = truth")
        .count()
        for label_col in (None, "truth")
    }
    assert correct_counts == {None: 0, "truth": 50}


def test_extracts_articles_when_semantic_tags_are_replaced_with_divs(
    spark, table, weights
):
    pages = {row["page_id"]: row["html"] for row in table("pages")}
    div_pages = [
        (n, None, re.sub("<(/?)(article|nav)>", r"<\1div>", page))
        for n, page in pages.items()
    ]
    extracted_df = main_text.extract_main_text(
        make_df(spark, TABLE_SCHEMAS["pages"], div_pages), weights
    )
    texts = collect_column_by_key(extracted_df, "text", "page_id")
    assert sum(
        texts[n] == extract_article_text(page) for n, page in pages.items()
    ) > 0.97 * len(pages)


def test_page_texts_query_returns_article_text(spark, data_dir, table):
    pages = [(row, extract_article_text(row.pop("html"))) for row in table("pages")]
    expected = ({**row, "text": text, "n_chars": len(text)} for row, text in pages)
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
