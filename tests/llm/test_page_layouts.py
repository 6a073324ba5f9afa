"""Test main text extraction on the same article in common site layouts. All pages are synthetic."""

import pytest

from riskloom.llm import main_text, queries
from tests.llm.support import generate_text
from tests.support import collect_column_by_key, make_df

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 200)
HEADLINE = "<h1>The headline</h1>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
STORY = HEADLINE + BODY
TEXT = f"The headline\n\n{FIRST}\n\n{SECOND}"
MASTHEAD = "<header><h1>Site name</h1></header>"
LINKS = "".join(f"<li><a href=/{n}>{generate_text(n, 12)}</a></li>" for n in range(20))

LAYOUTS = {
    "article beside other text in main": (
        f"<main><div>{generate_text(4, 30)}</div><article>{STORY}</article><div>{OTHER}</div></main>"
    ),
    "headline before the article in main": f"<main>{HEADLINE}<article>{BODY}</article></main>",
    "replies as inner articles": f"<article>{STORY}<article><p>{OTHER}</p></article></article>",
    "replies as later articles": f"<article>{STORY}</article><article><p>{OTHER}</p></article>",
    "body as an inner article": f"<article>{HEADLINE}<article>{BODY}</article></article>",
    "body marked by itemprop": f"<article>{HEADLINE}<div itemprop=articleBody>{BODY}</div>",
    "wrapper named after the sidebar": (
        f"{MASTHEAD}<div class=content-sidebar-wrap><article>{STORY}</article>"
        f"<div class=sidebar>{OTHER}</div></div>"
    ),
    "such a wrapper inside main": f"<main><div class='row sidebar-left'>{STORY}</div></main>",
    "whole page in a form": f"<form>{MASTHEAD}<div>{STORY}</div><footer>{OTHER}</footer></form>",
    "article that allows comments": f"<article class='post comments-open'>{STORY}</article>",
    "comments under a headline": f"<div>{STORY}</div><div id=comments><h1>Say</h1>{OTHER}</div>",
    "names in camel case": (
        f"<div class=cookieBar>{OTHER}</div><div>{STORY}</div><div id=userComments>{OTHER}</div>"
    ),
    "header of the story": f"<div><header class=entry-header>{STORY}</header></div>",
    "unnamed list of links": f"<div>{STORY}</div><div><ul>{LINKS}</ul></div>",
    "invisible text": f"<article>{STORY}<p style='visibility: hidden'>{OTHER}</p></article>",
    "hidden main": f"<div hidden><main>{OTHER}</main></div><div>{STORY}</div>",
}
CASES = {name: (page, TEXT) for name, page in LAYOUTS.items()} | {
    "links at both ends": (
        f"<p><a>See</a> {FIRST} <b><a>here</a></b></p>",
        f"See {FIRST} here",
    ),
    "nothing but a banner": (
        "<div class=banner><h1>Site name</h1><p>Daily news</p></div>",
        "",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark, data_dir):
    weights = main_text.fit_weights(queries.read_corpus_table(spark, data_dir, "pages"))
    pages_df = make_df(
        spark,
        "name string, html string",
        [(name, case[0]) for name, case in CASES.items()],
    )
    return collect_column_by_key(
        main_text.extract_main_text(pages_df, weights), "text", "name"
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_only_main_text(extracted, name):
    assert extracted[name] == CASES[name][1]
