"""Tests for main-text extraction on synthetic HTML pages with known article content."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.main_text import extract_main_text, extract_article
from cohortlens.llm.queries import page_main_texts
from tests.llm.corpora import (
    collect_sorted_by_id,
    has_own_columns,
    generate_text,
    read_sorted_table,
    with_clashing_columns,
)


def make_sentence(seed: int, n_words: int) -> str:
    return " ".join(generate_text(seed, n_words).split())


BLOCKS = [
    "A headline",
    make_sentence(1, 90),
    "Short.",
    "A subheading",
    make_sentence(2, 60),
    "one",
    "two",
    "A quote",
    "The end",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "<p>{}<p>{}</p><h2 id=cookies>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><blockquote>{}</blockquote><p>{}</p>".format(
    *BLOCKS[1:]
)
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{n}'>{make_sentence(n, 9)}</a></li>" for n in range(20, 40)
    )
    + "</ul>"
)
NOTICE = f"<p>{make_sentence(3, 35)}</p>"
READER_COMMENTS = "".join(
    f"<div class='x{n}'><b>Reader</b><p>{make_sentence(n, 70)}</p></div>"
    for n in range(10, 16)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{HEADLINE}<p>By me</p>"
    f"</header>{BODY}<aside>{NOTICE}</aside>{LINKS}<form>{NOTICE}</form><footer>{NOTICE}</footer></article>"
    f"<section>{READER_COMMENTS}</section></main>{NOTICE}",
    "named divs": f"<div id=cookieBar>{NOTICE}</div><div class='page has-sidebar'><div class=post>{HEADLINE}"
    f"<div class=text>{BODY}<div class=ad-slot>{NOTICE}</div></div><div id=comments>{READER_COMMENTS}</div></div></div>",
    "nameless divs": f"<div class=a>{LINKS}</div><div class=b>{NOTICE}</div><div class=c><div class=d>{HEADLINE}{BODY}"
    f"</div><div class=e>{NOTICE}{LINKS}</div><div class=f>{READER_COMMENTS}</div></div><div class=g>{NOTICE}</div>",
    "table": f"<table><tr><td colspan=2>{LINKS}<tr><td class=l>{NOTICE}{LINKS}<td class=m>{HEADLINE}{BODY}"
    f"<tr><td class=z>{make_sentence(4, 12)}</table>",
    "one form": f"<form><div class=sidebar-layout><nav>{LINKS}</nav><div>{HEADLINE}{BODY}</div></div></form>",
    "flat": f"<div>{LINKS}</div>{HEADLINE}{BODY}<div>{make_sentence(4, 12)}</div><p hidden>{make_sentence(5, 50)}</p>",
    "teasers": f"<article>{HEADLINE}{BODY}</article><div>{f'<article><h3>Next</h3>{NOTICE}</article>' * 6}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x = '<p>a, b.</p>'</script>"
    assert (
        extract_article(
            f"{head}<body class=nav-open><!-- <p>old</p> -->{LAYOUTS[layout]}"
        ).split("\n\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a>{LINKS}</div><div class=b>{NOTICE}</div><div class=c>{BODY * 3}</div><div>Imprint</div>",
        f"<div class=w><div class=c>{BODY * 3}</div><div class=f>{READER_COMMENTS * 3}</div></div>",
        f"<div class=a>{LINKS}</div><div class=c>{f'<section>{BODY}</section>' * 3}</div><div>Imprint</div>",
        f"<form><nav>{LINKS}</nav><div>{BODY * 3}</div><ol class=commentlist><li>{NOTICE * 30}</ol></form>",
    ],
    ids=["notice", "comments", "sections", "one form"],
)
def test_ratio_heuristics_find_article_without_headline_or_semantic_tags(page):
    assert extract_article(page).split("\n\n") == BLOCKS[1:] * 3


@pytest.mark.parametrize("inner", ["{}", "<div class=text>{}</div>"])
@pytest.mark.parametrize(
    "outer",
    [
        "<main>{}{}</main>",
        "<div id=c>{}{}</div>",
        "<main>{}<div>{}</div></main>",
        "{}{}",
    ],
)
def test_keeps_short_siblings_of_long_section(outer, inner):
    seeds = {"intro": range(2), "history": range(2, 14), "outlook": [14]}
    bodies = {
        name: "".join(f"<p>{make_sentence(seed, 60)}</p>" for seed in section_seeds)
        for name, section_seeds in seeds.items()
    }
    sections = "".join(
        f"<section id={name}>{inner.format(body)}</section>"
        for name, body in bodies.items()
    )
    page = f"<div>{LINKS}</div>{outer.format(HEADLINE, f'{sections}<section id=comments>{READER_COMMENTS}</section>')}"
    expected = [BLOCKS[0], *(make_sentence(seed, 60) for seed in range(15))]
    assert (
        extract_article(f"{page}<div class=g>{NOTICE}</div>").split("\n\n") == expected
    )


def test_extracts_paragraphs_from_plain_divs():
    paragraphs = [make_sentence(seed, 30) for seed in range(8)]
    page = f"<div class=b>{NOTICE}</div><div class=c>{''.join(f'<div>{text}</div>' for text in paragraphs)}</div>"
    assert extract_article(page).split("\n\n") == paragraphs


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a&amp;b\n\t&lt;i&gt;&#233;&#x1F600; &amp;amp; un<b>bro</b>ken </p>",
            "a&b <i>é😀 &amp; unbroken",
        ),
        ("<p><b>one<br>line<br> <br>two<p>three</i></div>", "one line\n\ntwo\n\nthree"),
        (
            "<p>Some words, and <a href=x>a link</a>.<p><a href=y>A link</a>",
            "Some words, and a link.\n\nA link",
        ),
        (
            "<p>Text<span class=ad>Buy</span><button>Share</button> goes on<![if x]>.",
            "Text goes on.",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (f"<nav>{LINKS}</nav><footer>{NOTICE}</footer>", ""),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=range(7),
)
def test_converts_markup_to_text(markup, text):
    assert extract_article(markup) == text


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> </tr> <a> <h1> <article> <svg> <div hidden> </div> <div "
            "role=main> <nav> <![ <!-- <script> < > & &#0; text. <br> </>".split()
        )
    )
)
def test_malformed_markup_never_raises(parts):
    text = extract_article(" ".join(parts))
    assert text == text.strip() and "  " not in text


def test_handles_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{BLOCKS[1]}' * 5000}</article>"
    rows = [(None, None), (1, ""), (2, long_page), (3, "<p>twice"), (3, "<p>twice")]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id int, html string").selectExpr(
            "*", "0 AS text"
        )
    )
    extracted = collect_sorted_by_id(extract_main_text(pages_df), "page_id")
    assert [row["text"] for row in extracted] == [
        "",
        "",
        "\n\n".join([BLOCKS[1]] * 5000),
        "twice",
        "twice",
    ]
    assert all(map(has_own_columns, extracted))
    assert extract_main_text(pages_df.filter("page_id < 0")).collect() == []


def test_page_main_texts_on_sample_data(spark, large_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = map(
        extract_expected_text, read_sorted_table(large_dir, "pages")["html"].to_pylist()
    )
    rows = collect_sorted_by_id(page_main_texts(spark, large_dir), "page_id")
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (text, len(text)) for text in expected
    ]
