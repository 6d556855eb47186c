"""Tests for article extraction on synthetic HTML pages."""

from __future__ import annotations

import html
import re

import pytest

from apolaris.llm.extraction import extract_articles, extract_host, page_articles
from apolaris.llm.tables import read_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, shared_data_dir

SCHEMA = "page_id long, url string, html string"

PAGE_WITH_BOILERPLATE = """<!DOCTYPE html><html lang="en-GB"><head><title>Title</title><style>p {}</style></head>
<body class="has-sidebar"><div id="cookieNotice"><p>We use cookies, and a great many of them.</p></div>
<header><h1>Site name</h1></header><nav><a href="/">Home</a></nav>
<div class="wrap with-sidebar"><main><article class="post post-17 tag-social">
  <header><h1>The  <em>head</em>line</h1></header>
  <p>First &amp; <a href="x">fore</a>most,\n caf&eacute;&nbsp;&#x1F600;<script>write("<p>no</p>")</script></p>
  <div class="ad-slot">Buy things</div><!-- <p>remark</p> -->
  <ul><li>One<li>Two<br>lines</ul>
  <ul><li><a href="1">Next</a><li><a href="2">Previous</a><li><a href="3">Up</a></ul>
  <p hidden>Unseen</p><form><label>Mail</label><input><button>Go</button></form>
  <blockquote><p>1 &lt; 2</blockquote>
  <section id="comments"><article><p>A reader who has far more to say than the article ever had.</p></article></section>
  <footer>Filed under</footer>
</article></main><aside><p>Beside the point</p></aside></div><footer>&copy; Site</footer>"""

PAGES = {
    PAGE_WITH_BOILERPLATE: "The headline\n\nFirst & foremost, café 😀\n\nOne\n\nTwo lines\n\n1 < 2",
    None: "",
    "": "",
    "just text & more": "just text & more",
    "<nav>Only a menu</nav><footer>and a footer</footer>": "",
    "<div><p><b>never closed<p>second</i></span></p><p>cut off <a href='x": "never closed\n\nsecond\n\ncut off",
    "<form><div class='menu'>Menu</div><div class='story'><p>Wrapped whole</p></div></form>": "Wrapped whole",
    "<table><tr><td class=nav>Menu<td><p>In a cell<p>of a table</table>": "In a cell\n\nof a table",
    "<div>Site</div><div><p>Among nameless boxes<p>the fullest</div><div>Small print</div>": (
        "Among nameless boxes\n\nthe fullest"
    ),
    "<div class=story>Begun here</div><div class=x>Buy</div><div class=story>ended</div>": "Begun here\n\nended",
    "<b>Site<main><header><h1>Own title</h1></header><p>first</p></b><p>second</main>": "Own title\n\nfirst\n\nsecond",
    "<p hidden>unseen<p>in one <noscript><div>no</div></noscript>piece": "in one piece",
    "<p>odd <![what[ section ]]>markup<svg><title>icon</title></svg></p><!-- open": "odd markup",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p>many</p>" * 50_000: "\n\n".join(["many"] * 50_000),
}


def make_two_column_page(page_id: int, article: str) -> str:
    return f'<div class="box{page_id} left"><p>{article}</p></div><div class="right"><p>A teaser of middling length</div>'


def test_extracts_varied_markup_without_host_consensus(spark):
    rows = [(i, None, markup) for i, markup in enumerate(PAGES)]
    pages_df = spark.createDataFrame([*rows, rows[0], (None, None, "no id")], SCHEMA)
    result_df = extract_articles(with_conflicting_columns(pages_df))
    expected = [(i, text, len(text), False) for i, text in enumerate(PAGES.values())]
    assert_rows(
        result_df.select("page_id", "text", "n_chars", "by_consensus"),
        [*expected, expected[0]],
    )
    assert_rows(result_df.select("declared_language").distinct(), [(None,), ("en-GB",)])


def test_merges_article_split_across_sibling_containers(spark):
    part_one = "<p>Part one</p>"
    part_two = "<p>Part two, the longer</p>"
    advert = "<div class=ad>Buy</div>"
    mergeable_pages = [
        f"<div class=wrap><div class=text>{part_one}</div>{advert}<div class=text>{part_two}</div></div>",
        f"<div class=wrap><div class=text>{part_one}</div><img src=x><div class=text>{part_two}</div></div>",
        f"<div class=wrap><div>{part_one}</div>{advert}<div>{part_two}</div><div>Print</div></div>",
        f"<article>{part_one}</article>{advert}<article>{part_two}</article>",
    ]
    menu = "<a href=1>Next</a><a href=2>Previous</a><a href=3>Up</a>"
    unmergeable_pages = [
        f"<div class=wrap><div class=text>{part_one}</div></div><div class=wrap><div class=text>{part_two}</div></div>",
        f"<div class=wrap><div class=text>{menu}</div><div class=text>{part_two}</div></div>",
        f"<div class=row><div class=col-md-4>{part_one}</div><div class=col-md-8>{part_two}</div></div>",
    ]
    cases = [(page, "Part one\n\nPart two, the longer") for page in mergeable_pages]
    cases += [(page, "Part two, the longer") for page in unmergeable_pages]
    rows = [
        (i, url, *case)
        for i, case in enumerate(cases)
        for url in [None, *[f"http://{i}.example"] * 3]
    ]
    result_df = extract_articles(
        spark.createDataFrame([row[:3] for row in rows], SCHEMA)
    )
    assert_rows(
        result_df.select("page_id", "text", "by_consensus"),
        [(i, text, bool(url)) for i, url, _, text in rows],
    )


def test_host_consensus_overrides_page_level_heuristic(crowded_spark):
    articles = {
        i: f"Article {i} goes on for rather longer than the teaser beside it"
        for i in range(90)
    }
    articles |= {90: "Brief", 91: ""}
    rows = [
        (i, f"https://News.example/{i}", make_two_column_page(i, text))
        for i, text in articles.items()
    ]
    rows += [
        (i, "http://news.example:80/", f"<section>Template {i}</section>")
        for i in range(100, 120)
    ]
    rows += [
        (200, "http://news.example/", "<main>Unlike the rest"),
        (201, "http://b.example", make_two_column_page(0, "Brief")),
    ]

    expected = [(i, text, True) for i, text in articles.items()]
    expected += [(i, f"Template {i}", True) for i in range(100, 120)]
    expected += [
        (200, "Unlike the rest", False),
        (201, "A teaser of middling length", False),
    ]
    result_df = extract_articles(crowded_spark.createDataFrame(rows, SCHEMA))
    assert_rows(result_df.select("page_id", "text", "by_consensus"), expected)


def test_minority_template_does_not_use_majority_template_path(spark):
    flat_rows = [(i, "http://a.example", f"<div><p>Text {i}</div>") for i in range(16)]
    nested_rows = [
        (i, "http://a.example", f"<div><p>Aside<article>Text {i}</article></div>")
        for i in range(16, 20)
    ]
    result_df = extract_articles(spark.createDataFrame(flat_rows + nested_rows, SCHEMA))
    assert_rows(
        result_df.select("page_id", "text", "by_consensus"),
        [(i, f"Text {i}", True) for i in range(20)],
    )


def test_extracts_articles_from_shared_pages(spark):
    expected = []
    for page_id, url, markup in read_table(
        spark, shared_data_dir("sf0.01"), "pages"
    ).collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        expected.append((page_id, url, "\n\n".join(filter(None, texts))))
    assert_rows(
        page_articles(spark, shared_data_dir("sf0.01")).select(
            "page_id", "url", "text"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("url", "host"),
    [
        ("HTTP://me@A.Example.:8080/x@y", "a.example"),
        ("//b.example?q=http://c", "b.example"),
        ("not one", None),
    ],
)
def test_extracts_host_from_url(spark, url, host):
    assert (
        spark.sql("SELECT :url AS url", {"url": url})
        .select(extract_host("url"))
        .first()[0]
        == host
    )


def test_empty_input_returns_no_articles(spark):
    assert extract_articles(spark.createDataFrame([], SCHEMA)).collect() == []
