import pyarrow as pa
import pytest

from plantroom.llm.extraction import find_consensus_paths, extract_text
from plantroom.llm.html_page import Page
from tests.llm.corpus import (
    to_multiset,
    make_df,
    generate_text,
    with_conflicting_columns,
)

TYPES = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}

HTML_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style>
<script>var t="</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home<li><a href="/a>b">More</a></ul></nav>
<div id="cookie-notice">We use a great many cookies on this site, far more than there are words in the article.</div>
<!-- <p>ad</p> --><main><article><header><h1>Head&shy;line</h1></header>
<p><b>One &amp;amp;   two<br>three<p>un<i>broken</i>
<div class="ad">Buy</div><aside>See also</aside><form><label>Mail<input></label></form><p hidden>no<p>1 < 2 &#x41;
<section class="comments"><article><p>First!</p></article></section></article></main><footer>&copy; us"""


def make_templated_page(post_id, article, sidebar):
    return f'<div class="wrap"><div class="story post-{post_id}"><p>{article}</div><div class="c2"><p>{sidebar}</div></div>'


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (HTML_WITH_BOILERPLATE, "Head­line One &amp; two three unbroken 1 < 2 A"),
        ("just text", "just text"),
        (
            "<div><a>Home</a> | <a>News</a> | <a>Shop</a></div><p>Read <a>this</a>",
            "Read this",
        ),
        (
            "<div class=a><h1>Title</h1>story</div><div class=b>"
            + "<div class=c>my view</div>" * 4,
            "Title story",
        ),
        (
            "<div><section><p>first half</section><section><p>other half</section></div>",
            "first half other half",
        ),
        (
            "<form><h1>A form</h1><p>around the whole page</form>",
            "A form around the whole page",
        ),
        (
            "<table><tr><td class=menu>Menu<td>cell one<ul><li class=ad>x<li>item</ul></table>",
            "cell one item",
        ),
        ("<ARTICLE><P>cut <svg/>off<a href='", "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only furniture</nav><script>open", ""),
    ],
    ids=[
        "furniture",
        "bare",
        "menu",
        "comments",
        "sections",
        "wrapper",
        "unclosed",
        "cut off",
        "deep",
        "no prose",
    ],
)
def test_extracts_main_content_from_single_page(html, text):
    page = Page(html)
    assert (page.text_at(page.best_path()) or "") == text


def test_host_consensus_corrects_misleading_page_and_handles_edge_cases(spark):
    misleading_html = make_templated_page(77, "A short note.", generate_text(0, 80))
    long_article = generate_text(1, 60_000)
    cases = [
        *(
            (
                f"https://WWW.example.org:8080/{i}",
                make_templated_page(i, generate_text(i, 50), "x"),
                generate_text(i, 50),
            )
            for i in range(9)
        ),
        ("http://example.org/note", misleading_html, "A short note."),
        ("http://example.org/note", misleading_html, "A short note."),
        ("http://example.org/blank", make_templated_page(5, "", "column"), ""),
        (
            "http://example.org/long",
            make_templated_page(6, long_article, "x"),
            long_article,
        ),
        (
            "http://example.org/other",
            "<article>Another template</article>",
            "Another template",
        ),
        ("http://example.org/null", None, ""),
        ("http://alone.example.org/", misleading_html, generate_text(0, 80)),
        (None, "<p>no address", "no address"),
        ("not a url", "", ""),
    ]
    pages = with_conflicting_columns(
        make_df(spark, [(None, url, html) for url, html, _ in cases], **TYPES)
    )
    # The sidebar gets 3 of the 14 votes, just enough to qualify as the second consensus path.
    expected_paths = ["body/div.wrap/div.post-#.story", "body/div.wrap/div.c#"]
    assert find_consensus_paths(pages).collect() == [("example.org", expected_paths)]
    extracted = extract_text(pages)
    assert extracted.columns == [*pages.columns, "text"]
    assert to_multiset(extracted.select("url", "host", "text")) == to_multiset(
        (url, "mine", text) for url, _, text in cases
    )


def test_tied_consensus_paths_are_returned_alphabetically(spark):
    rows = [
        (1, "//example.org", f"<{tag}>some text") for tag in ("section", "main") * 2
    ]
    assert find_consensus_paths(make_df(spark, rows, **TYPES)).first().paths == [
        "body/main",
        "body/section",
    ]


def test_empty_input_returns_no_rows(spark):
    assert not extract_text(make_df(spark, [], **TYPES)).collect()
