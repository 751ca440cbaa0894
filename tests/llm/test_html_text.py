"""Tests for extracting the main text from HTML. The pages in this file are synthetic."""

import html
import re

import pytest

from tests.llm.support import as_multiset
from txnrisk.llm import queries
from txnrisk.llm.html_text import extract_main_text, main_text

ONE = "The river rose overnight, and by morning the lower town was cut off. Boats, some borrowed, went out at six."
SECOND_PARAGRAPH = "Officials said the bridge held. Schools stay shut until Monday, and the market, as last year, moves uphill."
LINKS = "".join(
    f'<li><a href="/{i}">Another story that you may like, number {i}.</a>'
    for i in range(20)
)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<div id=a><ul>{LINKS}</ul></div><div id=b><p>{ONE}<p>{SECOND_PARAGRAPH}</div><div id=c>© Us</div>",
            f"{ONE} {SECOND_PARAGRAPH}",
        ),
        (
            f"<table><tr><td><ul>{LINKS}</ul><td class=x>{ONE}<br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
            f"{ONE} {SECOND_PARAGRAPH}",
        ),
        (
            f"<div><h2>Flood</h2><p>{ONE}</p><ul><li>Boats<li>Sand</ul></div><p>Log in",
            f"Flood {ONE} Boats Sand",
        ),
        (
            f"<article><header><h1>Hi</h1></header><p>Short.</p></article><div id=comments><p>{ONE}<p>{SECOND_PARAGRAPH}",
            "Hi Short.",
        ),
        (
            f"<div class=c1><h1>Hi</h1><p>{ONE}</div><div class=c2><p>{SECOND_PARAGRAPH}</div>",
            f"Hi {ONE}",
        ),
        (
            f"<div class=has-sidebar><p>{ONE}</p><div class=adSlot>{SECOND_PARAGRAPH}</div><form><p>{SECOND_PARAGRAPH}</form></div>",
            ONE,
        ),
        (
            f"<form id=page><nav>Home</nav><div><p>{ONE}<p>{SECOND_PARAGRAPH}</div><footer>{ONE}</footer></form>",
            f"{ONE} {SECOND_PARAGRAPH}",
        ),
        (
            f'<p>{ONE}<script>x="</p>"</script><style>p{{}}</style><!-- <p>no --><p hidden>{SECOND_PARAGRAPH}',
            ONE,
        ),
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600;\n\t c<b>d</b><a href=x>e</a></i></div>",
            "a&b <i> é😀 cde",
        ),
        ("just text, 1 < 2 <![odd]>", "just text, 1 < 2"),
        (f"<title>Only</title><nav>{LINKS}</nav><footer>{ONE}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<P title='a>b'>cut &#" + "9" * 5000 + ";" + "<a " * 200_000, "cut \ufffd"),
    ],
    ids="unnamed table headings comments coded adverts wrapped unseen references plain furniture deep broken".split(),
)
def test_extracts_main_text_across_layouts(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<nav>Home</nav><div class=sidebar-left><article><h1>Hi</h1><p>{ONE}</article><aside>{SECOND_PARAGRAPH}",
            f"Hi {ONE}",
        ),
        (
            f"<div><h1>Hi</h1><p>{ONE}</div><aside><article><h1>Also</h1><p>{SECOND_PARAGRAPH}</article></aside>",
            f"Hi {ONE}",
        ),
        (
            f"<article><p>{ONE}</p><form action=/search/><p>{SECOND_PARAGRAPH}</form></article>",
            ONE,
        ),
        (
            "<p>a <span hidden>x <span>y</span> z</span>b <i style='Visibility: hidden'>x</i><img hidden>c",
            "a b c",
        ),
        ("<p>a <b hidden>never closed<p>b", "a b"),
        ("<article>a</p>b</br>c</article>", "a b c"),
    ],
    ids="column teaser unquoted hidden unclosed stray".split(),
)
def test_handles_misleading_markup(page, expected):
    assert main_text(page) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>a"),
        (2, "u", "<p>a"),
        (3, "v", f"<p>{ONE}" * 20_000),
    ]
    pages_df = spark.createDataFrame(
        [(*row, "x") for row in rows],
        "page_id long, url string, html string, text string",
    )
    texts = ["", "", "a", "a", " ".join([ONE] * 20_000)]
    expected = [(*row[:2], text) for row, text in zip(rows, texts, strict=True)]
    assert as_multiset(extract_main_text(pages_df).collect()) == as_multiset(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in queries.read(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert as_multiset(queries.page_texts(spark, sample_dir).collect()) == as_multiset(
        expected
    )
