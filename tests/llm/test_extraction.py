"""Tests for main text extraction, using synthetic HTML pages with different layouts."""

import random

import numpy as np
import pytest

from airledger.llm.extraction import (
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
    two_means_threshold,
)
from tests.support import collect_tuples

FIRST_PARAGRAPH = " ".join(["The harbour was dredged again this spring."] * 6)
SECOND_PARAGRAPH = " ".join(["Larger ferries can now call twice a day."] * 4)
ARTICLE_HTML = f"<h1>Harbour news</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><h2>Next</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = f"Harbour news\n{FIRST_PARAGRAPH}\nYes.\nNext\n{SECOND_PARAGRAPH}\nEnd."
COMMENTS_HTML = "<p>" + "Readers had a great deal more to say about it. " * 30 + "</p>"
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main>
        <aside>{COMMENTS_HTML}</aside><footer>&copy; Site</footer></body></html>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice">{COMMENTS_HTML}</div>
        <div class="page with-sidebar"><div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy now</div>
        <form><label>Your name</label><button>Send</button></form></div>
        <div id="sidebar">{COMMENTS_HTML}</div></div><div role="contentinfo">Imprint</div>""",
    "unnamed": f"""<div><div>Site</div>{MENU_HTML}</div><div class="a"><div class="b">{ARTICLE_HTML}</div>
        <div class="c"><h3>More</h3>{MENU_HTML}<p>We are a small paper.</p></div></div>
        <div class="d">All rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td class=x>{ARTICLE_HTML}<tr class=y><td>Imprint</table>",
    "flat": f"<p>Log in</p>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>Imprint</p>",
    "sections": f"""{MENU_HTML}<div><h1>Harbour news</h1><section><p>{FIRST_PARAGRAPH}<p>Yes.</section>
        <section><h2>Next</h2><p>{SECOND_PARAGRAPH}<p>End.</section></div>{MENU_HTML}""",
    "unnamed comments": f"<div><article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML * 3}</div></div>",
    "in a form": f"<form><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
    "cut off": f"<nav>{MENU_HTML}</nav><article><b>{ARTICLE_HTML.replace('</p>', '')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_including_short_blocks(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("story_heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "teaser_heading", ["", "<h1>Also today</h1>", "<h2>Also today</h2>"]
)
def test_teaser_in_article_element_does_not_replace_main_text(
    story_heading, teaser_heading
):
    story = ARTICLE_HTML.replace("h1", story_heading)
    teaser = f"<article>{teaser_heading}<p>{'The market moves to the square. ' * 6}</p></article>"
    for html in (
        f"<div>{story}</div>{teaser}",
        f"{teaser}<div>{story}</div>",
        story + teaser,
    ):
        assert ARTICLE_TEXT in extract_page_text(f"{MENU_HTML}<main>{html}</main>")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a&amp;b &lt;i&gt;&#233;&#x1F600;\n\t c&nbsp;d </p>", "a&b <i>é😀 c d"),
        (
            '<p>un<em>broken</em> <a href="x">link</a><!-- note -->.</p>',
            "unbroken link.",
        ),
        (
            '<p>a<script>x = "</p>"</script><span hidden>h</span><i class="ad">x</i> b</p>',
            "a b",
        ),
        (
            "<article><header><h1>Title</h1></header>1<br>2<ul><li>3<li>4",
            "Title\n1\n2\n3\n4",
        ),
        ("<div><b><p>stray</b> end</span> tags</div>", "stray end tags"),
        ("<![if x]><p>odd<![bad]> marks</p>", "odd marks"),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\N{REPLACEMENT CHARACTER}"),
        ("no markup at all", "no markup at all"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{MENU_HTML}</nav><footer>Imprint</footer>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_parses_html_like_a_browser(html, text):
    assert extract_page_text(html) == text


def test_fuzzed_html_yields_trimmed_non_empty_blocks():
    rng = random.Random(1)
    tags = "<p> </p> <div> </div> <li> <td> <tr> <b> </b> <a </a> <br/> <svg> </svg> <main>"
    malformed_tokens = "<! <![ <!-- &# &#99999999999; < > word \x00"
    fragments = [*tags.split(), *malformed_tokens.split(), " href=x>", " "]
    for _ in range(3_000):
        text = extract_page_text("".join(rng.choices(fragments, k=25)))
        assert not text or all(
            line and line == line.strip() for line in text.split("\n")
        )


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 3.0), 1.0) == pytest.approx([3, 3])
    impulse_response = gaussian_smooth(np.eye(13)[6], 1.0)
    assert impulse_response[5:8] == pytest.approx([0.242, 0.399, 0.242], abs=1e-3)
    assert two_means_threshold(np.array([0.1, 5.0, 0.3, 4.0, 6.0])) == 4.0
    assert two_means_threshold(np.array([5.0, 4.0, 6.0])) == 4.0


def test_extract_main_text_returns_one_row_per_input_row(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}</p>" * 5_000
    rows = [(1, "a", LAYOUTS["named"])] * 2
    rows += [(None, None, None), (2, "b", ""), (3, "c", long_page)]
    pages_df = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert collect_tuples(extract_main_text(pages_df.selectExpr("*", "1 AS text"))) == [
        (None, None, ""),
        *[(1, "a", ARTICLE_TEXT)] * 2,
        (2, "b", ""),
        (3, "c", "\n".join([FIRST_PARAGRAPH] * 5_000)),
    ]
