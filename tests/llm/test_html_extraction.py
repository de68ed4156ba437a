import math
import random
import re
import time
from html import unescape

import pytest
from pyspark.sql import functions as F

from flowtally.llm.html_extraction import (
    NodeCounts,
    composite_density,
    extract_main_text,
    main_text,
)
from flowtally.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import prose
from tests.support import assert_rows, get_test_data_dir, create_dataframe, rows

# All pages are synthetic test data.
RNG = random.Random(1)
PARAGRAPHS = [prose(RNG, n) for n in (60, 3, 90, 45)]
ARTICLE_HTML = "<h1>The title</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE_TEXT = "\n".join(["The title", *PARAGRAPHS])
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{prose(RNG, 200)}</p></div>" for n in range(5)
)

LAYOUTS = {
    "nothing but density": (
        f"<div><span>Site</span><ul>{NAV_LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div><b>More</b>"
        '<a href="/a">One story</a><a href="/b">Another</a></div></div>'
        '<div>© Site <a href="/c">Contact us</a></div>'
    ),
    "a table": f'<table><tr><td><a href="/">Home</a> | <a href="/n">News</a><td>{ARTICLE_HTML}</table>',
    "declared parts": (
        f"<header><h1>Site</h1><p>Motto</p></header><nav>{NAV_LINKS_HTML}</nav><div class=cookieBar>"
        f"{prose(RNG, 80)}</div><main><article>{ARTICLE_HTML}<aside>Tip</aside><form>Mail</form>"
        f"<ul>{NAV_LINKS_HTML}</ul></article><section id=comments>{COMMENTS_HTML}</section></main><footer>End"
    ),
    "undeclared notices and a longer discussion": (
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><p>{prose(RNG, 25)}</p></div><div>{ARTICLE_HTML}</div>"
        f"<div>{COMMENTS_HTML}</div><div>{prose(RNG, 30)}</div>"
    ),
    "replies as articles": f"<article>{ARTICLE_HTML}<article>{COMMENTS_HTML}</article></article>",
    "a title and a lead beside the text": (
        f"<ul>{NAV_LINKS_HTML}</ul><div><h1>The title</h1><p>{PARAGRAPHS[0]}</p><div>"
        + "".join(f"<p>{text}</p>" for text in PARAGRAPHS[1:])
    ),
    "sections": "<main><h1>The title</h1>"
    + "".join(f"<section><p>{text}</p></section>" for text in PARAGRAPHS),
    "loose text under a second-level title, beside the site's name": (
        f'<div><h1><a href="/">Site</a></h1><ul>{NAV_LINKS_HTML}</ul></div><div><h2>The title</h2>'
        f"{'<br><br>'.join(PARAGRAPHS)}</div><div><p>{prose(RNG, 40)}</p></div>"
    ),
    "a notice built like the text": f"<div><p>{prose(RNG, 70)}</p></div><div>{ARTICLE_HTML}</div>",
    "a wrapped text under a second-level title, and a longer discussion": (
        f"<div><h2>The title</h2><div>{ARTICLE_HTML.partition('</h1>')[2]}</div></div>"
        f"<div><h2>Five opinions</h2>{COMMENTS_HTML}</div>"
    ),
    "wrappers": f'<form><div class="has-sidebar"><nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}</div></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(f"<html><head><title>T</title></head><body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


def test_keeps_second_block_above_density_threshold():
    page = f"<div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul>See also</div><div>{ARTICLE_HTML}</div>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}"


def test_interview_in_article_is_not_treated_as_comments():
    interview_html = "".join(
        f"<div><b>Question</b><p>{text}</p></div>" for text in PARAGRAPHS
    )
    interview_text = "".join(f"\nQuestion\n{text}" for text in PARAGRAPHS)
    page = (
        f"<ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}<div>{interview_html}</div></div>"
    )
    assert main_text(page) == ARTICLE_TEXT + interview_text


def test_composite_density_matches_formula():
    log_base = math.log(100 / 80 * 20 + 300 / 1000 * 100 + math.e)
    density = composite_density(
        NodeCounts(100, 4, 20, 2), NodeCounts(1000, 50, 300, 20)
    )
    assert density == pytest.approx(100 / 4 * math.log(100 / 20 * 4 / 2, log_base))


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a &amp;amp;\n\tb&#233;&nbsp;<i>c</i>d <p><b>e<br><p>f",
            "a &amp; bé cd\ne\nf",
        ),
        ('<p>a<script>x="</p><p>b"</script><!-- c --><span hidden>d</span>e', "ae"),
        ('<p>see <a href="/x">this link</a> too</p><p class="cut', "see this link too"),
        (
            "<article><header><h1>a</h1></header><ul><li>b<li>c</ul></article>",
            "a\nb\nc",
        ),
        ("<![bogus]></div>plain 1 < 2 &amp", "plain 1 < 2 &"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
    ],
)
def test_parses_markup_like_a_browser(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "html",
    [
        "<div><h1>word</h1>" * 30_000,
        "<li><ul>" + "<span>" * 30_000 + "<li>word</li>" * 30_000,
    ],
    ids=["titles", "list items"],
)
def test_deeply_nested_unclosed_tags_do_not_take_quadratic_time(html):
    start_time = time.process_time()
    assert set(main_text(html).split("\n")) == {"word"}
    assert time.process_time() - start_time < 10


def test_returns_one_result_per_edge_case_row(spark):
    nested_html = "<div>" * 5000 + "deep"
    long_html = "<p>many words" * 20_000
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (1, "u", "", ""),
        (2, "u", nested_html, "deep"),
    ]
    cases.append((3, "u", long_html, "\n".join(["many words"] * 20_000)))
    pages = create_dataframe(spark, [case[:3] for case in cases], SCHEMAS["pages"])
    actual = extract_main_text(pages.withColumn("text", F.lit("clash")))
    assert_rows(actual, [(page_id, url, text) for page_id, url, _, text in cases])


def test_extracts_article_from_every_corpus_page(spark):
    pages = read_table(spark, get_test_data_dir("sf0.01"), "pages")
    expected = []
    for page_id, url, html in rows(pages):
        article = html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>?", article)
        )
        expected.append((page_id, url, "\n".join(filter(None, blocks))))
    assert_rows(extract_main_text(pages), expected)
