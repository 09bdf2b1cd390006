"""Tests for main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from landfall.llm import queries
from landfall.llm.html_text import LineBlocks, extract_main_text
from landfall.sources.tables import local_table, read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

FIRST = " ".join(["The first paragraph goes on."] * 12)
SECOND = " ".join(["So does the second one."] * 12)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>No.</p><p>{SECOND}</p>"
EXPECTED = f"Title\n\n{FIRST}\n\nNo.\n\n{SECOND}"
MENU = "<ul>" + "<li><a href='/x'>A section of the site</a>" * 30 + "</ul>"

main_text = LineBlocks().main_text


def test_text_density_finds_content_without_semantic_markup():
    page = f"<div><div>Site name</div>{MENU}</div><div>{STORY}</div><div><div>All rights reserved.</div></div>"
    assert main_text(page) == EXPECTED


def test_excludes_adjacent_short_lines_and_nav_bars():
    nav_bar = " | ".join(["<a href=/x>Section</a>"] * 5)
    before = "".join(f"<p>{line}</p>" for line in ("Welcome", "Log in today"))
    assert (
        main_text(
            f"<div>{nav_bar}</div><div>{before}</div><div>{STORY}</div><div>{nav_bar}</div>"
        )
        == EXPECTED
    )


def test_prefers_main_content_over_teaser_in_article_tag():
    content = STORY.replace("Title", "<a href=/self>Title</a>")
    assert (
        main_text(
            f"<div>{content}</div><article><h3>Next</h3><p>Read this too.</p></article>"
        )
        == EXPECTED
    )


def test_extraction_resumes_after_low_density_gap():
    gap = "<div><div><div>Buy now</div></div></div>"
    assert (
        main_text(f"<div>{FIRST}</div>{gap}<div>{SECOND}</div>")
        == f"{FIRST}\n\n{SECOND}"
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</aside>",
        "<footer>{}</footer>",
        "<form><label>Name</label>{}<input></form>",
        '<div class="x cookie-notice"><div>{}</div>more</div>',
        '<div id="rightSidebar">{}</div>',
        "<SECTION ID=comments><article><p>{}</article></SECTION>",
        "<div style='display: none'>{}</div>",
        '<script>var end = "</p>{}";</script>',
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_long_boilerplate_at_any_position(wrapper, furniture):
    boilerplate = furniture.format("Words of no interest. " * 40)
    content = STORY.replace("<p>No.", f"{boilerplate}<p>No.")
    assert (
        main_text(
            f"<body class='has-sidebar'>{boilerplate}<{wrapper}>{content}</{wrapper}>{boilerplate}"
        )
        == EXPECTED
    )


@pytest.mark.parametrize(
    "wrapper", ["<form id=page>", "<div class='layout sidebar-left'>"]
)
def test_full_page_wrapper_is_not_treated_as_boilerplate(wrapper):
    assert (
        main_text(
            f"{wrapper}<nav>{MENU}</nav><div class=ad>{FIRST}</div><div>{STORY}</div>"
        )
        == EXPECTED
    )


@pytest.mark.parametrize(
    "before", ["", "<div>Skip intro</div>", f"<div class=cookie>{SECOND * 3}</div>"]
)
@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id=page><div>{}</div></form>",
        "<div class='page sidebar-left'><article>{}</article><div class=sidebar>About us</div></div>",
        "<article class='post comments-open'>{}</article>",
        "<form><div class=menu-closed><main>{}<form>Your name</form></main></div></form>",
    ],
)
def test_extracts_wrapped_content_regardless_of_surrounding_markup(before, wrapper):
    assert (
        main_text(
            f"<body>{before}{wrapper.format(STORY)}<div><div>All rights reserved.</div></div>"
        )
        == EXPECTED
    )


def test_prefers_short_content_over_sidebar_with_title():
    assert (
        main_text(
            f"<div class=sidebar>{STORY}</div><div><h1>Brief</h1><p>Yes.</p></div>"
        )
        == "Brief\n\nYes."
    )


@pytest.mark.parametrize(
    "rest",
    [
        "",
        "<form>Sign up</form>",
        f"<article></article><div class='ad wide'>{FIRST}</div>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(rest):
    assert main_text(f"<nav>{MENU}</nav><div class=ad>{FIRST}</div>{rest}") == ""


def test_keeps_short_final_paragraph_after_image():
    image = "<div><figure><img src=x></figure></div>"
    page = (
        f"<div>{STORY}{image}<p>The end.</p></div><div><div><p>Imprint</p></div></div>"
    )
    assert main_text(page) == f"{EXPECTED}\n\nThe end."


@pytest.mark.parametrize(
    "heading", ["Comments", "12 responses", "Reader comments (3)", "Leave a Reply"]
)
def test_removes_comment_sections_by_heading_unless_inside_article(heading):
    section = f"<section><h3>{heading}</h3><p>{SECOND}</p></section>"
    assert main_text(f"<div>{STORY}</div>{section}") == EXPECTED
    assert (
        main_text(f"<main>{section}<article>{STORY}</article>{section}</main>")
        == EXPECTED
    )
    assert (
        main_text(f"<article>{STORY}{section}</article>")
        == f"{EXPECTED}\n\n{heading}\n\n{SECOND}"
    )


def test_handles_deeply_nested_forms():
    assert main_text("<form>" * 100_000 + STORY) == EXPECTED


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><header><h1> A &amp;amp; B </h1></header><p>x<b>y</b>\n <a href=/ title='a>b'>z</a>&nbsp;&#233;"
    assert (
        main_text(page + "<br>1 < 2 &lt;p&gt;<br><br>next")
        == "A &amp; B\n\nxy z é 1 < 2 <p>\n\nnext"
    )


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a b='", "<!--", "<script>", "<div>", "</div>", "&#1", "9", "<!"],
)
def test_parses_malformed_markup_in_linear_time(piece):
    assert main_text(f"<p>{FIRST}&#" + piece * 100_000).startswith(FIRST)


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<p>word</p>" * 100_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "Hi"),
        (2, "u", "Hi"),
        (3, "u", MENU),
        (4, "u", long_page),
    ]
    pages = with_conflicting_columns(
        local_table(spark, rows, "page_id long, url string, html string")
    )
    texts = ["", "", "Hi", "Hi", "", "\n\n".join(["word"] * 100_000)]
    expected = [(*row[:2], text) for row, text in zip(rows, texts, strict=True)]
    assert_same_rows(extract_main_text(pages).collect(), expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_query_extracts_each_sample_article(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page_id, url, page in read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir).collect(), expected)
