"""Tests for HTML main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import queries
from reeltally.llm.html_text import BlockRules, with_main_text
from tests.support import collect_sorted

PROSE = " ".join(
    ["The river rose in the night, and by morning it was over the road to the mill."]
    * 3
)
OTHER_PROSE = " ".join(
    ["It is said that the miller had seen all of this before, and was not at home."] * 3
)
KEYWORDS = "cheap flights hotels insurance casino bonus crypto loans mortgage rates weather horoscope"
MENU = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'

main_text = BlockRules().main_text


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"{MENU}<p>{PROSE}</p><div>Short.</div><p>{OTHER_PROSE}</p>{MENU}",
            [PROSE, "Short.", OTHER_PROSE],
        ),
        (f"<p>{PROSE}</p>{MENU}<p>Short.</p>{MENU}", [PROSE]),
        (
            f"{MENU}<div>Log in</div><h1>Flood</h1><p>{PROSE}</p><p>End.</p><div>Print</div>",
            ["Flood", PROSE, "End."],
        ),
        (
            f"<div>{KEYWORDS}</div><div><p>{PROSE}</p></div><p>© {OTHER_PROSE[:90]}</p>",
            [PROSE],
        ),
        (
            f"<p>{PROSE}</p><div>So.</div><div>{OTHER_PROSE[:77]}</div><div>Top</div>{MENU}",
            [PROSE, "So.", OTHER_PROSE[:76]],
        ),
        (
            f'<p>{PROSE} <a href="x">More</a></p><p><a href="x">{OTHER_PROSE}</a></p>',
            [f"{PROSE} More"],
        ),
        (f"{MENU}<p>Only this.</p>", ["Only this."]),
        (MENU, []),
    ],
)
def test_blocks_without_semantic_markup_are_classified_by_text_and_neighbours(
    page, expected
):
    assert main_text(page) == "\n".join(expected)


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<header><p>{}</header>",
        "<footer>{}</footer>",
        "<aside><article>{}</article></aside>",
        "<form>{}</form>",
        '<div class="cookie-notice">{}</div>',
        '<section id="comments"><p>{}</p></section>',
        '<div class="x AD_slot2">{}</div>',
        '<div role="navigation">{}</div>',
        "<script>'</p>{}'</script>",
        "<style>{}</style>",
        "<!-- <p>{} -->",
        "<p hidden>{}</p>",
        '<div style="display: none"><p>{}</p></div>',
        "<noscript><p>{}</p></noscript>",
        "<select><option>{}</select>",
        '<span class="advert">{}</span>',
        '<div class="cookieBanner">{}</div>',
        '<ol id="readerComments"><li>{}</ol>',
    ],
)
@pytest.mark.parametrize("frame", ["{}", "<article>{}</article>"])
def test_removes_boilerplate_elements_even_if_they_contain_prose(furniture, frame):
    assert (
        main_text(
            frame.format(f"<p>{PROSE}</p>{furniture.format(OTHER_PROSE)}<p>{PROSE}</p>")
        )
        == f"{PROSE}\n{PROSE}"
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<p>{OTHER_PROSE}</p><article><p>A.<div class=ad>x</div><p>{KEYWORDS}<p>© B.</article>",
            ["A.", KEYWORDS, "© B."],
        ),
        (
            "<article><header><h1>Flood</h1><p>By Ann</p></header><p>Text.</article>",
            ["Flood", "Text."],
        ),
        (f"<form><nav>x</nav><main><p>{PROSE}</p></main></form>", [PROSE]),
        (
            f'<body class="sidebar"><div class="sidebar-left"><h1>Flood</h1><p>{PROSE}</div>',
            ["Flood", PROSE],
        ),
        (f'<div class="entry-content">Text.</div><div>{OTHER_PROSE}</div>', ["Text."]),
        (
            f'<div class="postBody hasComments">Text.</div><div>{OTHER_PROSE}</div>',
            ["Text."],
        ),
        (
            "<article>a&amp;b &lt;i&gt;&#x416;&nbsp;\n\tun<b>brok</b>en &amp;lt; &am",
            ["a&b <i>Ж unbroken &lt; &am"],
        ),
        (
            "<article>a<br>b<br> <br>c<ul><li>d<li>e</ul><table><tr><td>f<td>g</table>",
            ["a b", "c", "d", "e", "f", "g"],
        ),
        (
            '<article><p title="a>b"><b>a<p>b</i></div> < c<![odd]></p><p>d<a href="cut',
            ["a", "b < c", "d"],
        ),
        ("<article>a<!-- never closed <p>b</p>", ["a"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            f"<div>{OTHER_PROSE}</div><main><h2>Flood</h2><p>Text.</main>",
            ["Flood", "Text."],
        ),
        (
            f"<article><h1>Flood</h1><article>{OTHER_PROSE}</article></article><article>{OTHER_PROSE}</article>",
            ["Flood"],
        ),
        (
            '<h1>Site</h1><h1>Flood</h1><p>By Ann</p><div class="post_body">Text.</div>',
            ["Flood", "Text."],
        ),
        (
            f"<div><p>{PROSE}<aside>x</aside><p>A.<aside>x</aside><p>B.</div>{MENU}",
            [PROSE, "A.", "B."],
        ),
    ],
    ids=range(15),
)
def test_handles_article_containers_and_malformed_html(page, expected):
    assert main_text(page) == "\n".join(expected)


@pytest.mark.parametrize(
    "inner, expected",
    [
        (f"<p>{PROSE}</p>{MENU}<p>Short.</p>{MENU}", [PROSE]),
        (f"<p>{PROSE}</p><p>Short.</p>{MENU}", [PROSE, "Short."]),
        (f"<p>{PROSE}</p>{MENU}<p>{KEYWORDS}</p>{MENU}", [PROSE]),
        (
            f"<p>{PROSE}</p>{MENU}<p>{OTHER_PROSE[:76]}</p>{MENU}",
            [PROSE, OTHER_PROSE[:76]],
        ),
        (f"<p>{PROSE}</p><div>{KEYWORDS}</div>", [PROSE]),
        (f"<p>{PROSE}</p><pre>{KEYWORDS}</pre>", [PROSE, KEYWORDS]),
        (
            f"<p>{PROSE}</p><div>{KEYWORDS}</div><p>{OTHER_PROSE}</p>",
            [PROSE, KEYWORDS, OTHER_PROSE],
        ),
    ],
    ids=range(7),
)
@pytest.mark.parametrize(
    "frame",
    ["<article>{}</article>", "<main>{}</main>", '<div class="post-body">{}</div>'],
)
def test_blocks_in_article_container_are_classified_by_length_stop_words_and_neighbours(
    frame, inner, expected
):
    assert main_text(frame.format(inner)) == "\n".join(expected)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<div><h1>Flood</h1><p>{PROSE}<p>{OTHER_PROSE}</div>{MENU}<article>Read next.</article>",
            ["Flood", PROSE, OTHER_PROSE],
        ),
        (
            f"<article>{PROSE}</article><p>{OTHER_PROSE}</p><article>{PROSE}</article>",
            [PROSE, OTHER_PROSE, PROSE],
        ),
    ],
    ids=range(2),
)
def test_prose_outside_article_container_can_be_main_text(page, expected):
    assert main_text(page) == "\n".join(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a </a> <br> <svg> <td> <tr> </html> <article> <span hidden> "
            "<![ <!-- <? ]]> & &#x110000; &#0; > ' x".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text(" ".join(fragments)).split("\n")
    )


def test_with_main_text_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(1, None, "old"), (None, "", "old"), (2, "<p>a", "old"), (2, "<p>a", None)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert collect_sorted(with_main_text(pages_df), "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
    ]
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_extracts_article_from_every_sample_page(spark, samples):
    expected = []
    for page in pq.read_table(f"{samples}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(queries.page_texts(spark, samples)) == sorted(expected)
