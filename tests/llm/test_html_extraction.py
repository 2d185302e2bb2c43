import html
import re
from itertools import compress, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.html_blocks import extract_text_blocks
from forecourt.llm.html_extraction import HtmlExtractor
from forecourt.llm.min_cut import find_source_side
from forecourt.runtime import create_small_df
from tests.llm.corpus import collect_by_id, generate_text

# These pages, including their ads and reader comments, are synthetic test data.
FIRST, SECOND, NOISE = (f"{generate_text(seed, 45)}." for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title {FIRST} Short {SECOND}"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News of the day</a><li><a href=/c>Contact</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{NOISE}</aside><footer>{NOISE}</footer></article><div>{NOISE}</div>
        <section id=comments><article><p>{NOISE}</p></article></section></main>
        <form><label>Mail</label><input><button>Go</button></form>""",
    "classes": f"""<body class=sidebar><div class=cookieNotice>{NOISE}</div>
        <div class="post tag-ads">{ARTICLE_HTML}<div class=ad-slot>{NOISE}</div></div>
        <div id=sidebar><div class=content><p>{NOISE}</div></div>
        <div class=comment-list><p>{NOISE}<p>{NOISE}<p>{NOISE}</div>""",
    "unmarked": f"""<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><div>Buy our socks today.</div></div>
        <div><p>&copy; 2020 Someone. All rights reserved.</p></div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Someone</table>",
    "wrapped": f"<form><div class=side><article>{ARTICLE_HTML}{MENU_HTML}</article>{NOISE}</div></form>",
    "headline": f"""<article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST}
        <div class=ad>{NOISE}</div><p>Short<div class=ad>{NOISE}</div><p>{SECOND}""",
    "unseen": f"""<head><title>{NOISE}</title><style>p{{}}</style><body><article>{ARTICLE_HTML}
        <script>write("</p>{NOISE}")</script><!-- {NOISE} --><p hidden>{NOISE}</p><![odd]>
        <div style="display: none"><p>{NOISE}</div><noscript>{NOISE}</noscript></article>""",
}


def extract_main_text(extractor, page):
    blocks = extract_text_blocks(page)
    return " ".join(block.text for block in compress(blocks, extractor.label(blocks)))


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    return HtmlExtractor.fit(queries.read_table(spark, medium_dir, "pages"))


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labeling(terminals, edges):
    def cost(labels):
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return cut_capacity - sum(compress(terminals, labels)), sum(labels)

    assert tuple(find_source_side(terminals, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_from_unseen_layouts(fitted, layout):
    assert extract_main_text(HtmlExtractor(), LAYOUTS[layout]) == ARTICLE_TEXT
    assert extract_main_text(fitted, LAYOUTS[layout]) == ARTICLE_TEXT


def test_ambiguous_block_is_labeled_by_its_neighbors(fitted):
    link = "<li><a href=/>See this</a></li>"
    page_with_inner_link = (
        f"<article><ul><li>{FIRST}</li>{link}<li>{SECOND}</li></ul></article>"
    )
    assert (
        extract_main_text(fitted, page_with_inner_link) == f"{FIRST} See this {SECOND}"
    )
    assert (
        extract_main_text(fitted, f"<article><p>{FIRST}</p><ul>{link}</ul></article>")
        == FIRST
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<h2 id=related-work>Related work</h2>", "Related work"),
        (
            "<h2><span id=Side_effects>Side effects</span><a class=share>x</a></h2>",
            "Side effects",
        ),
        (
            '<pre><code>n = 1 <span class="token comment"># one</span></code></pre>',
            "n = 1 # one",
        ),
        (f"<pre>n = 1</pre><p>Done<span class=comment>{NOISE}</span>", "n = 1 Done"),
    ],
)
def test_preserves_heading_anchors_and_highlighted_code(fitted, markup, text):
    page = f"<article><p>{FIRST}</p>{markup}<p>{SECOND}</p></article>"
    assert extract_main_text(fitted, page) == f"{FIRST} {text} {SECOND}"


def test_css_state_classes_do_not_exclude_article(fitted):
    page = f"""<div class=nav-closed><div class="menu menu-open">{NOISE}</div>
        <article class="post comments-open">{ARTICLE_HTML}</article><div class=comments>{NOISE}</div>"""
    assert extract_main_text(fitted, page) == ARTICLE_TEXT


def test_handles_edge_case_rows(spark, fitted):
    expected_by_html = {
        None: "",
        " ": "",
        "<article><p> a&amp;b\n\t&lt;i&gt;&#233; ": "a&b <i>é",
        "<article><p>in<b>line<br>end</p></b></i>x": "inline end x",
        "<a name=top><article><p>a <a href=/>b</a><p>c<button><div>d</button>": "a b c",
        f"<article>&#{'9' * 5000};": "\ufffd",
        "<article>" + "<div>" * 5000 + "deep": "deep",
        "<article>" + f"<p>{FIRST}" * 5000: " ".join([FIRST] * 5000),
    }
    rows = [(None, None, page, "mine") for page in expected_by_html] * 2
    pages_df = create_small_df(
        spark, rows, "page_id long, url string, html string, text string"
    )
    assert [row.text for row in fitted.extract(pages_df).collect()] == [
        *expected_by_html.values()
    ] * 2
    assert (
        HtmlExtractor.fit(pages_df.limit(0)).extract(pages_df.limit(0)).collect() == []
    )


def test_query_extracts_article_from_every_page(spark, medium_dir):
    actual = collect_by_id(queries.html_extraction(spark, medium_dir), "page_id")
    for page in queries.read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual.pop(page.page_id)[1:4] == (page.url, text, len(text))
    assert not actual
