"""Tests for main text extraction from HTML. All pages are synthetic."""

import re
from functools import cache
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from planfold.llm.alignment import longest_common_subsequence
from planfold.llm.html_lines import page_lines
from planfold.llm.jobs import page_main_texts
from planfold.llm.page_text import extract_main_text
from tests.llm.support import collect_ordered_by_id, prose, read_sample_rows, table
from tests.support.compare import assert_same_rows

PAGES = "page_id long, url string, html string"


def make_non_semantic_page(site, *paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    lines = [f"Welcome to {site}", *paragraphs, f"All rights lie with {site}"]
    return "".join(f"<div class=x{i}>{line}</div>" for i, line in enumerate(lines))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;\n b&#233;<b>c</b><br>d<p>e &lt;p&gt; 1 < 2",
            "a & béc d e <p> 1 < 2",
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>c --><p title='>'>x<style>y",
            "x",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f",
            "x",
        ),
        ("<p>out<article><header><h1>T</h1>by me</header><p>x</article><p>out", "T x"),
        (
            "<article><p>x<div id=comments><article><p>c</article></div><p>y</article>",
            "x y",
        ),
        (
            "<div class='cookie-notice'><div>a</div>b</div><div class=shadow>x</div>",
            "x",
        ),
        ("<form><p>out</p><main><p>x <button>b</button>y</main></form>", "x y"),
        (
            "<ul><li class=ad>a<li>x</ul><p hidden>h<p><a href=/>link</a><p><a>y</a> z",
            "x y z",
        ),
        ("<div>" * 50_000 + "x" + "</i>" * 50_000 + "<a " * 50_000, "x"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(10),
)
def test_extracts_content_using_markup_only(html, text):
    assert " ".join(line.text for line in page_lines(html) if line.standing) == text


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_lcs_is_valid_and_has_maximum_length(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[pos] in remaining for pos in positions)


def test_removes_boilerplate_per_host_section(spark):
    sections = [("a.org", "blog"), ("a.org", "shop"), ("b.org", "blog")]
    url_parts = [(host, section, n) for host, section in sections for n in range(40)]
    rows = [
        (
            i,
            f"http://{host}/{section}/{n:03}",
            make_non_semantic_page(host + section, prose(20, i)),
        )
        for i, (host, section, n) in enumerate(url_parts)
    ]
    result_df = extract_main_text(table(spark, PAGES, rows[::-1]))
    expected = [
        (i, prose(20, i), i + 1 if i % 10 == 0 else i - 1, 2) for i in range(120)
    ]
    assert_same_rows(result_df.drop("url"), expected)


def test_handles_duplicates_single_page_hosts_and_nulls(spark):
    page = make_non_semantic_page("a", "first story")
    other_page = make_non_semantic_page("a", "second story")
    full_text = "Welcome to a first story All rights lie with a"
    article = "<article><p>{}<p>Both say this.</p><div>Share it</div></article>"
    rows = [
        (0, "http://a/1", page),
        (1, "http://A/1?again", page),
        (2, "http://a/2", other_page),
        (2, "http://a/2", other_page),
        (3, "http://alone/1", page),
        (4, None, page),
        (5, "http://a/3", None),
        (6, "http://b/1", article.format("One thing.")),
        (7, "http://b/2", article.format(prose(50_000, 7))),
    ]
    assert collect_ordered_by_id(
        extract_main_text(table(spark, PAGES, rows)), "text"
    ) == [
        *(
            "first story",
            "first story",
            "second story",
            "second story",
            full_text,
            full_text,
            "",
        ),
        *("One thing. Both say this.", f"{prose(50_000, 7)} Both say this."),
    ]


def test_title_distinguishes_large_template_from_near_duplicate(spark):
    template = prose(300, "template")
    story = prose(300, "story")
    pages = {
        "http://a/1": "<title>One</title>" + make_non_semantic_page(template, "Short."),
        "http://a/2": "<title>Two</title>" + make_non_semantic_page(template, "Brief."),
        **{f"http://b/{i}": f"<title>Same</title><p>{story}<p>{i}" for i in (1, 2)},
    }
    pages_df = table(spark, PAGES, [(i, *page) for i, page in enumerate(pages.items())])
    texts = collect_ordered_by_id(extract_main_text(pages_df), "text")
    assert texts == ["Short.", "Brief.", f"{story} 1", f"{story} 2"]


def test_job_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(html):
        inner_html = html.partition("<article>")[2].partition("</article>")[0]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = [
        (page["page_id"], extract_article(page["html"]))
        for page in read_sample_rows(sample, "pages")
    ]
    result_df = page_main_texts(spark, sample).select("page_id", "text", "n_chars")
    assert_same_rows(result_df, [(page_id, text, len(text)) for page_id, text in pages])
