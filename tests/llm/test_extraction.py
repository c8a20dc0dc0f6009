"""Tests for main text extraction. All test pages are synthetic."""

import json
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from runlake.llm import extraction
from runlake.llm.dom import match_trees, parse
from runlake.llm.extraction import find_content_slot, extract_main_text, induce_wrappers
from runlake.llm.queries import page_texts
from tests.llm.support import mutate_words, prose, read_sample_rows, table
from tests.support.build import LARGE_SCALE_CONF, settings
from tests.support.compare import assert_same_rows, collect_sorted_tuples

# No semantic markup identifies the article, and the footer boilerplate is longer than most articles.
NON_SEMANTIC_LAYOUT = (
    "<div><div>The Daily Example</div></div><div><div><h1>{title}</h1>{body}<div>Thanks for reading.</div></div>"
    f"<div><b>{{teaser}}</b></div></div><div><div>{prose(0, 200)}</div><div>Page {{title}}</div></div>"
)
TABLE_LAYOUT = (
    "<table><tr><td>Archive of the Daily Example<td><h1>{title}</h1>{body}</table>"
)


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def make_article(article_id, layout=NON_SEMANTIC_LAYOUT, paragraphs=None):
    """Return the HTML of a synthetic article page and its expected main text."""
    title = f"Title {article_id}"
    paragraphs = paragraphs or [
        prose(f"{article_id} {index}", 25) for index in range(1 + article_id % 4)
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return layout.format(
        title=title, body=body, teaser=prose(-article_id, 4)
    ), "\n".join([title, *paragraphs])


def extract_single_page_text(html):
    return "\n".join(
        leaf.text
        for leaf in find_content_slot(parse(html), lambda node: node.prose).leaves()
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; <b>b</b>old&nbsp;\n c &#233;<p>d<br>e < f",
            "a &lt; bold c é\nd\ne < f",
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><style>p{}</style><p title="a>b">text',
            "text",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>text</article>",
            "Title\ntext",
        ),
        (
            "<article><p>a<div class='ad-slot'>buy</div><p>b<span class=sponsored>x</span><form>q</form>",
            "a\nb",
        ),
        (
            "<main><article><h1>T</h1>a</article><div id=comments><article>a much longer reply</article></div>",
            "T\na",
        ),
        (
            "<form><div class='page has-sidebar'><h1>T</h1><p>text</div><div class=sidebar2>x</div></form>",
            "T\ntext",
        ),
        (
            "<div><a href=a>One</a> | <a href=b>Two</a></div><p>see <a href=c>this</a> too",
            "see this too",
        ),
        (
            "<article><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></article><aside>more</aside>",
            "One\nTwo",
        ),
        (
            "<div><section><h1>T</h1><p>a long part</section><section><p>b</section></div>",
            "T\na long part\nb",
        ),
        (
            "<p>a<svg><text>x</text><path/></svg>b<button>c<p style='display: none'>d<p>e<i",
            "ab\ne",
        ),
        (
            "<div class=part><h1>T</h1><p>a long part</div><div class=part><p>b</div>",
            "T\na long part\nb",
        ),
        (
            "<div class=col><h1>T</h1><p>the story</div><div class=col><p>b</div>",
            "T\nthe story",
        ),
        (
            "<main><header><h1>T</h1></header><h2 id=social-life>Social life</h2><p>a</main>",
            "T\nSocial life\na",
        ),
        (
            f"<div class=content-sidebar-wrap><h1>T</h1><p>{'a' * 600}</div>",
            f"T\n{'a' * 600}",
        ),
        pytest.param(
            f"<p>&#{'9' * 5000};", "\ufffd", id="overlong character reference"
        ),
        (
            "<nav>menu</nav><div class=cookie-notice>notice</div><footer>small print</footer>",
            "",
        ),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@pytest.mark.parametrize("depth", [90, 99, 100, 150, 5000])
def test_drops_boilerplate_and_hidden_blocks_at_any_depth(depth):
    boilerplate = "<footer>a</footer><nav>b</nav><form>c</form><div class=comments><div>d</div>e</div><p hidden>f</p>"
    unclosed_divs = "<div>" * depth
    assert (
        extract_single_page_text(
            f"{unclosed_divs}<h1>T</h1><p>text</p>{boilerplate}<p>more<footer>{unclosed_divs}g"
        )
        == "T\ntext\nmore"
    )
    assert (
        extract_single_page_text(
            f"{unclosed_divs}<article><h1>T</h1>{unclosed_divs}text</article><div>beside it</div>"
        )
        == "T\ntext"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&\"'=/ a",
                "<p>",
                "</p>",
                "<div",
                "<li>",
                "</ul>",
                "<!--",
                "<![",
                "<svg>",
                "&#",
            ]
        )
    )
)
def test_arbitrary_input_parses_and_fully_matches_itself(fragments):
    tree = parse("".join(fragments))
    matched_node_ids = {
        left.number for left, right in match_trees(tree, tree)[1] if left is right
    }
    assert matched_node_ids >= {leaf.number for leaf in tree.leaves()}


def test_tree_matching_aligns_equal_texts_across_insertions():
    left = parse("<p>a<p>end")
    right = parse("<p>x<p>y<p>a<p>z<p>end")
    assert {(a.text, b.text) for a, b in match_trees(left, right)[1] if a.text} == {
        ("a", "a"),
        ("end", "end"),
    }


@pytest.mark.parametrize("session_settings", [{}, LARGE_SCALE_CONF])
def test_removes_templates_detectable_only_by_alignment(spark, session_settings):
    articles = {
        page_id: make_article(
            page_id, NON_SEMANTIC_LAYOUT if page_id % 2 else TABLE_LAYOUT
        )
        for page_id in range(40)
    }
    articles |= {101: make_article(101), 102: make_article(102)}
    assert extract_single_page_text(articles[1][0]) != articles[1][1]
    rows = [
        (n, f"https://{'large' if n < 100 else 'small'}.test/{n}", html)
        for n, (html, _) in articles.items()
    ]
    with settings(spark, session_settings):
        result = collect_sorted_tuples(
            extract_main_text(pages(spark, rows)), "page_id", "text"
        )
    assert result == [(page_id, text) for page_id, (_, text) in articles.items()]


def make_layout_with_class(name):
    return NON_SEMANTIC_LAYOUT.replace("<div>", f"<div class=box-{name}>")


def test_removes_templates_from_many_layouts_with_skewed_page_counts(spark):
    page_counts = dict(zip("abcdefghijkl", (150, 40, 20, 10, 5, 5, 3, 3, 2, 2, 2, 2)))
    layouts = [
        make_layout_with_class(name)
        for name, page_count in page_counts.items()
        for _ in range(page_count)
    ]
    articles = dict(
        enumerate(
            make_article(article_id, layout)
            for article_id, layout in enumerate(layouts, 1)
        )
    )
    rows = [
        (page_id, "https://a.test/", html) for page_id, (html, _) in articles.items()
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == [(n, t) for n, (_, t) in articles.items()]


def test_sampling_continues_until_all_similar_pages_have_a_seed(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(extraction, "_LAYOUTS_AT_ONCE", 2)
    layouts = [
        make_layout_with_class(name) + extra
        for name in "abc"
        for extra in ("", "<ul><li>Extra</ul>")
    ]
    rows = [
        (n, "https://a.test/", make_article(n, layout)[0])
        for n, layout in enumerate([*layouts, make_layout_with_class("lone")])
    ]
    assert len(json.loads(induce_wrappers(pages(spark, rows)).first().wrappers)) == 3


def test_stored_wrappers_apply_to_new_pages(spark):
    wrappers_df = induce_wrappers(
        pages(spark, [(n, "https://a.test/", make_article(n)[0]) for n in range(3)])
    )
    html, text = make_article(7)
    assert (
        extract_main_text(pages(spark, [(7, "http://A.test/7", html)]), wrappers_df)
        .first()
        .text
        == text
    )


def test_duplicate_pages_and_quoted_paragraphs_are_not_treated_as_template(spark):
    layout = "<div><h1>{title}</h1>{body}</div>"
    original_paragraphs = [prose(index, 80) for index in range(3)]
    duplicate_pages = [
        make_article(
            1,
            layout,
            [*original_paragraphs[:2], mutate_words(original_paragraphs[2], n, n % 2)],
        )
        for n in range(8)
    ]
    quoting_pages = [
        make_article(n, layout, ["As the saying goes.", prose(n, 40)]) for n in range(3)
    ]
    articles = [
        *(("copies", *page) for page in duplicate_pages),
        *(("quoting", *page) for page in quoting_pages),
    ]
    rows = [
        (page_id, f"https://{host}.test/", html)
        for page_id, (host, html, _) in enumerate(articles)
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(t for *_, t in articles))


def test_handles_edge_case_rows(spark):
    long_pages = [
        make_article(n, TABLE_LAYOUT, [f"{n} {index}" for index in range(8000)])
        for n in (1, 2)
    ]
    cases = [
        ((1, "https://a.test/", None), ""),
        ((2, "https://a.test/", ""), ""),
        ((None, None, "<p>no host"), "no host"),
        *[((3, "https://b.test/", "<p>twice"), "twice")] * 2,
        ((4, "https://c.test/", "<div>" * 5000 + "deep"), "deep"),
        *(
            ((5 + index, "https://d.test/", html), text)
            for index, (html, text) in enumerate(long_pages)
        ),
    ]
    result = extract_main_text(pages(spark, [row for row, _ in cases])).collect()
    assert_same_rows(result, [(*row[:2], text) for row, text in cases])
    assert extract_main_text(pages(spark, [])).count() == 0


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for row in read_sample_rows(sample_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block).split())
                    for block in re.split("<[^>]*>", article_html)
                ),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir).collect(), expected)
