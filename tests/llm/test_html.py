"""Tests for HTML text extraction. All pages are synthetic, and many are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stampwatch.llm import queries
from stampwatch.llm.html_text import extract_text, render
from tests.llm.support import with_conflicting_columns
from tests.support import index_by_key, create_df, collect_sorted_tuples

LAYOUT_CASES = {
    "": "",
    " a \n b<b>c</b> <i> d</i> ": "a bc d",
    "<h1>T</h1><p>a<p>b<div>c</div><div>d</div>e": "T\n\na\n\nb\n\nc\nd\ne",
    "a<br>b<br/><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<p><b>open<p>next</b> on</p>": "open\n\nnext on",
    "1 < 2 &amp;&nbsp;&#x41;&copy <3 &bogus;": "1 < 2 & A© <3 &bogus;",
    "<!DOCTYPE html><title>t</title><style>p{}</style>a<!-- <p> -->b": "ab",
    "a<script>'</p><p>'</script>b": "ab",
    "<head><meta charset=utf-8>text ends the head": "text ends the head",
    "<a title='>' href=\"x>y\">link</a> <b class=it's>bold</b>": "link bold",
    "<p hidden>a<p>b<span style='color:red; DISPLAY: none !important'>c<b>d</b></span>": "b",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<template><p>a</template>b<dialog>c</dialog><noscript>d</noscript>": "b",
    "<ul><li hidden>a<li>b</ul>": "- b",
    "<svg><title/><defs/><path d='m'/></svg>seen": "seen",
    "x<ul><li>a<ol start=9><li>b<br>c<li>d<li value=2>e</ol><li>f</ul>y": (
        "x\n\n- a\n  9. b\n     c\n  10. d\n  2. e\n- f\n\ny"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<blockquote><p>a<p>b</blockquote>": "> a\n>\n> b",
    "a<pre>\n  x  <b>y</b>\n\n z</pre>b": "a\n\n  x  y\n\n z\n\nb",
    "<table><caption>c</caption><th>name<th>n<tr><td>a<td>100<tr><td>漢字<td>2</table>": (
        "c\nname | n\na    | 100\n漢字 | 2"
    ),
    "<table><tr><td colspan=2>wide cell<td rowspan=2>r<td>z<tr><td>a<td>b<td>c</table>": (
        "wide cell | r | z\na | b     |   | c"
    ),
    "<table>stray<tr><td><p>a<p>b</div><td>c</table>after": "stray\na b | c\n\nafter",
    "<table><tr><td>menu<td><table><tr><td>a<td>b</table></table>": "menu\n\na | b",
    "seen<script>never closed": "seen",
    "seen<a href='never closed": "seen",
}

# STYLESHEET_CASES maps each stylesheet to the text of STYLED_HTML that remains visible.
STYLED_HTML = "<i class='x y'>a</i><b class=x id=k>b</b><u class=y style='display:inline'>c</u><s>d</s>"
STYLESHEET_CASES = {
    ".x { display: none }": "cd",
    ".X { display: none }": "abcd",
    ".x.y, S { DISPLAY: None }": "bc",
    "b.y, #k { visibility: hidden }": "acd",
    ".y { display: none }": "bcd",
    ".y { display: none !important }": "bd",
    "#k { display: inline } .x { display: none }": "bcd",
    ".x { display: none } .y { display: inline }": "acd",
    ".x { display: inline } .x { display: none }": "cd",
    "nav .x, .x:hover, .x[lang='a,s'], :not(s, i) { display: none }": "abcd",
    ".x { display: none } body > .y:first-child { display: inline }": "acd",
    "@media print { .x { display: none } } s { display: none }": "abc",
    ".x { display: none } @media (min-width: 9em) { .x { display: inline } }": "abcd",
    "@import 'a{b'; /* s { display: none } */ i { content: '}'; display: none": "bcd",
    "} {{ .x { display": "abcd",
}

TAGS = "p div b a ul ol li dl dd table tbody tr td caption pre h1 br form select option".split()


@pytest.mark.parametrize(("page", "text"), LAYOUT_CASES.items())
def test_layout(page, text):
    assert render(page) == text


@pytest.mark.parametrize(("sheet", "text"), STYLESHEET_CASES.items())
def test_stylesheet_removes_only_unambiguously_hidden_elements(sheet, text):
    style = f"<style>{sheet}</style>"
    assert render(style + STYLED_HTML) == render(STYLED_HTML + style) == text


@pytest.mark.parametrize(
    "place",
    [
        "<style media=print>{}</style>",
        "<!-- <style>{}</style> -->",
        "<noscript><style>{}</style></noscript>",
        "<template><style>{}</style></template>",
    ],
)
def test_inactive_stylesheet_is_ignored(place):
    assert render(place.format(".x { display: none }") + STYLED_HTML) == "abcd"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"{}()[];:,'\" *.#@", "/*", ".x", "display:none", "display:a"])
    )
)
def test_stylesheet_never_hides_unmatched_elements(css_tokens):
    assert render(f"<style>{''.join(css_tokens)}</style>{STYLED_HTML}").endswith("cd")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=40)
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    page = "".join(f"<{slash}{tag}> w{n} " for n, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>w ",
        "<ul><li>w ",
        "<table><td>w ",
        "<blockquote>w ",
        "<b>w </x>",
        "w &#" + "9" * 30,
    ],
)
def test_deeply_nested_and_long_pages_preserve_all_words(piece):
    assert render(piece * 3000).count("w") == 3000


def test_output_size_is_bounded_for_large_colspan_and_rowspan():
    assert (
        len(render("<table>" + "<tr><td colspan=999999 rowspan=999999>w" * 500))
        < 200_000
    )


def test_extracts_all_words_from_sample_pages_in_order(sample):
    actual = index_by_key(sample.run(queries.page_texts), "page_id")
    for key, page in index_by_key(sample.sql("FROM pages"), "page_id").items():
        body = page["html"].partition("<body>")[2].replace("<li>", "- ")
        assert (
            actual[key]["text"].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None, "old"), (None, "", None), (2, "<p>a", ""), (2, "<p>a", "")]
    pages = with_conflicting_columns(
        create_df(spark, "page_id long, html string, text string", rows)
    )
    actual = collect_sorted_tuples(extract_text(pages), "page_id", "text")
    assert actual == [(None, ""), (1, ""), (2, "a"), (2, "a")]
    assert extract_text(pages.limit(0)).collect() == []
