"""Test HTML text extraction against expected layouts and check that malformed markup loses no visible text."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from caseflow.llm.html_text import extract_text, render
from tests.llm.corpora import row_counts, with_conflicting_columns
from tests.support import values

LAYOUT_CASES = {
    "<h1>Top</h1><p>one\n  <b> two </b> three<p>four<div>five</div>six": "Top\n\none two three\n\nfour\n\nfive\nsix",
    "a<br>b<br><br>c<span>d</span>": "a\nb\n\ncd",
    "<p><b>bold<br><p>next</b> on</p>": "bold\n\nnext on",
    "<b>a<div>b</b>c</div>d</p>e": "a\nbc\nd\n\ne",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e<li value='3'>f</ol><li>g</ul>h": (
        "* a\n* b\n  c\n  9. d\n  10. e\n  3. f\n* g\n\nh"
    ),
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>said</blockquote>": "term\n  meaning\nother\n\n  said",
    "x<pre>\n a  b\n\n\tc</pre>y": "x\n\n a  b\n\n\tc\n\ny",
    "<table><caption>Stock<tr><th>Name<th>Qty<tr><td>Gooseberry<td>7<tr><td>梨<td>12</table>": (
        "Stock\nName        Qty\nGooseberry  7\n梨          12"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide one<tr><td>b<br>c<td>d</table>": "a  wide one\n   b  d\n   c",
    "<table>stray<tfoot><td>end<tbody><td>x<td><table><td>1<td>2<tr><td>33<td>4</table></table>": (
        "stray\nx    1   2\n     33  4\nend"
    ),
    "<script>a='</p><p>'</script><style>p{}</style><!-- <p>no --><noscript><p>no</noscript>yes": "yes",
    "<p hidden>no<p style='color:red; DISPLAY : none'>no<p aria-hidden=true title='a>b hidden'>yes": "yes",
    "<div style=visibility:hidden>no<i style='visibility:visible'>yes</i></div><template><p>no</template>": "yes",
    "<details><summary>shown</summary>no<p>no</details><dialog>no</dialog><svg/>too": "shown\ntoo",
    "a &lt; b&nbsp;&nbsp;&amp; c &#233;&#x1F600; &bogus; 1 < 2": "a < b  & c é😀 &bogus; 1 < 2",
    "cut <a href='never closed>gone": "cut",
    "&#" + "9" * 5000 + ";": "�",
}

STYLED_HTML = "<i class='a b'>one <b>two </b></i><i class=a id=x>three </i><u class=c style='display: inline'>four</u>"
VISIBLE_TEXT_BY_CSS = {
    ".a {display: none}": "four",
    ".A {display: none}": "one two three four",
    "I.a.b, #y {color: red; DISPLAY: None}": "three four",
    "#x {display: inline} .a {display: none}": "three four",
    ".b {display: inline} .a {display: none}": "four",
    ".a {display: none} .b {display: inline}": "one two four",
    ".c {display: none}": "one two three four",
    ".c {display: none !important} .c {display: inline}": "one two three",
    ".a {visibility: hidden} b {visibility: visible}": "two four",
    "@import 'a;b'; /* .a {display: none} */ b {content: '}'; display: none": "one three four",
    "@media print {.a {display: none}} b {display: none}": "one three four",
    ".a {display: none} @media (min-width: 9em) {.b {display: inline}}": "one two four",
    "p .a, i:hover, i[lang], i::after {display: none} p:is(u, i, b) {display: none}": "one two three four",
    "b {display: none} .a > b {display: inline}": "one two three four",
    ".a {display: none} .b {display: inline; b {color: red}}": "one two four",
    ".a {display: none} .b {@media (min-width: 9em) {display: inline}}": "one two four",
    "}} {display: none} {{": "one two three four",
}


@pytest.mark.parametrize("html", LAYOUT_CASES, ids=range(len(LAYOUT_CASES)))
def test_layout(html):
    assert render(html)[1] == LAYOUT_CASES[html]


@pytest.mark.parametrize("css", VISIBLE_TEXT_BY_CSS)
def test_stylesheet_controls_visibility_regardless_of_position(css):
    stylesheet = f"<style>{css}</style>"
    assert (
        render(stylesheet + STYLED_HTML)[1]
        == render(STYLED_HTML + stylesheet)[1]
        == VISIBLE_TEXT_BY_CSS[css]
    )


@pytest.mark.parametrize(
    ("written", "name"), [(r"md\:block", "md:block"), (r"\32 xl\,\'", "2xl,'")]
)
def test_class_selectors_support_escaped_characters(written, name):
    stylesheet = f"<style>.off {{display: none}} @media (min-width: 9em) {{.{written} {{display: block}}}}</style>"
    assert (
        render(f'{stylesheet}<p class="off {name}">yes<p class="off md">no')[1] == "yes"
    )


@pytest.mark.parametrize(
    "frame", ["<style media=print>{}</style>", "<template><style>{}</style></template>"]
)
def test_ignores_print_and_template_stylesheets(frame):
    assert (
        render(frame.format("i {display: none}") + STYLED_HTML)[1]
        == "one two three four"
    )


@pytest.mark.parametrize(
    "tags", ["<div>", "<ul><li>", "<table><td>", "<blockquote><b>"]
)
def test_deep_nesting_preserves_text_and_omits_hidden_content(tags):
    text = render(
        f"{tags}word " * 1500 + "<script>secret</script><i hidden>secret</i>"
    )[1]
    assert text.count("word") == 1500 and "secret" not in text


def test_table_exceeding_alignment_limit_preserves_all_cells():
    assert render("<table>" + "<td colspan=3>x" * 500 + "<tr><td>" + "y" * 500)[
        1
    ].split() == ["x"] * 500 + ["y" * 500]


def test_random_malformed_html_preserves_all_words():
    rng = Random(4)
    tag_names = "p div li ul ol table tr td th thead caption colgroup b a h1 h2 br pre dd dl form option button".split()
    for _ in range(500):
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tag_names)}>w{i} "
            for i in range(40)
        )
        assert sorted(re.findall(r"w(\d+)", render(html)[1]), key=int) == list(
            map(str, range(40))
        ), html


def test_extract_text_renders_every_row(spark):
    html = "<svg><title>icon</title></svg><TITLE> A &amp;\nB </TITLE><p>x"
    rows = [(1, html), (1, html), (None, None), (2, ""), (3, "<p>long " * 50_000)]
    result_df = extract_text(
        with_conflicting_columns(values(spark, "page_id long, html string", *rows))
    )
    long_text = "\n\n".join(["long"] * 50_000)
    assert row_counts(result_df) == Counter(
        [(1, "A & B", "x")] * 2
        + [(None, None, ""), (2, None, ""), (3, None, long_text)]
    )
