"""Tests for extracting visible text from HTML. The malformed markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm.html_layout import render_text
from matchcast.llm.html_text import extract_text
from matchcast.llm.html_tree import parse
from matchcast.runtime import create_small_df
from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns

CASES = {
    "blocks": (
        "<h1>Title</h1><div>a</div><div>b <i>c</i>d</div><p>e<br>f",
        "Title\n\na\nb cd\n\ne\nf",
    ),
    "white space": ("﻿ a \r\n <b> b </b> c&nbsp;&nbsp;d ", "a b c  d"),
    "references": ("&lt;p&gt; &amp;amp; &copy 1 < 2 &#x41;", "<p> &amp; © 1 < 2 A"),
    "implied ends": (
        "<p><b>a<p>b<div>c</div></p>d<dl><dt>t<dd>u<dt>v</dl>",
        "a\n\nb\n\nc\n\nd\n\nt\n  u\nv",
    ),
    "misnested": (
        "<b>a<p>b</b>c</p></span>d<h1>e<h2>f</h1>g",
        "a\n\nbc\n\nd\n\ne\n\nf\n\ng",
    ),
    "raw text": (
        '<title>t</title><script>x="</p><!--"</SCRIPT >a<style>p{}</style><!-- <p>b -->c<!-- d',
        "ac",
    ),
    "attributes": ("<a title='a>b' href=x>c</a><img alt=\"<p>\">d<p title='", "cd"),
    "hidden": (
        "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span><template><p>d</template>e",
        "be",
    ),
    "hidden around a block": (
        "<video><p>a</video>b<span hidden><div>c</div></span>d",
        "bd",
    ),
    "hidden body": ("<body hidden><p>a", ""),
    "hidden by the root's style": (
        "<style>html{visibility:hidden} b{visibility:visible}</style>a<b>b",
        "b",
    ),
    "body hidden by a sheet": ("<style>body{display:none}</style><body><p>a", ""),
    "preformatted body": (
        "<html><body style='white-space:pre'>a  b\nc<body style='display:none'>",
        "a  b\nc",
    ),
    "formatting goes on": (
        "<p><b hidden>a<p>secret</b>c<p><i hidden>d</p></i>e",
        "c\n\ne",
    ),
    "formatting stays in its cell": ("<table><td><b hidden>a<td>b</table>c", "b\n\nc"),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>",
        "b",
    ),
    "closed": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "display": (
        "<div style='display:inline'>a</div>b<span style='display:block'>c</span>",
        "ab\nc",
    ),
    "preformatted": (
        "x<pre>\n  a  <b>b</b>\n\n\tc\n</pre>y",
        "x\n\n  a  b\n\n        c\n\ny",
    ),
    "lists": (
        "<ol start=9><li>a<ul><li>b<br>c<li hidden>x<li>d</ul><li>e<li value=20>f</ol>g",
        "9. a\n   - b\n     c\n   - d\n10. e\n20. f\n\ng",
    ),
    "table": (
        "<table><caption>Scores<thead><th>Team<th>Points"
        "<tbody><tr><td>東京<td>7<tr hidden><td>x<tr><td>Longer name<td>12",
        "Scores\nTeam         Points\n東京         7\nLonger name  12",
    ),
    "spans": (
        "<table>stray<tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<br>c<td>d<td>y</table><td>e",
        "stray\na  wide cell  z\n   b  d       y\n   c\n\ne",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "unclosed table": (
        "<table><tr><td>a</td></tr><table><tr><td>b</table>c",
        "a\n\nb\n\nc",
    ),
    "hidden row groups": (
        "<table><thead hidden><tr><td>x<tbody><td>a</tbody><tbody style='visibility:hidden'><td>y</tbody><td>b",
        "a\nb",
    ),
    "footer before body": (
        "<table><tfoot><td>sum<td>3<tbody><td>a<td>3<thead><td>k<td>n",
        "k    n\na    3\nsum  3",
    ),
    "reversed list": (
        "<ol reversed><li>a<li hidden>x<li>b<li>c</ol>",
        "3. a\n2. b\n1. c",
    ),
    "line ends": (
        "<p style='white-space:pre-line'>a  b\nc<pre><b style='white-space:normal'>d \n e",
        "a b\nc\n\nd e",
    ),
    "inputs": (
        "a<input type=hidden value=x><input value='b&amp;c'><input type=Submit value=Go>",
        "a b&c Go",
    ),
    "important": (
        "<style>i{display:none!important}</style><i style='display:inline'>x</i>a",
        "a",
    ),
    "important attribute": (
        "<b style='display:none ! important;display:block'>x</b>a",
        "a",
    ),
    "sheet": (
        "<p class='k ad'>x<p id=Top>y<p class=AD>a<span class=k>b</span><i>z</i>"
        "<style>@import 'u'; /* p{display:none} */ .ad,#Top, I {color:red;display:none} span.k{display:block}</style>",
        "a\nb",
    ),
    "cascade": (
        "<style>#a{display:inline} b.k{display:inline} .k{display:none} .m{display:inline}</style>"
        "<i class=k id=a>a</i><b class=k>b</b><i class='m k'>c</i><i class=k style=display:inline>d</i><i class=k>x",
        "abcd",
    ),
    "doubtful rules hide nothing": (
        "<style>nav p, p:empty{display:none} @media print{p{display:none}}</style>"
        "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a",
        "a",
    ),
    "doubtful rules may show": (
        "<style>.tab,.wide{display:none} main>.tab.on:not(.x){display:block} @media(min-width:9em){.wide{display:flex}}"
        "</style><div class=tab>x</div><div class='tab on'>a</div><div class=wide>b</div>",
        "a\nb",
    ),
}
VISIBLE_TAGS = "a b blockquote br caption dd div h1 li ol option p pre span table tbody td tfoot th thead tr ul".split()


@pytest.mark.parametrize("html, text", CASES.values(), ids=CASES)
def test_renders_visible_text(html, text):
    assert render_text(parse(html)) == text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=40,
    )
)
def test_arbitrary_tag_sequences_do_not_drop_or_duplicate_text(tags):
    text = render_text(
        parse("".join(f"<{slash}{tag}>w{i}w" for i, (slash, tag) in enumerate(tags)))
    )
    assert [text.count(f"w{i}w") for i in range(len(tags))] == [1] * len(tags)


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<blockquote>", "<ul><li>", "<table><td colspan=9999 rowspan=9>"],
)
def test_deep_nesting_preserves_text(opening):
    assert render_text(parse(f"{opening}x" * 2000)).count("x") == 2000


@pytest.mark.parametrize("wrapper", ["<div>", "<font>"])
@pytest.mark.parametrize(
    "case",
    ["hidden", "visibility", "lists", "spans", "nested table", "formatting goes on"],
)
def test_deeply_nested_wrappers_do_not_change_output(case, wrapper):
    html, text = CASES[case]
    assert render_text(parse(wrapper * 5000 + html)) == text


STYLES = [
    "",
    "",
    "display:none",
    "visibility:hidden",
    "visibility:visible",
    "display:block",
    "display:inline",
]
OPEN_TAG_STRATEGIES = st.sampled_from(["div", "span", "b"]), st.sampled_from(STYLES)
HTML_TREE_STRATEGY = st.recursive(
    st.sampled_from(["a", "bc ", " d"]),
    lambda children: st.tuples(*OPEN_TAG_STRATEGIES, st.lists(children)),
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(HTML_TREE_STRATEGY)
def test_well_formed_trees_match_reference_renderer(tree):
    def render_reference(node, visible):
        if isinstance(node, str):
            return node, node * visible
        tag, style, children = node
        visible = style == "visibility:visible" or (
            visible and style != "visibility:hidden"
        )
        markup, text = (
            "".join(parts)
            for parts in zip(
                ("", ""), *[render_reference(c, visible) for c in children]
            )
        )
        line_break = "\n" * (
            style == "display:block" or (tag == "div" and style != "display:inline")
        )
        return f"<{tag} style='{style}'>{markup}</{tag}>", (
            "" if style == "display:none" else line_break + text + line_break
        )

    html, text = render_reference(tree, True)
    assert render_text(parse(html)).splitlines() == [
        " ".join(line.split()) for line in text.splitlines() if line.strip()
    ]


def test_layout_limits_affect_only_padding():
    page = parse(
        "<ul><li>a<ol><li>b<li hidden>x</ol></ul><table><td>wide cell<td>c<tr><td>d<td>e"
    )
    assert (
        render_text(page, column_width=3, nested_boxes=1)
        == "- a\n  b\n\nwide cell  c\nd    e"
    )


@pytest.mark.parametrize(
    "piece", ["{", "}", "a", "/*", "[", "(", ".a,", "; ", "p{display:block}"]
)
def test_handles_very_large_stylesheets(piece):
    assert (
        render_text(parse(f"<style>{piece * 50_000}{{display:block}}</style><p>a"))
        == "a"
    )


def test_out_of_range_character_reference_becomes_replacement_character():
    assert render_text(parse(f"a&#{'9' * 5000};b")) == "a�b"


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (None, "<p>a"),
        (1, None),
        (2, ""),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<li>c" * 30_000),
    ]
    pages_df = with_clashing_columns(
        create_small_df(spark, rows, "page_id long, html string")
    )
    result_df = extract_text(pages_df.selectExpr("*", "1 AS text"))
    assert result_df.columns == ["page_id", *CLASHING_COLUMNS, "text"]
    texts = [row.text for row in result_df.orderBy("page_id").collect()]
    assert texts == ["a", None, "", "b", "b", "\n".join(["- c"] * 30_000)]
    assert extract_text(pages_df.limit(0)).collect() == []
