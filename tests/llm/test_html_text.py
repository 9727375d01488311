"""Tests for HTML-to-text rendering."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import jobs
from matchlake.llm.html_text import extract_text, render
from tests.llm.corpus import assert_columns_preserved, documents

LAYOUT_CASES = [
    (
        "<title>T</title><h1>Head</h1>one <b> two</b>\n three<p>four<p>five",
        "Head\n\none two three\n\nfour\n\nfive",
    ),
    (
        "<head><meta charset=x><div>a</div><div>b<br>c<br><br>d<br></div>e",
        "a\nb\nc\n\nd\ne",
    ),
    ("a</p>b</br>c</span></div>d", "a\n\nb\ncd"),
    (
        "1 < 2 &amp;&nbsp;&copy; &#x1F600;<!-- <p>no --><a href='>'>!</a><img alt=x><b cla",
        "1 < 2 & © \U0001f600!",
    ),
    (
        "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>g",
        "* a\n* b\n  9. c\n  10. d\n      e\n* f\n\ng",
    ),
    ("<ol><li value=5>a<li hidden>b<li>c</ol>", "5. a\n6. c"),
    (
        "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quoted",
        "term\n  meaning\nnext\n\n  quoted",
    ),
    ("x<pre>\n a  <b>b</b>\r\n\n  c\n</pre>y", "x\n\n a  b\n\n  c\n\ny"),
    (
        "<table><th>Name<th>Goals<tr><td>Al<td align=right>7</table>",
        "Name  Goals\nAl        7",
    ),
    (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<td>d</table>",
        "a  b  c\n   wide one  d",
    ),
    (
        "<table><caption>Cap</caption>stray<tr><td>一二<br>x<td>y<tr><td><td>z</table>",
        "Cap\nstray\n一二  y\nx\n      z",
    ),
    (
        "<table><td><table><td>a<td>b<tr><td>c</table><td>d</table><td>e",
        "a  b  d\nc\n\ne",
    ),
    ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    ("<div style='display: inline'>a</div><i style='DISPLAY:block'>b</i>", "a\nb"),
]
TAGS = "a b p li ol td tr table caption h1 pre br".split()
NON_RENDERED_HTML = [
    "<script>if (a<b) write('</p>x')</script><style>p {}</style><noscript>x</noscript>",
    "<template><td>x</template><dialog>x</dialog><svg><title/><desc>x</desc></svg>",
    "<div hidden><p>x</div><span style='color: red; display : none'>x<b>x</span>",
    "<style>/* } */ .ad, #top {display: none} @media print {b {display: none}}</style>"
    "<u class='a ad'>x</u><u id=top>x</u>",
]


@pytest.mark.parametrize("html, text", LAYOUT_CASES)
def test_layout(html, text):
    assert render(html) == text


@pytest.mark.parametrize("html", NON_RENDERED_HTML)
def test_omits_hidden_content(html):
    assert render(f"see{html}<b>n</b>") == "seen"


def test_visibility_is_inherited_and_can_be_overridden():
    assert (
        render(
            "a<i style='visibility:hidden'>x<b style='visibility:visible'>b</b><u>x</u></i>"
        )
        == "a b"
    )
    assert (
        render(
            "<p hidden>x<p>a<details>x<summary>b</summary>x</details><details open>c"
        )
        == "a\n\nb\nc"
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS))))
def test_renders_each_visible_word_exactly_once(tags):
    html = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    words = [word for word in render(html).split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{i}" for i in range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<b><div></b>"]
)
def test_handles_deep_nesting(opening):
    assert render(opening * 3000 + "deep&#" + "9" * 5000).endswith(
        "deep\N{REPLACEMENT CHARACTER}"
    )


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, "<p>word</p>" * 50_000),
    ]
    actual = extract_text(
        documents(spark, rows).selectExpr("*", "text AS html")
    ).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "a",
        "a",
        "\n\n".join(["word"] * 50_000),
    ]
    assert_columns_preserved(actual)


def test_page_texts_job_renders_all_pages(spark, small_dir):
    texts = [row.text for row in jobs.page_texts(spark, small_dir).collect()]
    assert len(texts) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert all(
        text.startswith("* ") and "©" in text and "track(" not in text for text in texts
    )


@pytest.mark.parametrize(
    "sheet, attributes, shown",
    [
        (".off {display: none} .on {display: block}", 'class="on off"', True),
        (".on {display: block} .off {display: none}", 'class="off on"', False),
        ("#it {display: block} .off, p {display: none}", 'id="it" class="off"', True),
        (
            ".off {display: none !important}",
            'class="off" style="display: block"',
            False,
        ),
        (".on {display: block!important} .on {display: none}", 'class="on"', True),
        (
            ".off {display: none !important}",
            'class="off" style="display: block !important"',
            True,
        ),
        ("P {display: none}", "", False),
    ],
)
def test_conflicting_rules_follow_css_cascade(sheet, attributes, shown):
    assert render(f"<style>{sheet}</style><p {attributes}>text") == "text" * shown
