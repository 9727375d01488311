import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from matchlake.extraction.markup import WHOLE_PAGE, Page, Selector
from matchlake.extraction.selectors import extract, first
from tests.dom import parse

# Synthetic fragments used to build deliberately malformed HTML.
HTML_FRAGMENTS = [
    *(
        "<div>",
        "<DIV\n class='a b'>",
        '<div class="b" title="x>y">',
        "</div>",
        "<div/>",
    ),
    *("<a href=x class=a>", '<a HREF="&amp;" href>', "</A >", "<p class='ab'>", "</p>"),
    *(
        "<br>",
        "</br>",
        '<img src="s"/>',
        "</nothing>",
        "<!-- <div class='a'> -->",
        "<!DOCTYPE html>",
    ),
    *("<script>'<div class=a></div>'</script>", "<STYLE class=a>a>b{}</style>"),
    *("text", " \n", "&nbsp;x&nbsp;", "&#233;", "1 < 2", " > "),
]
SELECTORS = {
    "div": Selector("div"),
    "div.a": Selector("div", "a"),
    "div.b a.a": Selector("a", "a", inside=Selector("div", "b")),
    "div div p": Selector("p", inside=Selector("div", inside=Selector("div"))),
}


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_parser_matches_reference_dom(html):
    page, tree = Page(html), parse(html)
    assert (page.text(WHOLE_PAGE), page.is_blank()) == (tree.text, not tree.text)
    for css_selector, selector in SELECTORS.items():
        actual = [
            (page.attributes(element), page.text(element))
            for element in page.find(selector)
        ]
        assert actual == [(node.attrs, node.text) for node in tree.all(css_selector)]


@settings(max_examples=500, database=None, deadline=None)
@given(st.text("<>/!-=\"' a&#;1", max_size=60))
def test_arbitrary_input_parses_without_error(html):
    page = Page(html)
    for element in page.find(Selector()):
        assert page.tag(element) and page.text(element) in page.text(WHOLE_PAGE)
        assert page.text(element).startswith(page.leading_text(element) or "")


def test_unterminated_tag_comment_or_script_is_ignored():
    for suffix in ('<a href="x', "<!-- <a>b", "<script><a>b"):
        page = Page(f"<p>kept{suffix}")
        assert (page.text(WHOLE_PAGE), page.find(Selector("a"))) == ("kept", [])


def test_deep_nesting_and_unmatched_end_tags_parse_in_linear_time():
    start_time = time.monotonic()
    page = Page("<div>" * 100_000 + "</p>" * 100_000 + "<a>end")
    assert [
        page.text(element)
        for element in page.find(Selector("a", inside=Selector("div")))
    ] == ["end"]
    assert time.monotonic() - start_time < 10


# Synthetic, deliberately corrupted text.
@pytest.mark.parametrize(
    "damage", [b"\xff", b"&#" + b"9" * 5000 + b";"], ids=["bytes", "entity"]
)
def test_undecodable_text_does_not_fail_the_job(spark, damage):
    pages_df = spark.range(1).select(
        lit(b"<p>a" + damage + b"b</p>").cast("string").alias("html")
    )
    assert (
        extract(pages_df, text=first(Selector("p"))).first().text
        == "a\N{REPLACEMENT CHARACTER}b"
    )
