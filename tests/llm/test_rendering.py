import pytest

from scanvox.llm.rendering import render_pages, visible_text


@pytest.mark.parametrize(("page", "text"), [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two", "one\n\ntwo"),
    ("<div>a</div><div>b <b>c</b>, d</div>", "a\nb c, d"),
    ("a<br>b", "a\nb"),
    ("<ul><li>a<li>b<ol><li>x</ol></ul>end", "- a\n- b\n\n  1. x\n\nend"),
    ("<table><tr><th>n<th>value<tr><td>long name<td>1</table>", "n          value\nlong name  1"),
    ("<table><td colspan=2>a<td>b<tr><td>c<td>d<td>e</table>", "a     b\nc  d  e"),
    ("<pre>a\n  b</pre>", "a\n  b"),
    ("x<script>if (a < b) '</p>'</script><style>p{}</style>y", "xy"),
    ("a<p hidden>no</p><p style='display: none'>no</p><p title='hidden'>yes", "a\n\nyes"),
    ("<head><title>t</title></head><body>b", "b"),
    ("a<!-- <p>no</p> -->b<!doctype html>", "ab"),
    ("1 < 2 and <b", "1 < 2 and <b"),
    ("</div></p>x</td>", "x"),
    ("a<tr><td>b<td>c</tr><tr><td>d</tr>e", "a\nb  c\nd\ne"),
    ("a<xmp><b>x</b> &amp;\n  y</xmp>b", "a\n\n<b>x</b> &amp;\n  y\n\nb"),
    ("<div hidden><xmp>no</xmp><tr><td>no</tr></div>yes", "yes"),
    ("<a title=\"x>y\">link</a>", "link"),
    ("<table><li>a</li><tr><td>b</table>", "- a\nb"),
    ("<table><tr><li>a</li><td>b</table>", "- a\nb"),
])
def test_visible_text(page, text):
    assert visible_text(page) == text


def test_deep_and_long_pages():
    assert visible_text("<div>" * 5000 + "x" + "</div>" * 5000) == "x"
    assert visible_text("<b " * 20000).startswith("<b")
    assert visible_text("<b>x" * 200_000) == "x" * 200_000
    assert visible_text("<b>x</i>" * 200_000) == "x" * 200_000


def test_null_pages_and_existing_column(spark):
    df = spark.createDataFrame([(1, None, "old"), (2, "<p>a", "old")], "page_id long, html string, TEXT string")
    assert [tuple(r) for r in render_pages(df).select("page_id", "text").collect()] == [(1, ""), (2, "a")]
    assert render_pages(df.limit(0)).count() == 0
