"""Layout of visible text.  All pages are made up."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from listing_lake.llm import html_text

CASES = {
    "": "",
    "plain &amp; simple": "plain & simple",
    "<p>one<p>two <b>bold</b>\n text<div>three</div>four": "one\n\ntwo bold text\n\nthree\nfour",
    "<head><title>t</title><style>p{}</style></head><body>a<script>var x='<p>';</script> b</body>": "a b",
    "<p hidden>a</p><p style='display: none'>b</p><p>d": "d",
    # Hidden from screen readers only.
    "<span aria-hidden=true>a</span> b": "a b",
    "a<![if x]>b<![x<i>c</i><!ELEMENT p>d": "abcd",
    "a<!-->b<!-- > -->c<!-- open <p>d": "abc",
    "<ul><li>a<li>b<ol start=3><li>x</li><li>y</ol><li>c</ul>": "- a\n- b\n  3. x\n  4. y\n- c",
    "<table><tr><th>name<th>n<tr><td>tea<td>12<tr><td>coffee<td>3</table>after": "name   | n\ntea    | 12\ncoffee | 3\n\nafter",
    "<table><tr><td>a<p>b</p></td><td>c</td></tr></table>": "a | c\nb |",
    "<pre>a\n  b\n\nc</pre>": "a\n  b\n\nc",
    "a<br>b<br/>c": "a\nb\nc",
    "</div></p>a</span><b><i>b</b></i>": "ab",
    "<h1>T</h1>x<!-- no --><h2>U</h2>": "T\n\nx\n\nU",
    "<select><option>a<option>b</select>": "a\nb",
    "x <img alt=y> z": "x z",
    # Cells and other content directly in a table or its sections.
    "<table><thead><th>Name<th>Price</thead><tbody><td>A<td>B</table>": "Name | Price\nA    | B",
    "<table><td>a<td>b<tr><td>c</table>": "a | b\nc",
    "<table><tbody>loose<tr><td>a<td>b</tbody></table>": "loose\na | b",
    "<table><tbody><form><tr><td>a<td>b</tr></form><tr><td>c</table>d": "a | b\nc\n\nd",
    "<table><tbody><div>x<tr><td>a</table>": "x\na",
    # A head without an end tag, and no body tag.
    "<head><title>t</title><p>Hello": "Hello",
    "<html><head>\n<meta charset=utf-8><title>t</title>\n<script>x</script>Hello <b>you</b>": "Hello you",
    "<head><noscript><img src=a></noscript><style>p{}</style></head><body>a": "a",
    "a<svg><title>t</title><defs><text>no</text></defs><path d=''/>stray<g><text x=1>North <tspan>10</tspan></text>"
    "<text>South</text></g></svg>b": "a\nNorth 10\nSouth\nb",
    "<svg/>a<svg>" + "<path/>" * 500 + "<text>b</text></svg>": "a\nb",
    "<svg><path><p>a": "a",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert html_text.visible_text(html) == CASES[html]


def test_deep_and_broken_markup():
    assert html_text.visible_text("<div>" * 5000 + "x") == "x"
    assert html_text.visible_text("<table>" * 300 + "<td>x") .strip() == "x"
    assert "a" in html_text.visible_text("a<![CDATA[<p>]]><!doctype x<a")
    assert html_text.visible_text("a" + "<a " * 50_000) == "a"  # takes hours if every tag is read to the end


@given(st.lists(st.sampled_from(
    "x & &#xD800; < > </ <! <![ <!-- --> <? <p> </p> <p/> <table> </table> <tr> <td> </td> <ul> <li> <ol> <pre> <br> "
    "<script> </script> <title> <option> <select> <a href= \" '".split()), max_size=40))
def test_no_markup_fails(parts):
    for between in ("", " "):
        html_text.visible_text(between.join(parts)).encode("utf-8")


def test_every_page_returns(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = html_text.extract_pages(pages).collect()
    assert len(rows) == pages.count() and all(r["text"] and "<p>" not in r["text"] for r in rows)
    odd = spark.createDataFrame([(None, None, None), (1, "u", ""), (1, "u", "<p>a")], "page_id long, url string, html string")
    assert sorted(r["text"] for r in html_text.extract_pages(odd).collect()) == ["", "", "a"]
    assert html_text.extract_pages(odd.limit(0)).count() == 0
