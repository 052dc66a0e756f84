"""Rendered pages, written out by hand."""

import time

import pytest

from tallyspark.llm.html_text import page_text, visible_text

# Small pages made up for the test.
PAGES = [
    ("<p>One<p>two <b>bold</b>\n text<br>next", "One\n\ntwo bold text\nnext"),
    ("<html><head><title>t</title><body><div>a</div><div hidden>b</div><div style='display: none'>c</div>d", "a\nd"),
    ("<ul><li>x<li>y<ol><li>1st<li>2nd</ol></ul>after", "- x\n- y\n  1. 1st\n  2. 2nd\n\nafter"),
    ("<table><tr><th>Name<th>N<tr><td>longer name<td>5</table>", "Name         N\nlonger name  5"),
    ("a<script>if (1 < 2) '</p>'</script>b<!-- <p>no --> &amp; &lt;c&gt; 1 < 2", "ab & <c> 1 < 2"),
    ("<pre>  keep\n   this</pre>x", "  keep\n   this\n\nx"),
    ("", ""), (None, None), ("<", "<"), ("<a href='x>y'>link</a", "link"),
    ("</p></div>text</body></html>tail", "texttail"),
    ('<p title="a hidden gem">a</p><div class="box hidden x" data-style="display:none">b</div>', "a\n\nb"),
    ('<p title="style=\'display:none\'">a<p HIDDEN="">b<p class=x style=display:none>c<p style="color:red;Display : none">d', "a"),
    ("<p style='display:none;display:block'>a<p style='visibility:hidden !important;visibility:visible'>b", "a"),
    ("<div hidden><div>a</div>b</div>c", "c"),
    ("<ol><li>a<ol><li>b</li></ol></li><li>c</li></ol>", "1. a\n   1. b\n2. c"),
    ("<table><tr><td><table><tr><td>a</td></tr></table></td><td>b</td></tr><tr><td>c</td><td>d</td></tr></table>",
     "a  b\nc  d"),
    ("<table><tr><th colspan=2>Both<th>N<tr><td>a<td>long cell<td>5<tr><td>b<td colspan='2'>c</table>",
     "Both          N\na  long cell  5\nb  c"),
    ("<ul><li><p>a</p><p>b</p><li><pre>c\nd</pre><li></ul>e", "- a\n  b\n- c\n  d\n- \n\ne"),
    ("<div>" * 10_000 + "<div hidden>secret</div>shown", "shown"),
    ("<div hidden>" + "<div>" * 300 + "a" + "</div>" * 300 + "b</div>c", "c"),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_pages(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize("part", ["<!", "<?", "<a ", "</i>", "<ul><li>x", "<span>", "<p>", "<br>"])
def test_time_grows_with_length(part):
    start = time.process_time()
    page_text("<b><i>" + part * (600_000 // len(part)))
    assert time.process_time() - start < 20


def test_deep_nesting_and_long_pages():
    assert page_text("<div>" * 50_000 + "x") == "x"
    assert page_text("<b>" * 9 + "word " * 100_000).count("word") == 100_000


def test_column(spark):
    frame = spark.createDataFrame(PAGES, "html string, expected string")
    assert all(r.text == r.expected for r in frame.select("expected", visible_text("html").alias("text")).collect())
