import re

import pytest
from pyspark.sql import functions as F

from meridian.functions.text import (
    collapse_whitespace, html_unescape, letter_tokens, strip_leading_zeros, wrap_text)


def brute_wrap(text, width):
    words = text.split()
    lines, cur = [], ""
    for w in words:
        while len(w) > width:
            if cur:
                lines.append(cur)
                cur = ""
            lines.append(w[:width])
            w = w[width:]
        if not w:
            continue
        if not cur:
            cur = w
        elif len(cur) + 1 + len(w) <= width:
            cur += " " + w
        else:
            lines.append(cur)
            cur = w
    if cur:
        lines.append(cur)
    return "\n".join(lines)


@pytest.mark.parametrize("width", [5, 12, 40])
def test_wrap_matches_greedy(spark, width):
    texts = ["a b c", "alpha  beta\tgamma\n\ndelta", "x" * 93 + " yy zzz", "  ", "",
             "one two three four five six seven eight nine ten eleven", "abcdefghijkl mn"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = [r.w for r in df.select(wrap_text(F.col("t"), width).alias("w")).collect()]
    assert got[:-1] == [brute_wrap(t, width) for t in texts]
    assert got[-1] is None
    for t, w in zip(texts, got):
        assert all(len(line) <= width for line in w.split("\n"))
        if all(len(word) <= width for word in t.split()):
            assert " ".join(w.replace("\n", " ").split()) == " ".join(t.split())


def test_strip_and_tokens(spark):
    df = spark.createDataFrame([("017033", "Hello, Wörld! x2y"), ("000000", None)], "c string, t string")
    rows = df.select(strip_leading_zeros(F.col("c")).alias("c"),
                     letter_tokens(F.col("t")).alias("k")).collect()
    assert rows[0].c == "17033" and rows[1].c == ""
    assert rows[0].k == re.findall("[a-z]+", "hello, wörld! x2y")


def test_html_unescape_and_collapse(spark):
    df = spark.createDataFrame([("O&#39;Dell &amp; co &lt;b&gt; &amp;lt;",), ("a \n\t b",)], "t string")
    rows = df.select(html_unescape(F.col("t")).alias("u"), collapse_whitespace(F.col("t")).alias("c")).collect()
    assert rows[0].u == "O'Dell & co <b> &lt;"
    assert rows[1].c == "a b"


def test_html_unescape_covers_names_and_all_code_points(spark):
    cases = {"&#8217;&#x2019;&rsquo;": "’’’", "&eacute;&#128512;": "é😀", "&amp;lt; &lt;": "&lt; <",
             "&#38;gt; &gt;": "&gt; >", "&nosuch; &#0; &#xD800; & &;": "&nosuch; &#0; &#xD800; & &;", "": ""}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", html_unescape(F.col("t")).alias("u"))
    assert {r.t: r.u for r in rows.collect()} == cases
