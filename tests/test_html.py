"""HTML to text: the per-row helper and the column expression."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from appsift.functions.html import html_to_text, text_from_html


def test_helper_cases():
    assert text_from_html("a<br>b") == "a\nb"
    assert text_from_html("<p>a<p>b") == "a\nb\n"
    assert text_from_html("&amp;lt;") == "&lt;"
    assert text_from_html("<p>x<script>if (a</p>) {}</script>y</p>z") == "xif (a</p>) {}y\nz"
    assert text_from_html("  <!-- note --><b>hi</b> &amp; you") == "hi & you"
    assert text_from_html("x</p>y") == "x\ny"
    assert text_from_html(None) is None


def test_column_expression_uses_both_paths(spark):
    df = spark.createDataFrame([("  plain text",), ("a<br>b",), (None,)], "html string")
    got = [r.t for r in df.select(html_to_text(F.col("html")).alias("t")).collect()]
    assert got == ["plain text", "a\nb", None]


def test_simple_markup_needs_no_python_and_gives_the_same_text(spark):
    rng = random.Random(1)
    pieces = ["a", " ", "\n", "<br>", "<br />", "<p>", "</p>", "<b>", "</b>", "&amp;", "lt;", "&lt;", "&#39;", "&nbsp;", "b>", "$1", "\\"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(5000)] + ["<p>one<br>two<p>three &amp; four"]
    df = spark.createDataFrame([(t,) for t in texts], "html string")
    assert all(r.t == text_from_html(r.html) for r in df.select("html", html_to_text(F.col("html")).alias("t")).collect())

    seen = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def parser(html):
        seen.add(int(html.notna().sum()))
        return html

    from appsift.functions import html as module
    kept, module._html_text_udf = module._html_text_udf, parser
    try:
        (row,) = spark.createDataFrame([(texts[-1],)], "html string").select(html_to_text(F.col("html")).alias("t")).collect()
    finally:
        module._html_text_udf = kept
    assert row.t == "one\ntwo\nthree & four\n" and seen.value == 0
