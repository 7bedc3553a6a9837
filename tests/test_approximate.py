"""Approximate jobs meet their stated error bounds against exact Spark counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparktext.plans import books
from sparktext.sources.tables import Tables


def test_frequent_words_bounds(spark, mid_dir):
    t = Tables(spark, mid_dir)
    exact = {r["word"]: r["n"] for r in
             books.content_words(t.book_lines, t.stop_list, ["book_id"]).groupBy("word")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n"] for r in books.approx_frequent_words(t.book_lines, t.stop_list).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
    for w, n in got.items():
        assert exact[w] >= 0.0005 * total
        assert abs(exact[w] - n) <= 0.0005 * total


def test_frequent_words_with_tiny_capacity(spark):
    from sparktext.operators.sketches import heavy_hitters
    rows = [("hot",)] * 400 + [(f"w{i % 50}",) for i in range(600)]
    df = spark.createDataFrame(rows, "word string").repartition(4)
    got = {r["item"]: r["n"] for r in heavy_hitters(df, "word", 0.2, 0.05).collect()}
    assert "hot" in got and abs(got["hot"] - 400) <= 0.05 * 1000
    assert all(k == "hot" for k in got)


def test_distinct_words_within_five_percent(spark, mid_dir):
    t = Tables(spark, mid_dir)
    exact = {r["author"]: r["d"] for r in books.line_words(t.book_lines, ["author"]).groupBy("author")
             .agg(F.countDistinct("word").alias("d")).collect()}
    got = {r["author"]: r["distinct_words"] for r in books.approx_distinct_words_by_author(t.book_lines).collect()}
    assert set(got) == set(exact)
    for a, d in exact.items():
        assert abs(got[a] - d) <= 0.05 * d


def test_line_length_quantiles_within_one_percent(spark, mid_dir):
    t = Tables(spark, mid_dir)
    from sparktext.functions.text import words
    lens = {}
    for r in t.book_lines.select("book_id", F.size(words("text")).alias("w")).where("w > 0").collect():
        lens.setdefault(r["book_id"], []).append(r["w"])
    for r in books.approx_line_length_quantiles(t.book_lines).collect():
        ws = sorted(lens[r["book_id"]])
        assert r["lines"] == len(ws)
        for value, q in ((r["median"], 0.5), (r["p90"], 0.9)):
            lo = sum(1 for x in ws if x < value)
            hi = sum(1 for x in ws if x <= value)
            target = q * len(ws)
            assert lo - 0.01 * len(ws) <= target <= hi + 0.01 * len(ws)
