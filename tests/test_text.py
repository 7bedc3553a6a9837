"""Tokenizer expressions: words, n-grams and sentences on small built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparktext.functions.text import ngrams, round_significant, sentences, words
from sparktext.operators.tokens import tokenize_ngrams, tokenize_sentences, tokenize_words

POEM = [
    (1, "Because I could not stop for Death -"),
    (2, "He kindly stopped for me -"),
    (3, "The Carriage held but just Ourselves -"),
    (4, "and Immortality"),
]


def test_words_keep_inner_marks(spark):
    df = spark.createDataFrame([("Don't stop: _k_ v5.2.0, 1,000 well-known Café",)], "text string")
    got = df.select(words("text").alias("w")).first()["w"]
    assert got == ["don't", "stop", "_k_", "v5.2.0", "1,000", "well", "known", "café"]


def test_words_of_empty_and_null_texts(spark):
    df = spark.createDataFrame([(None,), ("",), ("---",), ("   ",)], "text string")
    assert tokenize_words(df, "text", keep=[]).count() == 0


def test_one_huge_token_does_not_overflow(spark):
    df = spark.createDataFrame([("a0" * 20000,)], "text string")
    rows = tokenize_words(df, "text", keep=[]).collect()
    assert len(rows) == 1 and len(rows[0]["word"]) == 40000


def test_poem_token_counts(spark):
    df = spark.createDataFrame(POEM, "line int, text string")
    per_line = {r["line"]: r["n"] for r in tokenize_words(df).groupBy("line").count()
                .withColumnRenamed("count", "n").collect()}
    assert per_line == {1: 7, 2: 5, 3: 6, 4: 2}
    first = tokenize_words(df).where("line = 1").orderBy("pos").select("word").collect()
    assert [r["word"] for r in first][:3] == ["because", "i", "could"]


def test_ngrams_within_lines(spark):
    df = spark.createDataFrame(POEM, "line int, text string")
    assert tokenize_ngrams(df, 2).count() == 16
    tri = tokenize_ngrams(df, 3, as_columns=False)
    assert tri.count() == 12
    assert tri.where("line = 4").count() == 0
    first = tri.where("line = 1 AND pos = 1").first()["ngram"]
    assert first == "because i could"


def test_ngram_count_matches_word_count(spark):
    texts = [("a b c d e",), ("x",), ("",), (None,), ("p q",)]
    df = spark.createDataFrame(texts, "text string")
    for n in (2, 3):
        expected = sum(max(len((t or "").split()) - n + 1, 0) for (t,) in texts)
        assert tokenize_ngrams(df, n, keep=[]).count() == expected


def test_ngram_expressions(spark):
    df = spark.createDataFrame([("the cat sat on",)], "text string")
    r = df.select(ngrams(words("text"), 3).alias("g")).first()["g"]
    assert r == ["the cat sat", "cat sat on"]


def test_sentences_split_after_terminal_runs(spark):
    df = spark.createDataFrame([(1, "Hi there. How are you?!  Fine...\r"), (2, "   "), (3, None),
                                (4, "Mr. Smith went e.g.home")], "id int, text string")
    out = {r["id"]: r["s"] for r in df.select("id", sentences("text").alias("s")).collect()}
    assert out[1] == ["hi there.", "how are you?!", "fine..."]
    assert out[2] == []
    assert out[3] is None
    assert out[4] == ["mr.", "smith went e.g.home"]
    rows = tokenize_sentences(df, keep=["id"]).where("id = 1").orderBy("sentence_no").collect()
    assert [r["sentence_no"] for r in rows] == [1, 2, 3]


def test_round_significant(spark):
    df = spark.createDataFrame([(0.1 + 0.2,), (0.3,), (0.0,), (None,)], "x double")
    vals = [r["r"] for r in df.select(round_significant(F.col("x"), 12).alias("r")).collect()]
    assert vals[0] == vals[1] == 0.3 and vals[2] == 0.0 and vals[3] is None
