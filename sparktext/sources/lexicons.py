"""Loading and checking the sentiment lexicons and the stop list.

The score lexicon ``(word, value)`` and the class lexicons ``(word,
sentiment, lexicon)`` are merged into one long table ``(lexicon, word,
sentiment, value)`` that every sentiment job can join against. Rows that
fail the checks are kept aside with a reason instead of being silently lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.functions.text import strip_ws
from sparktext.sources.tables import SENTIMENT_WORDS, WORD_SCORES, write_table


def check_schema(df: DataFrame, expected, name: str) -> DataFrame:
    """Fail unless ``df`` has every expected column with the expected type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in expected.fields:
        if f.name not in have:
            raise ValueError(f"{name}: missing column {f.name}")
        if have[f.name] != f.dataType:
            raise ValueError(f"{name}: column {f.name} is {have[f.name].simpleString()}, "
                             f"expected {f.dataType.simpleString()}")
    return df.select(*[f.name for f in expected.fields])


def _reason(word, value=None):
    trimmed_lower = F.lower(strip_ws(word))
    r = (F.when(word.isNull(), F.lit("word is null"))
          .when(word != trimmed_lower, F.lit("word is not trimmed lower case")))
    if value is not None:
        r = r.when(value.isNull(), F.lit("value is null")) \
             .when((value < -5) | (value > 5) | (value == 0), F.lit("value outside -5..5 or zero"))
    return r


def lexicon_entries(word_scores: DataFrame, sentiment_words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lexicon table, quarantine) from the score and class lexicons.

    Score rows become lexicon 'score' with their value; class rows keep
    lexicon and class, with value +1 for 'positive', −1 for 'negative' and
    null otherwise. Identical valid rows appear once.
    """
    ws = check_schema(word_scores, WORD_SCORES, "word_scores")
    sw = check_schema(sentiment_words, SENTIMENT_WORDS, "sentiment_words")
    scores = ws.select(F.lit("score").alias("lexicon"), "word", F.lit(None).cast("string").alias("sentiment"),
                       F.col("value").cast("int"), _reason(F.col("word"), F.col("value")).alias("reason"))
    classes = sw.select("lexicon", "word", "sentiment",
                        F.when(F.col("sentiment") == "positive", 1).when(F.col("sentiment") == "negative", -1)
                        .cast("int").alias("value"),
                        _reason(F.col("word")).alias("reason"))
    rows = scores.unionByName(classes)
    good = rows.where(F.col("reason").isNull()).drop("reason").distinct()
    bad = rows.where(F.col("reason").isNotNull())
    return good, bad


def lexicon_profile(word_scores: DataFrame, sentiment_words: DataFrame) -> DataFrame:
    """Entries and percentage per class of each class lexicon and per value of the score lexicon."""
    classes = sentiment_words.groupBy("lexicon", "sentiment").agg(F.count(F.lit(1)).alias("entries"))
    scores = word_scores.groupBy(F.col("value").cast("string").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("entries")).select(F.lit("score").alias("lexicon"), "sentiment", "entries")
    both = classes.unionByName(scores)
    totals = both.groupBy("lexicon").agg(F.sum("entries").alias("_rows"))
    return both.join(totals, "lexicon").select("lexicon", "sentiment", "entries",
                                               (F.lit(100.0) * F.col("entries") / F.col("_rows")).alias("pct"))


def lexicon_load_job(spark, folder):
    from sparktext.sources.tables import Tables
    t = Tables(spark, folder)
    return lexicon_entries(t.word_scores, t.sentiment_words)[0]


def lexicon_profile_job(spark, folder):
    from sparktext.sources.tables import Tables
    t = Tables(spark, folder)
    return lexicon_profile(t.word_scores, t.sentiment_words)


def write_lexicon(spark, folder, out_dir):
    """Store the merged lexicon table and the quarantined rows with their reasons."""
    from sparktext.sources.tables import Tables
    t = Tables(spark, folder)
    good, bad = lexicon_entries(t.word_scores, t.sentiment_words)
    write_table(good, os.path.join(out_dir, "lexicon"))
    write_table(bad, os.path.join(out_dir, "quarantine"))
    return out_dir
