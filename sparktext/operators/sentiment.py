"""Lexicon lookups: class lexicons, score lexicons and their union as signed values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_lexicon(sentiment_words: DataFrame, lexicon: str, classes: list[str] | None = None) -> DataFrame:
    """``(word, sentiment)`` rows of one class lexicon, optionally restricted to some classes."""
    lx = sentiment_words.where(F.col("lexicon") == lexicon)
    if classes:
        lx = lx.where(F.col("sentiment").isin(*classes))
    return lx.select("word", "sentiment")


def signed_lexicon(sentiment_words: DataFrame, lexicon: str) -> DataFrame:
    """``(word, value)`` with +1 for 'positive' and −1 for 'negative' rows of a class lexicon.

    A word listed under both classes keeps both rows, so it counts once in each.
    """
    return (class_lexicon(sentiment_words, lexicon, ["positive", "negative"])
            .select("word", F.when(F.col("sentiment") == "positive", 1).otherwise(-1).alias("value")))


def lexicon_methods(word_scores: DataFrame, sentiment_words: DataFrame,
                    methods: tuple[str, ...] = ("score", "polarity", "emotion")) -> DataFrame:
    """One ``(method, word, value)`` table for several lexicons, so tokens need one join for all."""
    parts = []
    for m in methods:
        if m == "score":
            parts.append(word_scores.select(F.lit("score").alias("method"), "word", "value"))
        else:
            parts.append(signed_lexicon(sentiment_words, m).select(F.lit(m).alias("method"), "word", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup(tokens: DataFrame, lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """Inner join of token rows to a lexicon on the exact word (unmatched tokens drop out).

    The lexicon is treated as a set: identical entries listed twice match once.

    Lexicons have a fixed size; the planner broadcasts them by their size
    estimate and keeps a shuffle join as the fallback for large ones.
    """
    lexicon = lexicon.distinct()  # a repeated entry is the same entry; it must not double-count
    if word_col != "word":
        lexicon = lexicon.withColumnRenamed("word", word_col)
    return tokens.join(lexicon, word_col)
