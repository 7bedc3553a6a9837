"""Jobs over news articles collected per company (``company_articles``, nested).

The nested collections are flattened to one row per article; the texts feed
tf-idf by company, finance-lexicon sentiment and monthly word shares.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.operators.frequency import count_by, tf_idf
from sparktext.operators.ranking import top_k_exact, top_k_with_ties
from sparktext.operators.sentiment import class_lexicon, lookup
from sparktext.operators.series import gather_series, smoothed_values
from sparktext.operators.tokens import remove_stop_words, tokenize_words


def company_article_flatten(companies: DataFrame) -> DataFrame:
    """One row per article with its company; empty collections give no rows."""
    return companies.select("company", F.inline("articles")).select("company", "id", "heading", "published", "text")


def company_words(companies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Word occurrences of all article texts, with the company (stop words kept)."""
    arts = company_article_flatten(companies)
    return tokenize_words(arts, "text", keep=keep or ["company"], pos_col=None)


def company_tf_idf(companies: DataFrame, k: int = 8) -> DataFrame:
    """The k most distinctive words per company (documents = companies); words with digits removed."""
    toks = company_words(companies).where(~F.col("word").rlike(r"\p{Nd}"))
    scored = tf_idf(count_by(toks, ["company", "word"]), "company", "word")
    return top_k_with_ties(scored, ["company"], "tf_idf", k, significant=12).select(
        "company", "word", "n", "tf", "idf", "tf_idf")


def company_positivity(companies: DataFrame, sentiment_words: DataFrame) -> DataFrame:
    """Finance-lexicon positive and negative word counts per company and their balance."""
    counts = count_by(company_words(companies), ["company", "word"])
    m = lookup(counts, class_lexicon(sentiment_words, "finance"))
    per = m.groupBy("company").agg(
        F.sum(F.when(F.col("sentiment") == "positive", F.col("n")).otherwise(0)).cast("long").alias("positive"),
        F.sum(F.when(F.col("sentiment") == "negative", F.col("n")).otherwise(0)).cast("long").alias("negative"))
    both = F.col("positive") + F.col("negative")
    return per.withColumn("score", F.when(both > 0, (F.col("positive") - F.col("negative")) / both))


def company_sentiment_words(companies: DataFrame, sentiment_words: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent words of each finance class, ties broken by word."""
    counts = count_by(company_words(companies), ["word"])
    m = lookup(counts, class_lexicon(sentiment_words, "finance"))
    return top_k_exact(m, ["sentiment"], [F.col("n").desc(), F.col("word").asc()], k).select("sentiment", "word", "n")


def company_word_contributions(companies: DataFrame, stop_list: DataFrame, word_scores: DataFrame,
                               k: int = 12) -> DataFrame:
    """Non-stop words with the largest |n·score| over all articles, ties kept."""
    counts = count_by(remove_stop_words(company_words(companies), stop_list), ["word"])
    m = lookup(counts, word_scores).withColumn("contribution", (F.col("n") * F.col("value")).cast("long"))
    m = m.withColumn("_abs", F.abs("contribution"))
    return top_k_with_ties(m, [], "_abs", k).select("word", "n", "value", "contribution")


def company_term_share_by_month(companies: DataFrame, terms: list[str] | None = None, n_terms: int = 6) -> DataFrame:
    """Monthly share of chosen words, with zero rows for months where a word is absent.

    A month whose articles hold no word at all has a null share.

    Month totals are computed first; only then are the chosen terms expanded
    over the (few) months, so the grid never covers the whole vocabulary.
    """
    arts = company_article_flatten(companies).where(F.col("published").isNotNull()) \
        .withColumn("month", F.date_trunc("month", "published"))
    toks = tokenize_words(arts, "text", keep=["month"], pos_col=None)
    per = count_by(toks, ["month", "word"], "count")
    words = per.groupBy("month").agg(F.sum("count").alias("_words"))
    totals = (arts.select("month").distinct().join(words, "month", "left")  # also months whose articles hold no word
                  .select("month", F.coalesce("_words", F.lit(0)).alias("total")))
    if terms is None:
        overall = count_by(per.withColumnRenamed("count", "_c"), ["word"], weight="_c")
        chosen = top_k_exact(overall, [], [F.col("n").desc(), F.col("word").asc()], n_terms)
        term_list = chosen.select(F.sort_array(F.collect_list("word"))).scalar()
    else:
        term_list = F.array(*[F.lit(t) for t in terms])
    grid = totals.select("month", "total", F.explode(term_list).alias("term"))
    counts = per.withColumnRenamed("word", "term")
    out = grid.join(counts, ["month", "term"], "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)))
    return out.select("month", "term", F.col("count").cast("long"), "total",
                      F.try_divide("count", "total").alias("share"))


def smooth_term_trends(shares: DataFrame) -> DataFrame:
    """Local quadratic smoothing (tricube weights, span 0.75) of each term's monthly share series.

    A series holds one value per month. Terms with the same months are
    smoothed together by one matrix of weights.
    """
    series = gather_series(shares.where(F.col("share").isNotNull()), ["term"], "month", ["share"])
    days = F.transform("month", lambda m: F.unix_seconds(m) / 86400)
    smoothed = series.withColumn("smoothed", smoothed_values(series, days, "share"))
    return smoothed.select("term", F.inline(F.arrays_zip("month", "share", "smoothed")))


# --------------------------------------------------------------------------- jobs over a table folder

def _t(spark, folder):
    from sparktext.sources.tables import Tables
    return Tables(spark, folder)


def company_article_flatten_job(spark, folder):
    return company_article_flatten(_t(spark, folder).company_articles)


def company_tf_idf_job(spark, folder):
    return company_tf_idf(_t(spark, folder).company_articles)


def company_positivity_job(spark, folder):
    t = _t(spark, folder)
    return company_positivity(t.company_articles, t.sentiment_words)


def company_sentiment_words_job(spark, folder):
    t = _t(spark, folder)
    return company_sentiment_words(t.company_articles, t.sentiment_words)


def company_word_contributions_job(spark, folder):
    t = _t(spark, folder)
    return company_word_contributions(t.company_articles, t.stop_list, t.word_scores)


def company_term_share_by_month_job(spark, folder):
    return company_term_share_by_month(_t(spark, folder).company_articles)


def smooth_term_trends_job(spark, folder):
    return smooth_term_trends(company_term_share_by_month_job(spark, folder))


def write_company_articles(spark, folder, out_path):
    """Store the flat article table."""
    from sparktext.sources.tables import write_table
    return write_table(company_article_flatten_job(spark, folder), out_path)


def write_term_share(spark, folder, out_dir):
    """Store the monthly share table of the chosen words."""
    from sparktext.sources.tables import write_table
    return write_table(company_term_share_by_month_job(spark, folder), os.path.join(out_dir, "term_share"))
