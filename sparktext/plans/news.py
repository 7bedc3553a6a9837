"""Jobs over the news document-term matrix (``news_term_counts``).

Profiles and sentiment of the matrix, its sparse-vector form and back, and a
two-topic model with its term and document tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.operators.matrix import counts_to_vectors, matrix_profile, vectors_to_counts, vocabulary
from sparktext.operators.ranking import top_k_with_ties
from sparktext.operators.sentiment import class_lexicon
from sparktext.operators.topics import lda_on_counts

NEWS_TOPICS = 2
NEWS_SEED = 1234


def news_cells(counts: DataFrame) -> DataFrame:
    """Non-zero cells, one per (doc_id, term) even if a copy of a row arrives twice."""
    return counts.where(F.col("count") > 0).groupBy("doc_id", "term").agg(F.max("count").alias("count"))


def news_matrix_profile(counts: DataFrame) -> DataFrame:
    """Documents, terms, non-zero cells, sparsity and total of the news matrix."""
    return matrix_profile(counts, "doc_id", "term", "count")


def news_signed_term_counts(counts: DataFrame, sentiment_words: DataFrame, floor: float = 200) -> DataFrame:
    """Polarity terms with weighted count at least ``floor``, negated for negative terms."""
    pol = class_lexicon(sentiment_words, "polarity").withColumnRenamed("word", "term")
    j = counts.join(pol, "term").groupBy("term", "sentiment").agg(F.sum("count").alias("n"))
    j = j.where(F.col("n") >= floor)
    return j.withColumn("signed", F.when(F.col("sentiment") == "negative", -F.col("n")).otherwise(F.col("n")))


def news_vocabulary(counts: DataFrame) -> DataFrame:
    """The numbered news vocabulary ``(term_id, term, total)``."""
    return vocabulary(news_cells(counts), "term", "count")


def news_count_vectors(counts: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """One sparse count vector per news document over the shared vocabulary."""
    cells = news_cells(counts)
    vocab = vocab if vocab is not None else vocabulary(cells, "term", "count")
    return counts_to_vectors(cells, vocab, "doc_id", "term", "count")


def news_vector_round_trip(counts: DataFrame) -> DataFrame:
    """The stored vectors unpacked back to ``(doc_id, term, count)`` cells."""
    cells = news_cells(counts)
    vocab = vocabulary(cells, "term", "count")
    vectors = counts_to_vectors(cells, vocab, "doc_id", "term", "count")
    return vectors_to_counts(vectors, vocab, "doc_id", "term", "count")


def news_topic_model(counts: DataFrame, k: int = NEWS_TOPICS, seed: int = NEWS_SEED, terms: bool = True):
    """(vocab, features, model, beta, gamma) of the news LDA."""
    cells = news_cells(counts).withColumnRenamed("count", "n")
    return lda_on_counts(cells, ["doc_id"], k, seed, term="term", n="n", terms=terms)


def news_topic_terms(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most probable terms of each of the two news topics, ties kept."""
    beta = news_topic_model(counts)[3]
    return top_k_with_ties(beta, ["topic"], "beta", k).select("topic", "term", "beta")


def news_document_topics(counts: DataFrame) -> DataFrame:
    """Share of each news topic in each document."""
    return news_topic_model(counts, terms=False)[4]


def topic_log_ratio(beta: DataFrame, floor: float = 0.001, k: int = 10) -> DataFrame:
    """Terms most separating topics 1 and 2: log2(β2 / β1), k each way, where either β exceeds ``floor``."""
    wide = beta.groupBy("term").agg(F.max(F.when(F.col("topic") == 1, F.col("beta"))).alias("beta1"),
                                    F.max(F.when(F.col("topic") == 2, F.col("beta"))).alias("beta2"))
    wide = wide.where((F.col("beta1") > floor) | (F.col("beta2") > floor))
    wide = wide.withColumn("log_ratio", F.log2(F.col("beta2") / F.col("beta1")))
    wide = wide.withColumn("_dir", F.col("log_ratio") > 0).withColumn("_abs", F.abs("log_ratio"))
    return top_k_with_ties(wide, ["_dir"], "_abs", k).select("term", "beta1", "beta2", "log_ratio")


def news_topic_log_ratio(counts: DataFrame) -> DataFrame:
    """Terms separating the two news topics most, by log2 ratio of their probabilities."""
    return topic_log_ratio(news_topic_model(counts)[3])


# --------------------------------------------------------------------------- jobs over a table folder

def _t(spark, folder):
    from sparktext.sources.tables import Tables
    return Tables(spark, folder)


def news_matrix_profile_job(spark, folder):
    return news_matrix_profile(_t(spark, folder).news_term_counts)


def news_signed_term_counts_job(spark, folder):
    t = _t(spark, folder)
    return news_signed_term_counts(t.news_term_counts, t.sentiment_words)


def news_count_vectors_job(spark, folder):
    return news_count_vectors(_t(spark, folder).news_term_counts)


def news_vector_round_trip_job(spark, folder):
    return news_vector_round_trip(_t(spark, folder).news_term_counts)


def news_topic_terms_job(spark, folder):
    return news_topic_terms(_t(spark, folder).news_term_counts)


def news_document_topics_job(spark, folder):
    return news_document_topics(_t(spark, folder).news_term_counts)


def news_topic_log_ratio_job(spark, folder):
    return news_topic_log_ratio(_t(spark, folder).news_term_counts)


def write_news_vectors(spark, folder, out_dir):
    """Store the vocabulary ``(term_id, term, total)`` and the document vectors."""
    from sparktext.sources.tables import write_table
    counts = _t(spark, folder).news_term_counts
    write_table(news_vocabulary(counts), os.path.join(out_dir, "vocabulary"))
    vocab = spark.read.parquet(os.path.join(out_dir, "vocabulary"))
    write_table(news_count_vectors(counts, vocab), os.path.join(out_dir, "vectors"))
    return out_dir


def write_news_topics(spark, folder, out_dir):
    """Fit the news topic model and store it with its full β and γ tables."""
    from sparktext.sources.tables import save_model, write_table
    _, _, model, beta, gamma = news_topic_model(_t(spark, folder).news_term_counts)
    if model is not None:  # no model for an empty matrix
        save_model(spark, model, os.path.join(out_dir, "model"))
    write_table(beta, os.path.join(out_dir, "beta"))
    write_table(gamma, os.path.join(out_dir, "gamma"))
    return out_dir
