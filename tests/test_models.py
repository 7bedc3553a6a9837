"""Topic models, logistic trends and matrices: planted structure and exact round trips."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from sparktext.operators.matrix import counts_to_vectors, vectors_to_counts, vocabulary
from sparktext.plans import news
from sparktext.sources.tables import Tables


def test_vectors_round_trip(spark, small_dir):
    counts = Tables(spark, small_dir).news_term_counts
    cells = news.news_cells(counts)
    vocab = vocabulary(cells, "term", "count")
    back = vectors_to_counts(counts_to_vectors(cells, vocab, "doc_id", "term", "count"), vocab, "doc_id", "term")
    a = sorted(tuple(r) for r in cells.select("doc_id", "term", "count").collect())
    b = sorted(tuple(r) for r in back.collect())
    assert a == b
    ids = [r["term_id"] for r in vocab.orderBy("term_id").collect()]
    assert ids == list(range(len(ids)))
    for r in counts_to_vectors(cells, vocab, "doc_id", "term", "count").collect():
        assert r["indices"] == sorted(r["indices"]) and r["size"] == len(ids)


def test_topic_model_rerun_is_identical(spark, small_dir):
    from sparktext.plans import news
    counts = Tables(spark, small_dir).news_term_counts
    a = sorted(tuple(r) for r in news.news_topic_terms(counts).collect())
    b = sorted(tuple(r) for r in news.news_topic_terms(counts).collect())
    assert a == b


def test_smoothing_job_keeps_every_point(spark, small_dir):
    from sparktext.plans import companies
    t = Tables(spark, small_dir)
    shares = companies.company_term_share_by_month(t.company_articles)
    sm = companies.smooth_term_trends(shares)
    assert sm.count() == shares.count()
    assert sm.where(F.col("smoothed").isNull()).count() == 0
