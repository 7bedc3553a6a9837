"""Operators against small cases with known answers and against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from sparktext.operators.frequency import tf_idf
from sparktext.operators.pairwise import pairwise_count, pairwise_pearson, pairwise_phi
from sparktext.operators.ranking import global_rank, top_k_exact, top_k_with_ties
from sparktext.operators.segment import between_markers, running_count


def test_tf_idf_small_case(spark):
    df = spark.createDataFrame([("d1", "a", 2), ("d1", "b", 1), ("d2", "a", 1), ("d2", "c", 3)],
                               "doc string, word string, n long")
    got = {(r["doc"], r["word"]): r["tf_idf"] for r in tf_idf(df, "doc", "word").collect()}
    assert got[("d1", "a")] == 0.0 and got[("d2", "a")] == 0.0
    assert math.isclose(got[("d1", "b")], 0.231049, abs_tol=1e-6)
    assert math.isclose(got[("d2", "c")], 0.519860, abs_tol=1e-6)


def test_top_k_with_and_without_ties(spark):
    df = spark.createDataFrame([("g", "w", 5), ("g", "x", 4), ("g", "y", 4), ("g", "z", 3)],
                               "g string, k string, v long")
    assert top_k_with_ties(df, ["g"], "v", 2).count() == 3
    exact = top_k_exact(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 2).collect()
    assert sorted(r["k"] for r in exact) == ["w", "x"]


def test_global_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    vals = [(i, rnd.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(vals, "id long, v long").repartition(5)
    got = {r["id"]: r["rk"] for r in global_rank(df, "rk", F.col("v").desc()).collect()}
    for i, v in vals:
        assert got[i] == 1 + sum(1 for _, u in vals if u > v)


def test_running_count_matches_window(spark):
    rnd = random.Random(3)
    rows = [(b, i, rnd.random() < 0.2) for b in range(3) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "book long, line long, flag boolean")
    got = {(r["book"], r["line"]): r["c"] for r in
           running_count(df, ["book"], "line", F.col("flag"), "c", block_size=37).collect()}
    for b in range(3):
        c = 0
        for (bb, i, f) in rows:
            if bb != b:
                continue
            c += int(f)
            assert got[(b, i)] == c


def test_between_markers(spark):
    lines = ["From: a", "", "Bob writes:", "> old", "good point", "k", "--", "sig"]
    df = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)] +
                               [(2, 1, "--"), (2, 2, ""), (2, 3, "body"), (3, 1, "no blank")],
                               "m long, line long, text string")
    kept = between_markers(df, ["m"], "line", F.col("text") == "", F.col("text").startswith("--"))
    got = sorted((r["m"], r["line"]) for r in kept.collect())
    assert got == [(1, 2), (1, 3), (1, 4), (1, 5), (1, 6)]


def _pairs_input(spark):
    rows = [("f1", "a"), ("f1", "a"), ("f1", "b"), ("f2", "a"), ("f2", "b"), ("f3", "a"), ("f3", "c"), ("f4", "c")]
    return spark.createDataFrame(rows, "feature string, item string")


def test_pairwise_count_small_case(spark):
    got = {(r["item1"], r["item2"]): r["n"] for r in pairwise_count(_pairs_input(spark), "item", "feature").collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1}


def test_pairwise_phi_small_case(spark):
    got = {(r["item1"], r["item2"]): r["correlation"]
           for r in pairwise_phi(_pairs_input(spark), "item", "feature").collect()}
    assert math.isclose(got[("a", "b")], 0.577350, abs_tol=1e-6)
    assert math.isclose(got[("a", "c")], -0.577350, abs_tol=1e-6)
    assert math.isclose(got[("b", "c")], -1.0, abs_tol=1e-9)
    assert got[("b", "a")] == got[("a", "b")]


def test_pairwise_phi_matches_numpy(spark):
    rnd = random.Random(11)
    items = [f"w{i}" for i in range(12)]
    rows = [(f"s{s}", w) for s in range(40) for w in items if rnd.random() < 0.3]
    df = spark.createDataFrame(rows, "feature string, item string")
    got = {(r["item1"], r["item2"]): r["correlation"] for r in pairwise_phi(df, "item", "feature").collect()}
    present = sorted({w for _, w in rows})
    feats = sorted({f for f, _ in rows})
    m = np.array([[1.0 if (f, w) in set(rows) else 0.0 for f in feats] for w in present])
    cc = np.corrcoef(m)
    for i, a in enumerate(present):
        for j, b in enumerate(present):
            if i != j:
                assert math.isclose(got[(a, b)], cc[i, j], abs_tol=1e-9)


def test_pairwise_pearson_matches_numpy(spark):
    rnd = random.Random(5)
    rows = [(g, f"w{w}", float(rnd.randint(1, 9))) for g in "pqrs" for w in range(30) if rnd.random() < 0.6]
    df = spark.createDataFrame(rows, "g string, w string, n double")
    got = {(r["item1"], r["item2"]): r["correlation"] for r in pairwise_pearson(df, "g", "w", "n").collect()}
    words_ = sorted({w for _, w, _ in rows})
    groups = sorted({g for g, _, _ in rows})
    lookup = {(g, w): n for g, w, n in rows}
    m = np.array([[lookup.get((g, w), 0.0) for w in words_] for g in groups])
    cc = np.corrcoef(m)
    for i, a in enumerate(groups):
        for j, b in enumerate(groups):
            if i != j:
                assert math.isclose(got[(a, b)], cc[i, j], abs_tol=1e-9)


def test_value_rank_with_a_hot_value(spark):
    from sparktext.operators.ranking import value_rank
    rnd = random.Random(9)
    vals = [(i, 7.0 if i % 3 == 0 else float(rnd.randint(0, 40))) for i in range(900)]
    df = spark.createDataFrame(vals, "id long, v double").repartition(6)
    for desc in (True, False):
        got = {r["id"]: r["rk"] for r in value_rank(df, "rk", "v", descending=desc).collect()}
        for i, v in vals:
            better = sum(1 for _, u in vals if (u > v if desc else u < v))
            assert got[i] == 1 + better


def test_ranks_with_many_range_partitions(spark):
    from sparktext.operators.ranking import grouped_row_number, value_rank
    rnd = random.Random(21)
    vals = [(i, i % 3, float(rnd.randint(0, 60))) for i in range(2000)]
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(vals, "id long, g long, v double").repartition(7)
        rk = {r["id"]: r["rk"] for r in global_rank(df, "rk", [F.col("v").desc(), F.col("id").asc()],
                                                   kind="row_number").collect()}
        expected = sorted(vals, key=lambda t: (-t[2], t[0]))
        assert all(rk[t[0]] == i + 1 for i, t in enumerate(expected))
        vr = {r["id"]: r["rk"] for r in value_rank(df, "rk", "v").collect()}
        assert all(vr[i] == 1 + sum(1 for _, _, u in vals if u > v) for i, _, v in vals)
        gr = grouped_row_number(df, ["g"], "v", "rn").collect()
        for g in range(3):
            got = sorted(r["rn"] for r in gr if r["g"] == g)
            assert got == list(range(1, len(got) + 1))
            by_rn = sorted((r["rn"], r["v"]) for r in gr if r["g"] == g)
            assert [v for _, v in by_rn] == sorted(v for _, gg, v in vals if gg == g)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_month_without_words_has_zero_rows(spark):
    import datetime as dt
    from sparktext.plans.companies import company_term_share_by_month, smooth_term_trends
    articles = [("1", None, dt.datetime(2016, 1, 5), "apple pear apple"), ("2", None, dt.datetime(2016, 2, 5), "..."), ("3", None, dt.datetime(2016, 3, 5), None)]
    companies = spark.createDataFrame([("c", articles)], "company string, articles array<struct<id string, heading string, published timestamp, text string>>")
    shares = company_term_share_by_month(companies, ["apple"])
    got = [(r["month"].month, r["count"], r["total"], r["share"]) for r in shares.orderBy("month").collect()]
    assert got == [(1, 2, 3, 2 / 3), (2, 0, 0, None), (3, 0, 0, None)]
    assert smooth_term_trends(shares).count() == 1
