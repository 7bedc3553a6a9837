"""Pair operators on heavy features, with thresholds and for chosen items, against all pairs counted plainly."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparktext.operators.pairwise import correlated_pairs, pairwise_count, pairwise_phi, strongest_partners


def _rows(seed: int, features: int = 60, items: int = 25):
    """Items of very different frequency, one feature with all items, repeated rows and null items."""
    rnd = random.Random(seed)
    rows = [(f, f"w{i:02d}") for f in range(features) for i in range(items) if rnd.random() < 0.9 / (1 + i) ** 0.8]
    rows += [(0, f"w{i:02d}") for i in range(items)] + rows[:20] + [(1, None), (2, None)]
    return rows


def _phi(rows):
    where = defaultdict(set)
    for f, w in rows:
        if w is not None:
            where[w].add(f)
    n = len(set().union(*where.values()))
    out = {}
    for a, b in itertools.permutations(where, 2):
        x, y, both = len(where[a]), len(where[b]), len(where[a] & where[b])
        spread = x * (n - x) * y * (n - y)
        if spread:
            out[a, b] = (n * both - x * y) / math.sqrt(spread)
    return out


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_counts_do_not_depend_on_the_block_size(spark, block):
    rows = _rows(1)
    per = defaultdict(set)
    for f, w in rows:
        if w is not None:
            per[f].add(w)
    expected = Counter(p for ws in per.values() for p in itertools.combinations(sorted(ws), 2))
    df = spark.createDataFrame(rows, "f long, w string")
    got = {(r.item1, r.item2): r.n for r in pairwise_count(df, "w", "f", block=block).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("above", [0.0, 0.15, 0.5, 0.9])
@pytest.mark.parametrize("block", [3, 4096])
def test_correlated_pairs_are_all_pairs_above_the_threshold(spark, above, block):
    rows = _rows(2) + [(f, w) for f in (3, 7, 9) for w in ("twin a", "twin b")]
    expected = {p: c for p, c in _phi(rows).items() if c > above}
    got = {(r.item1, r.item2): r.correlation for r in correlated_pairs(
        spark.createDataFrame(rows, "f long, w string"), "w", "f", above, block=block).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(math.isclose(got[p], expected[p], abs_tol=1e-12) for p in got)


def test_correlated_pairs_refuse_thresholds_that_need_all_pairs(spark):
    with pytest.raises(ValueError):
        correlated_pairs(spark.createDataFrame([(1, "a")], "f long, w string"), "w", "f", -0.1)


@pytest.mark.parametrize("k", [1, 4, 15, 100])
def test_strongest_partners_are_the_top_of_all_pairs(spark, k):
    # "lone" items are rare and meet none of the others, so they rank by size alone.
    rows = _rows(3) + [(100 + i, f"lone {i}") for i in range(4)] + [(100, "lone 9"), (101, "lone 9")]
    expected = set()
    for a in ("w00", "w07", "lone 1"):
        partners = {b: float(f"{c:.11e}") for (x, b), c in _phi(rows).items() if x == a}
        expected |= {(a, b) for b, c in partners.items() if sum(d > c for d in partners.values()) < k}
    df = spark.createDataFrame(rows, "f long, w string")
    chosen = spark.createDataFrame([("w00",), ("w07",), ("lone 1",), ("not there",)], "item string")
    got = [(r.item1, r.item2) for r in strongest_partners(df, "w", "f", chosen, k).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_pairs_of_empty_tables(spark):
    none = spark.createDataFrame([], "f long, w string")
    assert pairwise_count(none, "w", "f").isEmpty()
    assert correlated_pairs(none, "w", "f", 0.2).isEmpty()
    assert strongest_partners(none, "w", "f", none.select(F.col("w").alias("item")), 3).isEmpty()


def test_jobs_equal_the_ranked_and_filtered_correlations(spark, mid_dir):
    from sparktext.plans import books
    every = {(r.item1, r.item2): r.correlation for r in books.section_word_correlations_job(spark, mid_dir).collect()}
    edges = {(r.item1, r.item2) for r in books.correlation_graph_edges_job(spark, mid_dir).collect()}
    assert edges and edges == {p for p, c in every.items() if c is not None and c > 0.15}
    best = books.related_section_words_job(spark, mid_dir).collect()
    assert len({r.item1 for r in best}) == 4
    for a in {r.item1 for r in best}:
        partners = {b: float(f"{c:.11e}") for (x, b), c in every.items() if x == a and c is not None}
        assert {r.item2 for r in best if r.item1 == a} == {
            b for b, c in partners.items() if sum(d > c for d in partners.values()) < 6}
