"""The manifest against a plain tree, level by level, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparktext.llm.merkle import FIELDS, merkle_manifest, verified_rows

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_of(nodes):
    """Root, and for each node the siblings on its way to it."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            siblings[i] += [nodes[k ^ 1]] if k ^ 1 < len(nodes) else []
        nodes = [h(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        at = [k // 2 for k in at]
    return nodes[0], siblings


def rows_of(sizes):
    rows = [(i, f"text {i} é", lang, None if i % 3 else "s", i, 1) for lang, n in sizes.items() for i in range(n)]
    return [(k * 7 % 1009, *r[1:]) for k, r in enumerate(rows)]


@pytest.mark.parametrize("sizes", [{"aa": 1}, {"aa": 9, None: 5, "": 4, "é": 17, "z": 1, "b": 8}, {"aa": 70}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, DOCS)
    changed = docs.withColumn("n_chars", F.when(F.col("doc_id") % 5 == 0, -1).otherwise(F.col("n_chars"))).where("doc_id % 11 <> 3")
    got = {r.doc_id: r for r in verified_rows(changed, merkle_manifest(docs, block=4)).collect()}
    assert len(got) == len(rows)
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    leaf = {r[0]: h(*("-" if (v := dict(zip(names, r))[f]) is None else f"{len(str(v).encode())}:{v}" for f in FIELDS)) for r in rows}
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    ids = [sorted(r[0] for r in rows if r[2] == lang) for lang in langs]
    trees = [tree_of([leaf[i] for i in own]) for own in ids]
    root, upper = tree_of([t[0] for t in trees])
    for own, (subroot, siblings), more in zip(ids, trees, upper):
        for i, inner in zip(own, siblings):
            r = got[i]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf[i], subroot, root, h(*inner, *more))
            assert r.verified == (i % 5 != 0 and i % 11 != 3) and (r.folded_root == root) == r.verified
            assert (r.folded_root is None) == (i % 11 == 3)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert merkle_manifest(empty).count() == 0
    rows = [(1, "a", None, None, None, 0), (1, "b", None, None, None, 0), (1, "b", None, None, None, 0), (None, None, None, None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as place", "2 as digest", "3 as tree", "4 as witness")
    got = verified_rows(docs, merkle_manifest(docs)).collect()
    assert len(got) == 4 and all(r.verified for r in got)
