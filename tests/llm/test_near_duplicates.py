"""Near duplicates where ids repeat, on made-up texts."""

from __future__ import annotations

from sparktext.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes

WORDS = [f"w{i}" for i in range(80)]


def test_an_id_with_two_texts(spark):
    first, copy, other = " ".join(WORDS), " ".join([*WORDS[:79], "new"]), " ".join(reversed(WORDS))
    rows = [(1, first), (5, copy), (5, other), (7, other + " end"), (None, first), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_classes(docs.where("doc_id is not null")).collect())
    assert got == [(1, 76, 1), (5, 76, 1), (5, 76, 5), (7, 77, 5), (9, 0, 9)]
    left = drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(0, first), (1, first), (5, other), (9, "")])


def test_large_group_of_near_copies_beside_others(spark):
    rows = []
    for i in range(300):  # each has one word of its own, so all are similar to all
        rows.append((i, " ".join([*WORDS[:i % 70], f"own{i}", *WORDS[i % 70 + 1:]])))
    for i in range(300, 340):  # these keep half of the text only, and resemble none
        rows.append((i, " ".join([*WORDS[:40], *(f"x{i}_{k}" for k in range(40))])))
    got = {r.doc_id: r.component_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 0 if i < 300 else i for i in range(340)}
