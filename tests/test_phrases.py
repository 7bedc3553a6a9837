"""Set phrases and character networks on small made-up books."""

from __future__ import annotations

import math

from sparktext.plans import books


def _stop(spark):
    return spark.createDataFrame([("the", "core"), ("it", "core"), (None, "core")], "word string, lexicon string")


def _lines(spark, texts, book=1):
    rows = [(i, book, "A", "T", i, t) for i, t in enumerate(texts, 10)]
    return spark.createDataFrame(rows, "line_id long, book_id long, author string, title string, line_no int, text string")


def test_collocations_by_hand(spark):
    lines = _lines(spark, ["Looking glass"] * 25 + ["looking the"] * 5 + ["red glass"] * 3 + ["the it"] * 67 + [None, "", "one"])
    (row,) = books.book_collocations(lines, _stop(spark)).collect()
    assert (row.word1, row.word2, row.n) == ("looking", "glass", 25)
    assert math.isclose(row.expected, 30 * 28 / 100)
    cells = [(25, 8.4), (5, 21.6), (3, 19.6), (67, 50.4)]
    assert math.isclose(row.log_likelihood, 2 * sum(o * math.log(o / e) for o, e in cells))


def test_pairs_expected_by_chance_are_no_collocations(spark):
    lines = _lines(spark, [f"{a} {b}" for a in ("red", "blue") for b in ("hat", "coat") for _ in range(30)])
    assert books.book_collocations(lines, _stop(spark)).isEmpty()


def test_characters_and_their_network(spark):
    texts = ["Mr Bennet met Mrs. Long.", "bennet is no name, Lady it neither", "Sir Dr Mr Darcy's horse", None, ""] + ["x"] * 5 \
        + ["Darcy saw Bennet", "Miss It stood by"] + ["x"] * 8 + ["Dr Watson alone"]
    lines = _lines(spark, texts).unionByName(_lines(spark, ["Darcy, Bennet"], book=2))
    people = {(r.book_id, r.name) for r in books.book_characters(lines, _stop(spark)).collect()}
    assert people == {(1, "Bennet"), (1, "Long"), (1, "Darcy"), (1, "Watson")}
    got = sorted(tuple(r) for r in books.book_character_network(lines, _stop(spark)).collect())
    assert got == [(1, "Bennet", "Darcy", 2), (1, "Bennet", "Long", 1), (1, "Darcy", "Long", 1)]


def test_stored_characters_and_edges(spark, mid_dir, tmp_path):
    out = books.write_book_character_network(spark, mid_dir, str(tmp_path / "network"))
    people, edges = (spark.read.parquet(f"{out}/{name}") for name in ("characters", "edges"))
    assert not people.isEmpty()
    assert edges.count() == books.book_character_network_job(spark, mid_dir).count()
