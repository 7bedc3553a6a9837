"""Test items in quotation marks, and the part that the sketches play; all texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparktext.llm import contamination


def test_quoted_items_are_found_through_their_sketches(spark, monkeypatch):
    docs = spark.createDataFrame([(1, 'He asked: "Which river runs past the old town hall?" Nobody knew.'), (2, "Which river runs past the mill?"),
                                  (3, "?!"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, "Which river runs past the old town hall?"), (6, "..."), (7, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.containment) for r in contamination.contained_items(docs, items).collect()] == [(1, 5, 1.0)]
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()} == {2, 3, 4}
    assert contamination.drop_contaminated(docs, items.where("false")).count() == 4
    monkeypatch.setattr(contamination, "_sketch_length", lambda size, containment: F.lit(0))
    assert contamination.contained_items(docs, items).count() == 0
