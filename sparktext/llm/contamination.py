"""Test items inside training documents, by MinHash containment search.

A short item inside a long document shares few of the document's shingles,
so their resemblance is near zero, while its containment (the share of the
item's own shingles that the document holds) is high. Items are partitioned
by size. Each keeps the shingles with its smallest hash values as a sketch,
and the sketch length of a partition is chosen so that a document with the
wanted containment must hold one of them. Documents that do are candidates,
and their exact containment decides. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparktext.llm.rows import with_ids, without_ids
from sparktext.session import materialize
from sparktext.sources.tables import table_path

CONTAINMENT = 0.75
FEW_SHINGLES = 1 << 20  # item shingles that may be sent to every executor (about 32 MB)
_BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"  # quotation marks and other signs beside a word don't count


def _shingles(rows: DataFrame, key: str) -> DataFrame:
    """``(key, shingle)``: hashes of five consecutive words, or of all words of a shorter text."""
    # The words are a column of their own, else the text would be split again for each shingle.
    split = rows.where("text is not null").select(key, F.array_remove(F.split(F.lower("text"), _BETWEEN_WORDS), "").alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 5, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(5)]))
    return split.where(F.size("words") > 0).select(key, F.explode(hashes).alias("shingle"))


def _sized(shingles: DataFrame) -> DataFrame:
    return F.broadcast(shingles) if shingles.count() <= FEW_SHINGLES else shingles


def _sketch_length(size: Column, containment: float) -> Column:
    """Smallest hashes to keep in the item's size partition, whose largest size is a power of two."""
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(size)))
    return F.floor(largest * (1 - containment)) + 1


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of ``docs(doc_id, text)`` and ``items(item_id, text)`` where the document holds the item.

    Returns ``(doc_id, item_id, shared, item_shingles, containment)`` for
    every pair with at least ``containment`` of the item's distinct five-word
    shingles in the document; case and punctuation are ignored. A text of fewer than five
    words is one shingle, so a shorter item is only found as a whole
    document. Null, empty and blank texts and rows without id match nothing.
    Rows that repeat an id count as one text. Other columns are ignored; an
    empty table on either side gives an empty result.
    """
    by_hash = Window.partitionBy("item_id").orderBy("shingle")
    parts = _shingles(items.where("item_id is not null"), "item_id").distinct()
    sizes = parts.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    wanted = materialize(parts.join(sizes, "item_id").withColumn("place", F.row_number().over(by_hash))
                         .withColumn("sketched", F.col("place") <= _sketch_length(F.col("item_shingles"), containment))
                         .drop("place"))
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    candidates = materialize(_shingles(docs, "doc_id").join(_sized(wanted.where("sketched").select("item_id", "shingle")), "shingle")
                             .select("doc_id", "item_id").distinct())
    held = _shingles(with_ids(docs, materialize(candidates.select("doc_id").distinct())), "doc_id").join(_sized(wanted), "shingle")
    return (held.select("doc_id", "item_id", "item_shingles", "shingle").distinct().join(candidates, ["doc_id", "item_id"], "left_semi")
            .groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"), F.first("item_shingles").alias("item_shingles"))
            .withColumn("containment", F.col("shared") / F.col("item_shingles"))
            .where(F.col("containment") >= containment))


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that hold one of ``items``.

    Null texts and rows without an id stay; of an id that occurs more than
    once all rows go if one of them holds an item. Columns stay as they are;
    without items every row stays, and an empty table gives an empty result.
    """
    return without_ids(docs, materialize(contained_items(docs, items, containment).select("doc_id").distinct()))


def contained_items_table(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` inside any row of ``documents``."""
    return contained_items(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
