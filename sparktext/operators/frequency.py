"""Counts, term frequency, tf-idf and frequency ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparktext.session import materialize


def count_by(df: DataFrame, keys: list[str], name: str = "n", weight: str | None = None) -> DataFrame:
    """Rows (or the sum of ``weight``) per key; map-side partial aggregation absorbs hot keys."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys).agg(agg.alias(name))


def with_group_total(df: DataFrame, keys: list[str], value: str = "n", name: str = "total") -> DataFrame:
    """Attach the sum of ``value`` over each group of ``keys`` to every row.

    Aggregate-and-join rather than a window: the aggregate is partial before
    its shuffle, so a group holding a large share of the rows never lands in
    one task, and the join is split by adaptive skew handling if needed.
    """
    if not keys:
        return df.withColumn(name, df.select(F.sum(value)).scalar())
    totals = df.groupBy(*keys).agg(F.sum(value).alias(name))
    return df.join(totals, keys, "left")


def tf_idf(counts: DataFrame, doc: list[str] | str, term: str = "word", n: str = "n") -> DataFrame:
    """Add ``total``, ``tf``, ``idf`` and ``tf_idf`` to a count table.

    The table must hold one row per (document, term). ``tf = n / Σn`` over
    the document, ``idf = ln(D / d)`` with D the documents present and d the
    documents holding the term; a term in every document scores 0. D is a
    scalar subquery, evaluated once and shipped as a constant.
    """
    doc = [doc] if isinstance(doc, str) else doc
    # Rows with a null key could never join their totals. The count table
    # feeds three branches (totals, document frequencies, the rows), so it
    # is computed once into the checkpoint folder.
    keys_present = F.col(term).isNotNull()
    for d in doc:
        keys_present = keys_present & F.col(d).isNotNull()
    counts = materialize(counts.where(keys_present))
    totals = counts.groupBy(*doc).agg(F.sum(n).alias("total"))
    dfreq = counts.groupBy(term).agg(F.count(F.lit(1)).alias("_d"))
    n_docs = totals.select(F.count(F.lit(1))).scalar()
    return (counts.join(totals, doc)
                  .join(dfreq, term)
                  .withColumn("tf", F.col(n) / F.col("total"))
                  .withColumn("idf", F.log(n_docs / F.col("_d")))
                  .withColumn("tf_idf", F.col("tf") * F.col("idf"))
                  .drop("_d"))


def frequency_ranks(counts: DataFrame, doc: list[str], term: str = "word", n: str = "n") -> DataFrame:
    """Rank of each term within its document by ``n`` descending, then term; ties get distinct ranks."""
    w = Window.partitionBy(*doc).orderBy(F.col(n).desc(), F.col(term).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("long"))
