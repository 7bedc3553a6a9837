"""Document-term matrices: count tables to sparse vectors and back.

A count table ``(document, term, n)`` is the canonical sparse matrix. A
vocabulary numbers the terms; each document becomes one row holding its
non-zero cells as ascending ``indices`` and matching ``values``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.operators.ranking import global_rank


def vocabulary(counts: DataFrame, term: str = "term", n: str = "n") -> DataFrame:
    """``(term_id, term, total)``: ids from 0 by total count descending, then term ascending.

    The numbering is a distributed sort (range partitions plus per-partition
    offsets), so a large vocabulary is never ordered inside one task.
    """
    totals = counts.groupBy(term).agg(F.sum(n).alias("total"))
    ided = global_rank(totals, "_rn", [F.col("total").desc(), F.col(term).asc()], kind="row_number")
    return ided.select((F.col("_rn") - 1).cast("int").alias("term_id"), F.col(term).alias("term"), "total")


def counts_to_vectors(counts: DataFrame, vocab: DataFrame, doc: list[str] | str, term: str = "term",
                      n: str = "n") -> DataFrame:
    """One row per document: ``size`` (vocabulary size), ascending ``indices`` and ``values``.

    Zero counts are left out. The cells of one document are gathered by a
    single aggregate on the document key.
    """
    doc = [doc] if isinstance(doc, str) else doc
    size = vocab.select(F.count(F.lit(1)).cast("int")).scalar()
    cells = (counts.where(F.col(n) != 0)
                   .join(vocab.select(F.col("term").alias(term), "term_id"), term)
                   .groupBy(*doc).agg(F.sort_array(F.collect_list(
                       F.struct("term_id", F.col(n).cast("double").alias("v")))).alias("_cells")))
    return cells.select(*doc, size.alias("size"),
                        F.transform("_cells", lambda c: c["term_id"]).alias("indices"),
                        F.transform("_cells", lambda c: c["v"]).alias("values"))


def vectors_to_counts(vectors: DataFrame, vocab: DataFrame, doc: list[str] | str, term: str = "term",
                      n: str = "count") -> DataFrame:
    """Unpack stored non-zero cells back to ``(document, term, count)`` rows."""
    doc = [doc] if isinstance(doc, str) else doc
    cells = vectors.select(*doc, F.inline(F.arrays_zip(F.col("indices").alias("term_id"),
                                                      F.col("values").alias("v"))))
    return (cells.join(vocab.select("term_id", F.col("term").alias(term)), "term_id")
                 .select(*doc, term, F.col("v").alias(n)))


def matrix_profile(counts: DataFrame, doc: str, term: str, n: str) -> DataFrame:
    """Documents, terms, non-zero cells, sparsity and total of a count table (cells with n > 0)."""
    nz = counts.where(F.col(n) > 0)
    p = nz.agg(F.countDistinct(doc).alias("documents"), F.countDistinct(term).alias("terms"),
               F.count(F.lit(1)).alias("non_zero"), F.sum(n).cast("double").alias("total"))
    cells = F.col("documents").cast("double") * F.col("terms")
    return p.select("documents", "terms", "non_zero",
                    F.when(cells > 0, 1 - F.col("non_zero") / cells).alias("sparsity"), "total")
