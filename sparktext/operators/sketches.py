"""Bounded-memory summaries: frequent items with bounded error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, share: float, error: float) -> DataFrame:
    """``(item, n)`` for items that make up at least ``share`` of all non-null rows, from one pass.

    Every such item is found, none below ``share - error`` is, and counts are
    within ``error`` of the total. The summary tracks 3.5 / ``error`` items
    whatever the size of the input.
    """
    tracked = math.ceil(3.5 / error)
    most = math.ceil(1 / max(share - error, error))  # no more items can be that frequent
    found = df.select(col).where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {min(most, tracked)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.explode("top").alias("t")).select(F.col("t.item").alias("item"), F.col("t.count").alias("n"), "total")
            .where(F.col("n") >= F.lit(share) * F.col("total")).drop("total"))
