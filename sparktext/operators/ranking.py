"""Top-k per group, with or without ties, and ordered positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparktext.functions.text import round_significant
from sparktext.session import materialize


def _orders(order) -> list[Column]:
    return [F.col(o).desc() if isinstance(o, str) else o for o in (order if isinstance(order, list) else [order])]


def top_k_with_ties(df: DataFrame, by: list[str], order, k: int, significant: int | None = None) -> DataFrame:
    """Rows whose ``rank()`` within ``by`` is at most k (ties at the cut all kept).

    ``order`` is a column name (taken descending) or a list of sort
    expressions. With ``significant`` the first sort key is compared after
    rounding to that many significant digits, so values that differ only in
    the last bits of a floating-point sum tie. A filter on the rank lets
    Spark place a partial group limit before the shuffle, so at most k rows
    (plus ties) per group and partition are moved.
    """
    orders = _orders(order)
    tmp = df
    if significant is not None:
        first = order[0] if isinstance(order, list) else order
        name = first if isinstance(first, str) else None
        if name is None:
            raise ValueError("significant rounding needs the first order key given by name")
        tmp = tmp.withColumn("_rk_key", round_significant(F.col(name), significant))
        orders = [F.col("_rk_key").desc()] + orders[1:]
    w = Window.partitionBy(*by).orderBy(*orders) if by else Window.orderBy(*orders)
    return tmp.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= k).drop("_rank", "_rk_key")


def top_k_exact(df: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    """At most k rows per group: ``row_number()`` under a total order (add tie-breakers to ``order``)."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def rank_column(df: DataFrame, name: str, order: list[Column], by: list[str] | None = None,
                kind: str = "rank") -> DataFrame:
    """Add a rank column (``rank`` or ``row_number``) under ``order``."""
    fn = {"rank": F.rank, "row_number": F.row_number, "dense_rank": F.dense_rank}[kind]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, fn().over(w).cast("long"))


def global_rank(df: DataFrame, name: str, order: Column | list[Column], kind: str = "rank") -> DataFrame:
    """``rank()`` (or ``row_number()``) over the whole table without sending it through one task.

    The table is range-partitioned on the sort key, which keeps equal keys in
    one partition and orders the partitions. Each partition ranks its rows
    locally, and the rows of all earlier partitions (a table with one row
    per partition) give its offset.
    """
    fn = {"rank": F.rank, "row_number": F.row_number}[kind]
    order = order if isinstance(order, list) else [order]
    # Stored once, so the sizes and the local ranks see the same partition
    # ids, also if a stage is recomputed after an executor is lost.
    ranged = materialize(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))).drop("_cnt")
    local = ranged.withColumn("_local", fn().over(Window.partitionBy("_pid").orderBy(*order)))
    return (local.join(F.broadcast(offsets), "_pid")
                 .withColumn(name, (F.col("_local") + F.col("_off")).cast("long"))
                 .drop("_pid", "_local", "_off"))


def value_rank(df: DataFrame, name: str, key: str, descending: bool = True) -> DataFrame:
    """``rank()`` of every row by one column over the whole table, safe for heavily repeated values.

    rank = 1 + number of rows with a strictly better value. The rows per
    distinct value come from a partial aggregate (a value held by a third of
    the table is one row there), the distinct values are numbered with
    :func:`global_rank` (each value is unique, so no range partition is hot),
    and the ranks are joined back on the value.
    """
    per_value = df.groupBy(key).agg(F.count(F.lit(1)).alias("_cnt")).where(F.col(key).isNotNull())
    order = F.col(key).desc() if descending else F.col(key).asc()
    numbered = global_rank(per_value, "_pos", order, kind="row_number")
    # Rows before each value: a running sum inside blocks of 65,536 values
    # plus the totals of all earlier blocks (a table with one row per block).
    ranked = (numbered.withColumn("_blk", F.floor(F.col("_pos") / F.lit(1 << 16)))
                      .withColumn("_before", F.sum("_cnt").over(
                          Window.partitionBy("_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1))))
    block_totals = ranked.groupBy("_blk").agg(F.sum("_cnt").alias("_bt"))
    block_offsets = block_totals.withColumn(
        "_boff", F.coalesce(F.sum("_bt").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))).drop("_bt")
    ranks = (ranked.join(block_offsets, "_blk")
                   .select(key, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_boff") + 1).cast("long").alias(name)))
    return df.join(ranks, key, "left")


def grouped_row_number(df: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """1-based position of each row by ``value`` within its group, without a group ever in one task.

    Rows are range-partitioned on (group, value), so a large group spreads
    over several partitions. Each partition numbers its part of each group,
    and the rows of the same group in earlier partitions (a small table of
    one row per group and partition) give the offset.
    """
    keys = [F.col(b) for b in by]
    ranged = materialize(df.repartitionByRange(*keys, F.col(value)).withColumn("_pid", F.spark_partition_id()))
    sizes = ranged.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_cnt")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *by).orderBy(value)))
    return (local.join(offsets, [*by, "_pid"])
                 .withColumn(name, (F.col("_local") + F.col("_off")).cast("long"))
                 .drop("_pid", "_local", "_off"))
