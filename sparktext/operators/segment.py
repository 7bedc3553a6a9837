"""Positions and sections of ordered lines: running counts, fixed blocks, marker ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparktext.session import materialize


def running_count(df: DataFrame, by: list[str], order_col: str, flag: Column, name: str,
                  block_size: int = 65536) -> DataFrame:
    """Add ``name`` = number of rows of the group up to and including this one where ``flag`` holds.

    ``order_col`` is an integer position (such as a line number). The prefix
    sum is split in two levels so that no task ever holds a whole group: the
    positions are cut into blocks of ``block_size``; a small table of flag
    counts per block gives each block its starting offset, and the running
    sum inside a block adds that offset. A single very long document is thus
    spread over many tasks. Rows sharing a position count together.
    """
    blk = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    marked = df.withColumn("_blk", blk).withColumn("_flag", F.coalesce(flag.cast("long"), F.lit(0)))
    per_block = marked.groupBy(*by, "_blk").agg(F.sum("_flag").alias("_c"))
    wb = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_off", F.coalesce(F.sum("_c").over(wb), F.lit(0))).drop("_c")
    wr = (Window.partitionBy(*by, "_blk").orderBy(order_col)
          .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (marked.join(offsets, [*by, "_blk"])
                  .withColumn(name, (F.col("_off") + F.sum("_flag").over(wr)).cast("long"))
                  .drop("_blk", "_flag", "_off"))


FEW_MARKS = 1 << 20  # marks that may be sent to every executor (about 32 MB)


def marks_so_far(df: DataFrame, by: list[str], order: list[str], marks: Column, name: str, inclusive: bool = True) -> DataFrame:
    """Add ``name`` = sum of ``marks`` over the rows of the group up to this one, by ``order``.

    For marks that few rows have, such as chapter headings. Their positions
    make a small table with one list per group, and every row looks its place
    up there, so the rows themselves are neither sorted nor shuffled while
    the table is small enough to be broadcast. Without ``inclusive`` the row
    itself does not count. Groups must not be null.
    """
    at = F.struct(*order)
    marked = df.select(*by, at.alias("_at"), F.coalesce(marks.cast("long"), F.lit(0)).alias("_m")).where("_m > 0")
    lists = materialize(marked.groupBy(*by).agg(F.collect_list(F.struct("_at", "_m")).alias("_marks")))
    few = (lists.agg(F.sum(F.size("_marks"))).first()[0] or 0) <= FEW_MARKS
    earlier = lambda m: m["_at"] <= at if inclusive else m["_at"] < at
    total = F.aggregate(F.filter("_marks", earlier), F.lit(0).cast("long"), lambda s, m: s + m["_m"])
    return (df.join(F.broadcast(lists) if few else lists, by, "left")
              .withColumn(name, F.coalesce(total, F.lit(0).cast("long"))).drop("_marks"))


def fixed_block(order_col: str, k: int) -> Column:
    """Block number ``floor(position / k)``; with 1-based lines block 0 holds k − 1 lines."""
    return F.floor(F.col(order_col) / F.lit(k)).cast("long")


def between_markers(df: DataFrame, by: list[str], order_col: str, start: Column, stop: Column) -> DataFrame:
    """Keep rows from the first ``start`` row (inclusive) up to the first ``stop`` row (exclusive).

    Both markers are looked for over the whole group from its first row, so
    a ``stop`` before the first ``start``, or no ``start`` at all, removes
    the group. Implemented as one aggregate of first positions joined back,
    which needs no ordering of whole groups in a single task.
    """
    firsts = (df.groupBy(*by)
                .agg(F.min(F.when(start, F.col(order_col))).alias("_first_start"),
                     F.min(F.when(stop, F.col(order_col))).alias("_first_stop"))
                .where(F.col("_first_start").isNotNull()))
    return (df.join(firsts, by)
              .where((F.col(order_col) >= F.col("_first_start"))
                     & (F.col("_first_stop").isNull() | (F.col(order_col) < F.col("_first_stop"))))
              .drop("_first_start", "_first_stop"))
