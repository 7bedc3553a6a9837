"""Removal of lines that a document shares with an earlier one, by alignment.

Single lines are often common by chance. Documents that overlap are found
through rarer keys, the hashes of short blocks: the fewest adjacent lines
that are long enough to mean something. Each block leads from its document
to the first document that holds all of it, so a block shared by two
documents costs one comparison and a block shared by thousands costs
thousands, never millions. Any longer run of shared lines is made of such
blocks, so it is found whole, also where its single lines occurred elsewhere
before.

A pair of documents is then aligned with patience diff on the lines of its
blocks, and the aligned ones are deleted from the later document. A block out
of order there is tried with the next document that holds it, and so on until
it aligns or no earlier document holds it. Each trial deletes at least one
block, so a document with n such blocks needs n turns at most, however many
documents hold them. Several turns are taken in one pass over the data.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktext.llm.stored import stored
from sparktext.llm.workers import prepare_workers
from sparktext.sources.tables import table_path

LEAST = 25  # characters in an aligned block that is deleted
PASSAGE = 200  # characters in a block that is deleted wherever the earlier document has it
TURNS, MOST_TURNS = 4, 64  # turns in the first pass over blocks out of order; each later pass takes twice as many, up to the most

_BLOCKS = {"doc_id": pa.int64(), "version": pa.int64(), "block": pa.int64(), "copy": pa.int64(), "place": pa.int64(),
           "line_nos": pa.list_(pa.int32()), "chars": pa.list_(pa.int32())}


def block_spans(chars: list[int], least: int) -> list[tuple[int, int]]:
    """The shortest spans of lines with ``least`` characters that start or end at each line.

    Every span of that many characters is a union of these.
    """
    total, spans, start = [0, *accumulate(chars)], set(), 0
    for end in range(1, len(total)):
        while start < end and total[end] - total[start] >= least:
            spans.add((start, end))  # no shorter span starts here
            start += 1
        if start:
            spans.add((start - 1, end))  # no shorter span ends here
    return sorted(spans)


def _blocks(least: int):
    """Blocks of non-blank lines with their hash, which copy in the document it is, and place among these lines."""
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _BLOCKS.values())], names=list(_BLOCKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, version, text in zip(batch.column("doc_id").to_pylist(), batch.column("version").to_pylist(), batch.column("text")):
                lines = [(i, x) for i, line in enumerate((text.as_py() or "").split("\n")) if (x := line.strip())]
                numbers, chars, seen = [i for i, _ in lines], [len(x) for _, x in lines], Counter()
                for start, end in block_spans(chars, least):
                    block = "\n".join(x for _, x in lines[start:end]).encode("utf-8", "surrogatepass")
                    key = int.from_bytes(hashlib.blake2b(block, digest_size=8).digest(), "little", signed=True)
                    rows.append((doc_id, version, key, seen[key], start, numbers[start:end], chars[start:end]))
                    seen[key] += 1
                if len(rows) > 50_000:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)
    return run


def aligned_lines(shared: list[tuple[int, int, int, int]], least: int = LEAST, passage: int = PASSAGE) -> list[int]:
    """Line numbers of the later document that the earlier one has too.

    ``shared`` has ``(place, place in the earlier document, line number,
    length)`` for each shared line. The alignment is the longest run of
    shared lines that are in order in both documents. Its blocks of ``least``
    characters count, and other blocks from ``passage`` characters on.
    """
    shared = sorted(set(shared), key=lambda x: (x[0], -x[1]))  # of several partners of a line, a chain takes one
    tails, ends, before = [], [], [-1] * len(shared)
    for i, (_, other, _, _) in enumerate(shared):
        k = bisect_left(tails, other)
        before[i] = ends[k - 1] if k else -1
        tails[k:k + 1], ends[k:k + 1] = [other], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(shared[i])
        i = before[i]
    by_shift = sorted(shared, key=lambda x: (x[1] - x[0], x[0]))  # a moved block keeps the distance of its lines
    return sorted(_long_blocks(chain[::-1], least) | _long_blocks(by_shift, passage))


def _long_blocks(lines: list[tuple[int, int, int, int]], least: int) -> set[int]:
    """Numbers of the lines in blocks, adjacent in both documents, of ``least`` characters."""
    out, block = set(), []
    for line in [*lines, None]:
        if block and (line is None or line[0] != block[-1][0] + 1 or line[1] != block[-1][1] + 1):
            if sum(x[3] for x in block) >= least:
                out.update(x[2] for x in block)
            block = []
        block.append(line)
    return out


def aligned_in_turn(blocks: list[dict], least: int = LEAST) -> tuple[list[int], list[int]]:
    """Line numbers to delete, and which blocks are not among them, for blocks of one document.

    Each block has ``holders``, the earlier documents to try one after
    another. In every turn the blocks that lead to the same document are
    aligned with it together. One block alone is always in order.
    """
    gone, left, turn = set(), range(len(blocks)), 0
    while True:
        pairs = defaultdict(list)
        for i in left:
            if turn < len(blocks[i]["holders"]):
                holder = blocks[i]["holders"][turn]
                pairs[holder["doc_id"], holder["version"]].append((i, holder["place"]))
        if not pairs:
            return sorted(gone), sorted(left)
        aligned = set()
        for pair in pairs.values():
            lines = set(aligned_lines([(blocks[i]["place"] + k, other + k, int(n), int(c)) for i, other in pair
                                       for k, (n, c) in enumerate(zip(blocks[i]["line_nos"], blocks[i]["chars"]))], least))
            lines = lines or set(blocks[pair[0][0]]["line_nos"])
            aligned.update(i for i, _ in pair if lines.issuperset(blocks[i]["line_nos"]))
            gone |= lines
        left, turn = [i for i in left if i not in aligned], turn + 1


def _version() -> Column:
    """Tells the texts of a repeated id apart."""
    return F.xxhash64("text")


def repeated_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``(doc_id, version, lines)``: the numbers of the lines to delete, for texts that have any."""
    prepare_workers(docs.sparkSession)
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), _version().alias("version"), "text")
    blocks = stored(texts.mapInArrow(
        _blocks(least), "doc_id long, version long, block long, copy long, place long, line_nos array<int>, chars array<int>"))

    @F.pandas_udf("lines array<int>, left array<int>")
    def align(documents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([aligned_in_turn(x, least) for x in documents], columns=["lines", "left"])

    def aligned(open_blocks: DataFrame, *pair: str) -> DataFrame:
        """Lines to delete by the ``holders`` of each open block, and the blocks left, per document or per ``pair``."""
        tried = (open_blocks.groupBy("doc_id", "version", *pair)  # at most the blocks of one document
                 .agg(F.collect_list(F.struct("block", "copy", "place", "line_nos", "chars", "holders")).alias("open")))
        return stored(tried.withColumn("found", align("open")).select("doc_id", "version", "found.lines", F.transform(
            "found.left", lambda i: F.get("open", i).dropFields("holders")).alias("left")))

    key, holder = ["block", "copy"], F.struct("doc_id", "version", "place")
    first = blocks.groupBy(*key).agg(F.min(holder).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last").drop("last")
    found = aligned(blocks.join(first, key).where("first.doc_id < doc_id").withColumns(
        {"earlier": F.struct("first.doc_id", "first.version"), "holders": F.array("first")}), "earlier")
    lines, left = found.select("doc_id", "version", "lines"), found.select("doc_id", "version", F.inline("left"))
    if not left.isEmpty():
        held = stored(blocks.join(left.select(*key).distinct(), key, "left_semi").select(*key, "doc_id", "version", "place").distinct())
        numbered = held.withColumn("turn", F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "version", "place")))
    done, turns = 1, TURNS
    while not left.isEmpty():
        following = numbered.where((F.col("turn") <= done + turns) & (F.col("turn") > done)).groupBy(*key).agg(
            F.sort_array(F.collect_list(F.struct("turn", "doc_id", "version", "place"))).alias("following"))
        earlier = F.filter("following", lambda x: x["doc_id"] < F.col("doc_id"))
        found = aligned(left.join(following, key).withColumn("holders", earlier).where(F.size("holders") > 0))
        lines, left = lines.union(found.select("doc_id", "version", "lines")), found.select("doc_id", "version", F.inline("left"))
        done, turns = done + turns, min(2 * turns, MOST_TURNS)
    return (lines.where(F.size("lines") > 0).groupBy("doc_id", "version")
            .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")))


def without_repeated_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` with the lines deleted that align with an earlier document, and ``n_removed``.

    "Earlier" is by ``doc_id``. A copy of a whole document keeps its row with
    the text that is left, which may be empty. Null texts stay null, and rows
    without id stay as they are. Rows that repeat an id lose lines each by its
    own text, but none to each other. Other columns stay; a column named ``n_removed`` is
    replaced; an empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c != "n_removed"]
    found = stored(repeated_lines(docs, least)).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.map_from_entries(
        F.transform("lines", lambda x: F.struct(x, F.lit(True)))).alias("_lines"))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.map_contains_key("_lines", i)), "\n")
    # Every text may have lines to lose, so both sides are dealt by id, whatever their size.
    return docs.join(found.hint("merge"), (F.col("doc_id") == F.col("_id")) & (_version() == F.col("_version")), "left").select(
        *[F.when(F.col("_lines").isNotNull(), left).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in kept],
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_removed"))


def without_repeated_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, text, n_removed)`` for every row of ``documents``."""
    return without_repeated_lines(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
