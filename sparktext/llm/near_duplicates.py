"""Near-duplicate documents by an exact Jaccard join on word shingles.

The join never compares all pairs. The shingles of a text are put into one
global order, rare ones first. Two texts that are similar enough must share
a shingle among the first few of each (prefix filter), and the first one they
share must leave enough shingles after it in both (length and positional
filter). Of the rest, a bitmap of each text's shingles shows how many the other
cannot have (suffix filter). Only pairs that pass all filters are compared,
once each, on their whole shingle sets.

A group of thousands of near copies would still have millions of similar
pairs. The class of a document needs only enough of them to connect the
group. So the documents that share a shingle are first compared with one
pivot, the one with the fewest rarer shingles: it has the fewest changes of
its own and is similar to most of the others. After that, every pair that
passes the filters and still lies in two classes is compared. Pairs inside
one class cannot change the result; no other pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from sparktext.llm.components import connected_components
from sparktext.llm.rows import with_ids, without_ids
from sparktext.llm.shingles import WIDTH, distinct_sorted, group_shingles, sequence_hashes, word_groups
from sparktext.llm.stored import stored
from sparktext.llm.workers import prepare_workers
from sparktext.sources.tables import table_path

SIMILARITY = 75  # percent of the union that two shingle sets must share
BITS = 4  # or more, in the bitmap of a text for each of its shingles
COUNTED = 1 << 21  # shingles counted together when looking for frequent ones
FREQUENT = 8  # copies among those that make a shingle frequent
ORDERED = 1 << 19  # most frequent shingles that get a place in the order; the rest counts as rare
REMEMBERED = 1 << 20  # texts of a task whose copies are skipped
HASH_BITS = 58  # of an order value; the bits above hold the frequency


def _shingle_sets(batch: pa.RecordBatch, width: int):
    """Groups of a batch: first row, hash of each text's words, distinct shingles, shingles per text."""
    row = 0
    for words, counts in word_groups(batch.column("text").to_pylist()):
        values, sizes = distinct_sorted(*group_shingles(words, counts, width))
        yield row, sequence_hashes(words, counts), values, sizes
        row += len(counts)


def _bitmap(shingles: np.ndarray) -> bytes:
    """Which hash values the shingles have. Its size is a power of two, so that halves can be laid over each other."""
    bits = np.zeros(8 * max(1, BITS * (1 << (len(shingles) - 1).bit_length()) // 8) if len(shingles) else 8, bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def _most_shared(a: np.ndarray, n_a: int, b: np.ndarray, n_b: int) -> int:
    """The most shingles that two texts can share by their bitmaps and sizes."""
    while len(a) > len(b):
        a = a[:len(a) // 2] | a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] | b[len(b) // 2:]
    return min(n_a - int(np.bitwise_count(a & ~b).sum()), n_b - int(np.bitwise_count(b & ~a).sum()))


def _profile(width: int):
    """Per document its size, text hash and bitmap; in rows without a bitmap, frequent shingles."""
    def frequent(held):
        values, n = np.unique(np.concatenate(held), return_counts=True)
        often = n >= FREQUENT
        k = int(often.sum())
        return pa.RecordBatch.from_arrays([
            pa.nulls(k, pa.int64()), pa.array(n[often].astype(np.int64)), pa.array(values[often].view(np.int64)),
            pa.nulls(k, pa.binary())], names=names)

    names = ["doc_id", "n", "key", "bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row, keys, values, sizes in _shingle_sets(batch, width):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[row:row + len(keys)].cast(pa.int64()), pa.array(sizes.astype(np.int64)), pa.array(keys.view(np.int64)),
                    pa.array([_bitmap(x) for x in np.split(values, np.cumsum(sizes)[:-1])], pa.binary())], names=names)
                held.append(values)
                size += len(values)
                if size >= COUNTED:
                    yield frequent(held)
                    held, size = [], 0
        if held:
            yield frequent(held)
    return run


def _prefixes(width: int, percent: int, common: np.ndarray, rank: np.ndarray):
    """The shingles of each text that the prefix filter needs, with their places in the order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, keys, values, sizes in _shingle_sets(batch, width):
                order = values >> np.uint64(64 - HASH_BITS)
                if len(common) and len(values):
                    at = np.minimum(np.searchsorted(common, values), len(common) - 1)
                    order |= np.where(common[at] == values, rank[at], 0).astype(np.uint64) << np.uint64(HASH_BITS)
                ends = np.cumsum(sizes)
                needed = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                for i, (key, a, b) in enumerate(zip(keys.tolist(), (ends - sizes).tolist(), ends.tolist())):
                    if key in seen:
                        needed[i] = 0  # a copy of an earlier text of this task
                    else:
                        seen.add(key)
                        order[a:b].sort()
                if len(seen) > REMEMBERED:
                    seen.clear()
                place = np.arange(len(values)) - np.repeat(ends - sizes, sizes)
                keep = place < np.repeat(needed, sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(order[keep].view(np.int64)), pa.array(np.repeat(keys.view(np.int64), needed)),
                    pa.array(np.repeat(sizes, needed).astype(np.int32)), pa.array(place[keep].astype(np.int32))],
                    names=["shingle", "key", "n", "place"])
    return run


def _verify(width: int, percent: int):
    """Keep the pairs whose whole shingle sets are similar enough; texts of a repeated id that are not meant have another hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)
        for batch in batches:
            links = []
            right = _each_set(batch.column("text_v").to_pylist(), width)
            for k, (u, v, (key, values)) in enumerate(zip(batch.column("u").to_pylist(), batch.column("v").to_pylist(), right)):
                if last[0] != u:
                    last = next(_each_set([batch.column("text_u")[k].as_py()], width))
                both = np.concatenate((last[1], values))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                links.append(last[0] == u and key == v and 100 * shared >= percent * (len(both) - shared) and shared > 0)
            yield batch.select(["u", "v"]).filter(pa.array(links, pa.bool_()))
    return run


def _each_set(texts: list[str | None], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hash and distinct shingles of each text."""
    for words, counts in word_groups(texts):
        values, sizes = distinct_sorted(*group_shingles(words, counts, width))
        yield from zip(sequence_hashes(words, counts).view(np.int64).tolist(), np.split(values, np.cumsum(sizes)[:-1]))


def _suffix_filter(percent: int):
    """Keep the pairs whose bitmaps leave room for enough common shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [[np.frombuffer(x, np.uint8) for x in batch.column(side).to_pylist()] for side in ("bits_u", "bits_v")]
            sizes = [batch.column(side).to_pylist() for side in ("n_u", "n_v")]
            keep = [(100 + percent) * _most_shared(a, m, b, n) >= percent * (m + n) for a, b, m, n in zip(*bits, *sizes)]
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return run


@F.pandas_udf(LongType())
def _text_key(text: pd.Series) -> pd.Series:
    """The hash by which the join knows a text."""
    found = [sequence_hashes(words, counts) for words, counts in word_groups(text)]
    return pd.Series(np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64))


def _shared_prefixes(prefixes: DataFrame) -> DataFrame:
    """The prefix shingles that can link: ``(shingle, key, n, place)``."""
    # A shingle of one text only cannot link. Frequent ones are in several texts for certain, so
    # they need no count, and a salt spreads them over the tasks.
    frequent = F.shiftright("shingle", HASH_BITS) > 0
    salt = F.when(frequent, F.pmod("key", F.lit(1024))).otherwise(0)
    held = Window.partitionBy("shingle", "salt")
    # Copies of a text in several tasks would cancel each other in the hash of the holders, so one of them counts.
    again = F.lag("key").over(held.orderBy("key")).eqNullSafe(F.col("key"))
    shared = (prefixes.withColumn("salt", salt).withColumn("again", again).where("not again")
              .withColumn("holders", F.count("*").over(held))
              .withColumn("one", F.when(frequent, F.col("shingle")).otherwise(F.bit_xor(F.xxhash64("key")).over(held)))
              .withColumn("two", F.when(frequent, F.lit(0)).otherwise(F.bit_xor(F.xxhash64(F.lit(1), "key")).over(held)))
              .where(frequent | (F.col("holders") > 1)))
    # Near copies share many shingles. Those with the same holders lead to the same pairs, and the
    # first of them is enough; "one" and "two" are a hash of the holders.
    shared = stored(shared.groupBy("one", "two", "key").agg(F.min(F.struct("shingle", "n", "place")).alias("s"))
                    .select("s.shingle", "key", "s.n", "s.place"))
    several = shared.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    return stored(shared.join(several, "shingle", "left_semi"))


def _first_shared(a: str, b: str, percent: int) -> Column:
    """Length and positional filter: whether ``a`` and ``b`` can be similar if this is the first shingle they share."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (100 + percent) * left >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _links(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, percent: int, width: int) -> DataFrame:
    """The similar ones among the stored ``pairs(u, v)``, decided on the whole texts."""
    def sized(side: str) -> DataFrame:
        return sketches.select(F.col("key").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}"))

    pairs = stored(pairs.join(sized("v"), "v").join(sized("u"), "u").mapInArrow(_suffix_filter(percent), "u long, v long"))
    for side in ("u", "v"):
        pairs = pairs.join(sketches.select(F.col("key").alias(side), F.col("doc_id").alias(f"doc_{side}")), side)
    pairs = stored(pairs)
    texts = with_ids(docs, stored(pairs.selectExpr("explode(array(doc_u, doc_v)) as doc_id").distinct()))
    # The text of u, which may be in many pairs, is joined last and not shuffled with each of them.
    return stored(pairs.join(texts.select(F.col("doc_id").alias("doc_v"), F.col("text").alias("text_v")), "doc_v")
                  .join(texts.select(F.col("doc_id").alias("doc_u"), F.col("text").alias("text_u")), "doc_u")
                  .select("u", "v", "text_u", "text_v").mapInArrow(_verify(width, percent), "u long, v long"))


def _pivot_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Each text with the pivot ``u`` of each of its shingles."""
    holder = F.struct((F.col("place") / F.col("n")).alias("before"), "key", "n", "place")
    pivots = shared.groupBy("shingle").agg(F.min(holder).alias("pivot"))
    met = (shared.withColumn("own", F.struct("key", "n", "place")).join(pivots, "shingle")
           .where((F.col("own.key") != F.col("pivot.key")) & _first_shared("own", "pivot", percent)))
    return (met.groupBy(F.least("own.key", "pivot.key").alias("low"), F.greatest("own.key", "pivot.key").alias("high"))
            .agg(F.min("pivot.key").alias("u")).select("u", F.when(F.col("u") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("v")))


def _open_pairs(shared: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs that pass the filters and lie in two classes.

    Under each shingle the class with the most holders, which may be a large
    part of the corpus, meets only the holders in other classes.
    """
    rows = stored(shared.join(classes, shared.key == classes.node, "left").select(
        "shingle", "key", "n", "place", F.coalesce("component", "key").alias("component")))
    main = (rows.groupBy("shingle", "component").agg(F.count("*").alias("holders"))
            .groupBy("shingle").agg(F.max(F.struct("holders", "component")).alias("main"), F.count("*").alias("classes"))
            .where("classes > 1").select("shingle", F.col("main.component").alias("main")))
    others = rows.join(main, "shingle").where("component <> main")
    return (others.alias("a").join(rows.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                                   & ((F.col("b.component") == F.col("a.main")) | (F.col("a.key") < F.col("b.key"))) & _first_shared("a", "b", percent))
            .select(F.least("a.key", "b.key").alias("u"), F.greatest("a.key", "b.key").alias("v")).distinct())


def _text_classes(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """``(doc_id, n, key, component_id)`` for each row of ``docs``; ``key`` is the hash of its words."""
    prepare_workers(docs.sparkSession)
    profile = stored(docs.select("doc_id", "text").mapInArrow(_profile(width), "doc_id long, n long, key long, bits binary"))
    documents = profile.where("bits is not null")
    docs = docs.where("doc_id is not null").select("doc_id", "text")

    common = (profile.where("bits is null").groupBy("key").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "key").limit(ORDERED).toPandas())
    values = common["key"].to_numpy(np.int64).view(np.uint64)
    rank = np.minimum(2 * np.log2(np.maximum(common["n"].to_numpy(np.float64), 2)), 31).astype(np.uint64)
    by_value = np.argsort(values)
    shared = _shared_prefixes(docs.mapInArrow(
        _prefixes(width, percent, values[by_value], rank[by_value]), "shingle long, key long, n int, place int"))

    texts = documents.where("n > 0 and doc_id is not null")
    sketches = stored(texts.join(shared.select("key").distinct(), "key", "left_semi")
                      .groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits")))
    tested = stored(_pivot_pairs(shared, percent))
    links = _links(tested, docs, sketches, percent, width)
    compared = tested.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    rest = _open_pairs(shared, connected_components(links), percent).join(compared, ["u", "v"], "left_anti")
    classes = connected_components(links.union(_links(stored(rest), docs, sketches, percent, width)))

    firsts = texts.groupBy("key").agg(F.min("doc_id").alias("first"))
    own = stored(firsts.join(classes, firsts.key == classes.node, "left").select("key", "first", "component"))
    lowest = own.where("component is not null").groupBy("component").agg(F.min("first").alias("lowest"))
    found = own.join(lowest, "component", "left").select("key", F.coalesce("lowest", "first").alias("component_id"))
    return (documents.withColumn("known", F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("key")))
            .join(found.withColumnRenamed("key", "known"), "known", "left")
            .select("doc_id", "n", "key", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def near_duplicate_classes(docs: DataFrame, percent: int = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """Class of each row of ``docs(doc_id, text)``: ``(doc_id, n_shingles, component_id)``.

    Two texts are linked when their sets of ``width``-word shingles share at
    least ``percent`` percent of their union; ``component_id`` is the
    smallest ``doc_id`` that links reach. Equal word sequences are one text
    here and are compared once. A text without words (null, empty, blank) is
    linked with nothing. Every row is returned; where an id occurs with
    several texts, each has a class of its own. A row without an id keeps a
    null class. Other columns are ignored; an empty table gives an empty
    result.
    """
    return _text_classes(docs, percent, width).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest id.

    Texts without words and rows without an id stay. Where an id occurs with
    several texts, only those go that a document with a smaller id resembles;
    rows that repeat an id and a text stay or go together. Columns stay as
    they are; an empty table gives an empty result.
    """
    classes = stored(_text_classes(docs, percent, width).where("doc_id is not null")
                     .select("doc_id", "key", (F.col("doc_id") != F.col("component_id")).alias("copy")))
    ids = stored(classes.groupBy("doc_id").agg(F.count_if("copy").alias("copies"), F.count("*").alias("rows")).where("copies > 0"))
    left = without_ids(docs, ids.select("doc_id"))
    mixed = ids.where("copies < rows").select("doc_id")
    if mixed.isEmpty():
        return left
    copies = classes.where("copy").select("doc_id", F.col("key").alias("_key")).distinct()
    return left.union(with_ids(docs, mixed).withColumn("_key", _text_key("text")).join(copies, ["doc_id", "_key"], "left_anti").select(*[f"`{c}`" for c in docs.columns]))


def near_duplicate_classes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(spark.read.parquet(table_path(folder, "documents")))
