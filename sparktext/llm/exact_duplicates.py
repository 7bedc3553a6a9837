"""Exact duplicates through a cuckoo-filter index of text digests.

Texts are equal when they are identical after each run of white space (space
and the controls 9 to 13) became one space. The SHA-256 digest of that form
stands for the text. Digests are dealt over index shards; each shard keeps
a cuckoo filter in front of its stored keys (see
:class:`~sparktext.llm.digest_index.DigestIndex`), takes documents in any
order, and can delete withdrawn digests. Copies that arrive together are
combined before they are dealt, so a text that makes up a third of the table
reaches its shard as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.llm.digest_index import NO_ID, DigestIndex
from sparktext.llm.rows import with_ids, without_ids
from sparktext.llm.workers import prepare_workers
from sparktext.session import materialize
from sparktext.sources.tables import table_path

SHARD_ROWS = 2_000_000  # documents per index shard
_CHANGES = "digest binary, first long, n long"


def text_digest() -> Column:
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)`` per row: SHA-256 of the white-space-normalised text, null as empty."""
    return docs.select("doc_id", text_digest().alias("digest"))


def _keys(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u8").astype(np.uint64).reshape(-1, 4)


def _table(keys: np.ndarray, first: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    raw = keys.astype(">u8").tobytes()
    return pa.RecordBatch.from_arrays([
        pa.array([raw[i:i + 32] for i in range(0, len(raw), 32)], pa.binary()),
        pa.array(first, pa.int64(), mask=first == NO_ID), pa.array(count)], names=["digest", "first", "n"])


def _combined(keys: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row per digest with the smallest id and the sum of counts."""
    order = np.lexsort((first, keys[:, 3], keys[:, 2], keys[:, 1], keys[:, 0]))
    keys, first, count = keys[order], first[order], count[order]
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
    return keys[starts], first[starts], np.add.reduceat(count, starts)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            first = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            yield _table(*_combined(_keys(batch.column("digest")), first, np.ones(len(first), np.int64)))


def _index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Live digests of one shard after all its insertions and then its deletions (rows with n = 0)."""
    index, withdrawn = DigestIndex(), []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, n = _keys(batch.column("digest")), batch.column("n").to_numpy()
        first = batch.column("first").fill_null(NO_ID).to_numpy()
        withdrawn.append(keys[n == 0])
        if (n > 0).any():
            index.insert(*_combined(keys[n > 0], first[n > 0], n[n > 0]))
    for keys in withdrawn:
        index.remove(np.unique(keys, axis=0))
    keys, first, count = index.live()
    for at in range(0, len(keys), 50_000):
        part = slice(at, at + 50_000)
        yield _table(keys[part], first[part], count[part])


def live_digests(digests: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Index ``digests(doc_id, digest)``: ``(digest, first, n)`` per live digest.

    ``first`` is the smallest document id and ``n`` the number of documents.
    Digests in ``withdrawn(digest)`` are deleted after all insertions.
    """
    prepare_workers(digests.sparkSession)
    shards = max(int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")), digests.count() // SHARD_ROWS)
    changes = digests.mapInArrow(_combine, _CHANGES)
    if withdrawn is not None:
        changes = changes.union(withdrawn.where("digest is not null").select("digest", F.lit(None).cast("long"), F.lit(0).cast("long")))
    return changes.repartition(shards, "digest").mapInArrow(_index_shard, _CHANGES)


def exact_duplicates(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """For each row of ``docs(doc_id, text)`` the document that stands for its text.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``. Of equal
    texts the row with the smallest ``doc_id`` stays. A null text counts as
    empty, and all empty texts are equal. A row without id stays only if no
    row with an id has its text; rows that repeat an id and a text stay or
    go together. Texts whose digest is in ``withdrawn`` are dropped
    altogether: ``keep_id`` is null and ``group_size`` 0. Other columns are
    ignored; an empty table gives an empty result.
    """
    digests = materialize(text_digests(docs))
    live = live_digests(digests, withdrawn)
    return digests.join(live, "digest", "left").select(
        "doc_id", F.col("first").alias("keep_id"), F.coalesce("n", F.lit(0)).alias("group_size"),
        (F.col("n").isNotNull() & F.col("doc_id").eqNullSafe(F.col("first"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the smallest id.

    Where an id occurs more than once, or is null, its rows are told apart by their texts.
    """
    found = materialize(exact_duplicates(docs).select("doc_id", "kept", F.unhex("text_sha256").alias("digest")))
    ids = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.count_if("kept").alias("kept"))
    ids = materialize(ids.where("doc_id is null or rows > 1 or kept = 0"))
    clear = without_ids(docs.where("doc_id is not null"), ids.select("doc_id"))
    unclear = ids.where("kept > 0").select("doc_id")
    if unclear.isEmpty():
        return clear
    kept = found.where("kept").join(unclear.select(F.col("doc_id").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_kept")).distinct()
    rows = with_ids(docs, unclear).union(docs.where("doc_id is null")).withColumn("_digest", text_digest())
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_kept")), "left_semi")
    return clear.union(rows.dropDuplicates(["_digest"]).drop("_digest"))


def exact_duplicates_table(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all rows of ``documents``."""
    return exact_duplicates(spark.read.parquet(table_path(folder, "documents")))
