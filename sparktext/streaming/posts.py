"""Structured Streaming over post exports: word counts and monthly usage.

The archive is read as a file stream. A post may arrive several times; the
row fetched first counts, in whatever order the files are read. A running
minimum per ``post_id`` keeps that row in the state store, and every
micro-batch writes the posts whose row is new or was replaced by an earlier
fetch under ``updates/batch=<id>`` (overwriting that one folder, so a
replayed batch rewrites the same files). Counts are made from the latest row
per post. With the checkpoint folder a stopped query resumes where it left
off, without losing or double-counting posts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparktext.plans.posts import parse_created, post_tokens
from sparktext.session import pin_utc, scratch_path
from sparktext.sources.tables import POST_ARCHIVE, read_table, table_path, write_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 256 << 20  # input of a micro-batch; every batch visits all state partitions, so their number must not follow that of the files


def read_post_stream(spark: SparkSession, archive: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The export files at ``archive``, one file or a folder of them, as a stream of whole files up to ``batch_bytes`` at a time."""
    archive = archive.rstrip("/")
    pattern = f"{archive[:-1]}[{archive[-1]}]"  # a stream takes a single file only by a pattern that matches it
    return spark.readStream.schema(POST_ARCHIVE).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def first_fetches(stream: DataFrame) -> DataFrame:
    """Each post_id once, with its earliest-fetched row so far."""
    rest = [c for c in POST_ARCHIVE.names if c not in ("post_id", "fetched_at")]
    first = stream.groupBy("post_id").agg(F.min(F.struct("fetched_at", *rest)).alias("p"))
    return first.select("post_id", *[f"p.{c}" for c in POST_ARCHIVE.names if c != "post_id"])


def word_counts(posts: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Occurrences per (person, word)."""
    return post_tokens(posts, stop_list, keep=["post_id", "person"]).groupBy("person", "word").agg(F.count(F.lit(1)).alias("n"))


def monthly_usage(posts: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Monthly occurrences per (month, person, word), by post creation time, however late a post arrived."""
    dated = posts.withColumn("created_at", parse_created("created")).where(F.col("created_at").isNotNull())
    toks = post_tokens(dated, stop_list, keep=["post_id", "person", "created_at"]).where(~F.col("word").startswith("@"))
    return (toks.withColumn("month", F.date_trunc("month", "created_at"))
                .groupBy("month", "person", "word").agg(F.count(F.lit(1)).alias("n")))


def start_changelog(agg: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, name=None):
    """Start ``agg`` in update mode, writing each micro-batch's changed rows under ``out_dir``."""
    spark = agg.sparkSession
    # Keyed state (seen post ids, running counts) lives in RocksDB, which
    # spills to local disk and checkpoints incrementally, instead of in heap.
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, os.path.join(out_dir, "updates", f"batch={batch_id}"))

    writer = (agg.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(write_batch))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_table(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest row per key over all written micro-batches."""
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return (updates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                   .drop("_rn", "batch"))


def _first_posts(spark: SparkSession, archive: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process every export now in ``archive``, resuming from the checkpoint; the first row of each post."""
    start_changelog(first_fetches(read_post_stream(spark, archive)), out_dir, checkpoint_dir).awaitTermination()
    return current_table(spark, out_dir, ["post_id"])


def run_word_counts(spark: SparkSession, archive: str, stop_list: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Word counts over every export in ``archive`` so far."""
    return word_counts(_first_posts(spark, archive, out_dir, checkpoint_dir), stop_list)


def run_monthly_usage(spark: SparkSession, archive: str, stop_list: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Monthly usage over every export in ``archive`` so far."""
    pin_utc(spark)
    return monthly_usage(_first_posts(spark, archive, out_dir, checkpoint_dir), stop_list)


# --------------------------------------------------------------------------- jobs over a table folder

def streaming_post_word_counts_job(spark, folder):
    run = scratch_path(spark, "post-word-counts")
    return run_word_counts(spark, table_path(folder, "post_archive"), read_table(spark, folder, "stop_list"),
                           os.path.join(run, "out"), os.path.join(run, "checkpoint"))


def streaming_monthly_word_usage_job(spark, folder):
    run = scratch_path(spark, "monthly-word-usage")
    return run_monthly_usage(spark, table_path(folder, "post_archive"), read_table(spark, folder, "stop_list"),
                             os.path.join(run, "out"), os.path.join(run, "checkpoint"))
