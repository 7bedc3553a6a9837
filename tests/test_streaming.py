"""Streaming word counts: each post once, and a restart neither loses nor double-counts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from sparktext.streaming import posts as streams

UTC = dt.timezone.utc


def _write_export(path, rows):
    table = pa.table({
        "post_id": pa.array([r[0] for r in rows], pa.int64()),
        "person": [r[1] for r in rows], "created": [r[2] for r in rows], "text": [r[3] for r in rows],
        "source": ["web"] * len(rows),
        "fetched_at": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, path)


def test_restart_counts_each_post_once(spark):
    # Made-up exports: the second repeats post 1 and adds post 3.
    base = tempfile.mkdtemp(prefix="sparktext-stream-")
    src, out, ckpt = (os.path.join(base, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    t1, t2 = dt.datetime(2016, 1, 5, tzinfo=UTC), dt.datetime(2016, 3, 5, tzinfo=UTC)
    _write_export(os.path.join(src, "export1.parquet"),
                  [(1, "p", "2016-01-01 09:00:00", "apple pear", t1), (2, "p", "bad time", "apple", t1)])
    stop = spark.createDataFrame([("the", "core")], "word string, lexicon string")
    first = {(r["person"], r["word"]): r["n"] for r in streams.run_word_counts(spark, src, stop, out, ckpt).collect()}
    assert first == {("p", "apple"): 2, ("p", "pear"): 1}
    _write_export(os.path.join(src, "export2.parquet"),
                  [(1, "p", "2016-01-01 09:00:00", "apple pear", t2), (3, "q", "2015-12-01 09:00:00", "pear", t2)])
    second = {(r["person"], r["word"]): r["n"] for r in streams.run_word_counts(spark, src, stop, out, ckpt).collect()}
    assert second == {("p", "apple"): 2, ("p", "pear"): 1, ("q", "pear"): 1}


def test_monthly_usage_accepts_late_posts(spark):
    # Made-up exports: a post created in January arrives after March posts.
    base = tempfile.mkdtemp(prefix="sparktext-stream-")
    src, out, ckpt = (os.path.join(base, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    _write_export(os.path.join(src, "a.parquet"),
                  [(1, "p", "2016-03-03 09:00:00", "pear", dt.datetime(2016, 3, 4, tzinfo=UTC))])
    stop = spark.createDataFrame([("the", "core")], "word string, lexicon string")
    streams.run_monthly_usage(spark, src, stop, out, ckpt)
    _write_export(os.path.join(src, "b.parquet"),
                  [(2, "p", "2016-01-10 09:00:00", "pear @x", dt.datetime(2016, 6, 1, tzinfo=UTC))])
    rows = streams.run_monthly_usage(spark, src, stop, out, ckpt).collect()
    got = {(r["month"].month, r["word"]): r["n"] for r in rows}
    assert got == {(3, "pear"): 1, (1, "pear"): 1}


def test_earliest_fetch_counts_whatever_the_file_order(spark):
    # Made-up exports: the file read first holds the later fetch of the same post.
    base = tempfile.mkdtemp(prefix="sparktext-stream-")
    src, out, ckpt = (os.path.join(base, d) for d in ("post_archive.parquet", "out", "ckpt"))
    os.makedirs(src)
    for name, text, month, age in (("a", "edited pear", 6, 100), ("b", "apple", 1, 0)):
        path = os.path.join(src, f"{name}.parquet")
        _write_export(path, [(1, "p", "2016-01-01 09:00:00", text, dt.datetime(2016, month, 1, tzinfo=UTC))])
        os.utime(path, (1_600_000_000 - age, 1_600_000_000 - age))
    stop = spark.createDataFrame([("the", "core")], "word string, lexicon string")
    rows = streams.run_word_counts(spark, src, stop, out, ckpt).collect()
    assert [(r["person"], r["word"], r["n"]) for r in rows] == [("p", "apple", 1)]


def test_batches_are_cut_by_bytes_and_not_by_files(spark):
    # Made-up exports: six files, each with an earlier fetch of post 1 than the file before.
    base = tempfile.mkdtemp(prefix="sparktext-stream-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    for i in range(6):
        path = os.path.join(src, f"{i}.parquet")
        _write_export(path, [(1, "p", "2016-01-01 09:00:00", f"text {i}", dt.datetime(2016, 12 - i, 1, tzinfo=UTC)),
                             (10 + i, "p", "2016-01-02 09:00:00", "pear", dt.datetime(2016, 12 - i, 1, tzinfo=UTC))])
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    for batches, options in ((1, {}), (6, {"batch_bytes": 1})):
        out = os.path.join(base, f"out{batches}")
        posts = streams.first_fetches(streams.read_post_stream(spark, src, **options))
        streams.start_changelog(posts, out, os.path.join(base, f"ckpt{batches}")).awaitTermination()
        assert len([x for x in os.listdir(os.path.join(out, "updates")) if x.startswith("batch=")]) == batches
        got = {r["post_id"]: r["text"] for r in streams.current_table(spark, out, ["post_id"]).collect()}
        assert got == {1: "text 5", **{10 + i: "pear" for i in range(6)}}


def test_word_counts_take_many_small_exports_together(spark):
    # Made-up exports: five files of one post each.
    base = tempfile.mkdtemp(prefix="sparktext-stream-")
    src, out, ckpt = (os.path.join(base, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    for i in range(5):
        _write_export(os.path.join(src, f"{i}.parquet"), [(i, "p", "2016-01-01 09:00:00", "pear", dt.datetime(2016, 2, 1, tzinfo=UTC))])
    stop = spark.createDataFrame([("the", "core")], "word string, lexicon string")
    assert [tuple(r) for r in streams.run_word_counts(spark, src, stop, out, ckpt).collect()] == [("p", "pear", 5)]
    assert [x for x in os.listdir(os.path.join(out, "updates")) if x.startswith("batch=")] == ["batch=0"]
