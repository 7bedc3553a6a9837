"""Jobs on small built tables: posts, lexicons, chapters, and stored outputs."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import tempfile

from pyspark.sql import functions as F

from sparktext.plans import books
from sparktext.sources import lexicons
from sparktext.sources.tables import POST_ARCHIVE, Tables

UTC = dt.timezone.utc


def _archive(spark, rows):
    return spark.createDataFrame(rows, POST_ARCHIVE)


def test_lexicon_load_quarantines_bad_rows(spark):
    # Made-up lexicon rows, some deliberately invalid.
    scores = spark.createDataFrame([("good", 3), ("Bad", 2), ("zero", 0), ("big", 9), (None, 1), ("good", 3)],
                                   "word string, value int")
    classes = spark.createDataFrame([("up", "positive", "polarity"), ("down", "negative", "polarity"),
                                     ("up", "joy", "emotion"), (" pad", "negative", "polarity")],
                                    "word string, sentiment string, lexicon string")
    good, bad = lexicons.lexicon_entries(scores, classes)
    g = sorted((r["lexicon"], r["word"], r["sentiment"] or "", r["value"] if r["value"] is not None else 99)
               for r in good.collect())
    assert g == [("emotion", "up", "joy", 99), ("polarity", "down", "negative", -1), ("polarity", "up", "positive", 1),
                 ("score", "good", "", 3)]
    assert bad.count() == 5


def test_chapter_split_matches_whole_text_split(spark):
    # Made-up book lines covering matches at both ends, adjacent matches and empty lines.
    books_ = {1: ["Chapter", "text", "CHAPTER I"], 2: ["ChapterChapter x", "", "y CHAPTER V"],
              3: [""], 4: ["Chapter"], 5: ["no heading", None, "Chapters of", "CHAPTER 4."], 6: ["", ""]}
    rows = [(b, i + 1, t) for b, ls in books_.items() for i, t in enumerate(ls)]
    df = spark.createDataFrame(rows, "book_id long, line_no int, text string")
    got = {r["book_id"]: r["chapters"] for r in books.book_chapter_split(df).collect()}
    for b, ls in books_.items():
        joined = "\n".join(x or "" for x in ls)
        expected = len([p for p in re.split("Chapter|CHAPTER [0-9IVXLC]", joined) if p != ""])
        assert got[b] == expected, b


def test_word_tokens_written_partitioned_and_replaced(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="sparktext-test-"), "tokens")
    books.write_book_word_tokens(spark, small_dir, out)
    first = spark.read.parquet(out).count()
    books.write_book_word_tokens(spark, small_dir, out)
    assert spark.read.parquet(out).count() == first
    assert any(name.startswith("book_id=") for name in os.listdir(out))
    t = Tables(spark, small_dir)
    assert first == books.book_word_tokens(t.book_lines, t.stop_list).count()


def test_chapter_numbers(spark):
    lines = ["Preface", "Chapter 1", "x", "CHAPTER II", "chapter one", "  Chapter 3", "Chapters of"]
    df = spark.createDataFrame([(1, "a", i + 1, t) for i, t in enumerate(lines)],
                               "book_id long, author string, line_no int, text string")
    got = [r["chapter"] for r in books.with_chapter(df).orderBy("line_no").collect()]
    assert got == [0, 1, 1, 2, 2, 2, 2]


def test_post_csv_round_trip(spark, small_dir):
    from sparktext.sources.tables import read_csv_table, read_table
    archive = read_table(spark, small_dir, "post_archive")
    out = os.path.join(tempfile.mkdtemp(prefix="sparktext-test-"), "posts_csv")
    archive.write.option("header", True).option("quote", '"').option("escape", '"') \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("nullValue", "\\N").csv(out)
    back = read_csv_table(spark, out, "post_archive", null_value="\\N")
    a = sorted((tuple(r) for r in archive.collect()), key=repr)
    b = sorted((tuple(r) for r in back.collect()), key=repr)
    assert a == b


def test_histogram_counts_every_kept_row(spark, small_dir):
    t = Tables(spark, small_dir)
    h = books.book_term_frequency_histogram(t.book_lines)
    kept = books.book_zipf_ranks(t.book_lines).groupBy("book_id").count().collect()
    per = {r["book_id"]: r["n"] for r in h.groupBy("book_id").agg(F.sum("n").alias("n")).collect()}
    assert kept and {r["book_id"]: r["count"] for r in kept} == per
    assert h.groupBy("book_id").count().where("count != 30").count() == 0


def test_writer_never_replaces_foreign_folders(spark, small_dir):
    import pytest
    base = tempfile.mkdtemp(prefix="sparktext-test-")
    foreign = os.path.join(base, "someone_else")
    os.makedirs(foreign)
    open(os.path.join(foreign, "keep.txt"), "w").write("not ours")  # made-up file for the test
    with pytest.raises(FileExistsError):
        books.write_book_word_tokens(spark, small_dir, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


def test_removed_words_change_totals(spark, small_dir):
    t = Tables(spark, small_dir)
    top = books.distinctive_words_by_book(t.book_lines).orderBy(F.col("tf_idf").desc()).first()
    again = books.distinctive_words_by_book(t.book_lines, remove=[top["word"]])
    assert again.where(F.col("word") == top["word"]).count() == 0
    other = again.where(F.col("book_id") == top["book_id"]).first()
    base = books.book_zipf_ranks(t.book_lines).where(F.col("book_id") == top["book_id"]).first()["total"]
    assert round(other["n"] / other["tf"]) == base - top["n"]
