"""Jobs on small inputs, with answers worked out by hand. All texts are made up for the tests."""

import datetime as dt

from sparktext.plans import books, messages


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def lines_of(spark, *texts):
    return spark.createDataFrame([(i, 1 + i // 10, "a", "t", i, t) for i, t in enumerate(texts)],
                                 "line_id long, book_id long, author string, title string, line_no int, text string")


def scores(spark):
    return spark.createDataFrame([("good", 3), ("bad", -2)], "word string, value int")


def test_sentence_scores(spark):
    got = books.book_sentence_sentiment(lines_of(spark, "Good, good! Nothing here. Bad good", None), scores(spark))
    assert rows(got, "line_id", "sentence_no", "sentence", "matched", "score") == [
        (0, 1, "good, good!", 2, 6), (0, 3, "bad good", 2, 1)]


def test_negated_scores(spark):
    got = books.book_negation_adjusted_scores(lines_of(spark, "Good not bad", "never", "good no GOOD", None), scores(spark))
    assert [tuple(r) for r in got.collect()] == [(1, 4, 7, 2, 5)]  # 3 - 2 + 3 + 3, and 3 + 2 + 3 - 3


def test_lines_of_distinctive_words(spark):
    lines = lines_of(spark, "Whale and whale", *["and"] * 9, "ship and")
    assert rows(books.distinctive_word_lines(lines, 1), "line_id", "word", "occurrences", "text") == [
        (0, "whale", 2, "Whale and whale"), (10, "ship", 1, "ship and")]


def test_removed_message_lines(spark):
    texts = ["From: x", "", "Red apples fall", ">quoted", None, "Bob writes:", "apples fall", "-- ", "sig"]
    feed = spark.createDataFrame([("g", "m", i, t) for i, t in enumerate(texts)] + [("g", "m", 0, "From: x"), ("g", "n", 0, "a")],
                                 "newsgroup string, message_id string, line_no int, text string")
    none = spark.createDataFrame([], "message_id string")
    assert rows(messages.message_cleaning_report(feed, none), "reason", "lines", "messages") == [
        ("attribution", 1, 1), ("header", 2, 2), ("kept", 3, 1), ("quote", 1, 1), ("signature", 2, 1), ("unreadable", 1, 1)]
    assert rows(messages.message_cleaning_report(feed), "reason", "lines", "messages") == [("listed", 10, 2)]
    kept = messages.labelled_message_lines(feed, none).where("reason = 'kept'")
    assert rows(kept, "line_no") == rows(messages.clean_message_lines(feed), "line_no")
    stops = spark.createDataFrame([("red", "core")], "word string, lexicon string")
    assert rows(messages.newsgroup_bigram_counts(feed, stops), "word1", "word2", "n") == [("apples", "fall", 2)]
