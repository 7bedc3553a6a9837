"""Jobs over newsgroup messages stored one line per row (``group_messages``).

Cleaning strips headers, quotes, attributions and signatures; the clean
bodies feed word counts, tf-idf, group correlations and sentiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.operators.frequency import count_by, tf_idf
from sparktext.operators.pairwise import pairwise_pearson
from sparktext.operators.ranking import top_k_exact, top_k_with_ties, value_rank
from sparktext.operators.segment import between_markers
from sparktext.operators.sentiment import lookup
from sparktext.operators.tokens import remove_stop_words, tokenize_ngrams, tokenize_words
from sparktext.session import materialize

MESSAGE_KEY = ["newsgroup", "message_id"]
# Words whose following word is read as negated in message bodies.
MESSAGE_NEGATORS = ["not", "no", "never", "without", "don't", "can't"]
BODY_LINE = r"^[^>]+[A-Za-z0-9]"           # a body line: no quote mark, at least two characters
ATTRIBUTION_END = r"writes(:|\.\.\.)\z"     # "... writes:" attribution lines
ATTRIBUTION_START = r"^In article <"


def clean_message_lines(messages: DataFrame) -> DataFrame:
    """Body lines of every message: from the first empty line up to the first ``--`` line.

    Mirrored copies of a line count once. Then only empty lines and lines
    matching :data:`BODY_LINE` stay, and attribution lines go. Text is kept
    as it is.
    """
    lines = messages.select(*MESSAGE_KEY, "line_no", "text").dropDuplicates([*MESSAGE_KEY, "line_no"])
    start = F.coalesce(F.col("text") == F.lit(""), F.lit(False))
    stop = F.coalesce(F.col("text").startswith("--"), F.lit(False))
    body = between_markers(lines, MESSAGE_KEY, "line_no", start, stop).where(F.col("text").isNotNull())
    keep = (F.col("text") == F.lit("")) | F.col("text").rlike(BODY_LINE)
    drop = F.col("text").rlike(ATTRIBUTION_END) | F.col("text").rlike(ATTRIBUTION_START)
    return body.where(keep & ~drop).select("newsgroup", "message_id", "line_no", "text")


def labelled_message_lines(messages: DataFrame, leave_out: DataFrame | None = None) -> DataFrame:
    """Every line with ``reason``: why cleaning removes it, or ``kept``.

    ``leave_out(message_id)`` lists messages to remove as a whole; by default
    the two longest, by highest line number.
    """
    lines = messages.select(*MESSAGE_KEY, "line_no", "text").dropDuplicates([*MESSAGE_KEY, "line_no"])
    if leave_out is None:
        longest = messages.groupBy("message_id").agg(F.max("line_no").alias("_last"))
        leave_out = top_k_exact(longest, [], [F.col("_last").desc(), F.col("message_id").asc()], 2)
    listed = leave_out.select("message_id", F.lit(True).alias("_listed")).distinct()
    text, line_no = F.col("text"), F.col("line_no")
    marks = lines.groupBy(*MESSAGE_KEY).agg(F.min(F.when(text == "", line_no)).alias("_start"),
                                            F.min(F.when(text.startswith("--"), line_no)).alias("_stop"))
    reason = (F.when(F.col("_listed"), "listed")
              .when(F.col("_start").isNull() | (line_no < F.col("_start")), "header")
              .when(line_no >= F.col("_stop"), "signature")
              .when(text.isNull(), "unreadable")
              .when((text != "") & ~text.rlike(BODY_LINE), "quote")
              .when(text.rlike(ATTRIBUTION_END) | text.rlike(ATTRIBUTION_START), "attribution")
              .otherwise("kept"))
    return (lines.join(marks, MESSAGE_KEY).join(listed, "message_id", "left")
            .select(*MESSAGE_KEY, "line_no", "text", reason.alias("reason")))


def message_cleaning_report(messages: DataFrame, leave_out: DataFrame | None = None) -> DataFrame:
    """Lines and messages per newsgroup and reason of removal (``kept`` for the lines that stay)."""
    return labelled_message_lines(messages, leave_out).groupBy("newsgroup", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("message_id").alias("messages"))


def newsgroup_bigrams(messages: DataFrame) -> DataFrame:
    """Adjacent word pairs within a line of the clean bodies, stop words included."""
    return tokenize_ngrams(clean_message_lines(messages), 2, keep=["newsgroup"], pos_col=None)


def newsgroup_bigram_counts(messages: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Occurrences per newsgroup of each pair of adjacent words, neither a stop word."""
    grams = remove_stop_words(newsgroup_bigrams(messages), stop_list, ["word1", "word2"])
    return count_by(grams, ["newsgroup", "word1", "word2"])


def message_words(clean: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Words of clean lines that end in a letter a-z or an apostrophe and are not stop words."""
    toks = tokenize_words(clean, "text", keep=MESSAGE_KEY, pos_col=None).where(F.col("word").rlike("[a-z']$"))
    return remove_stop_words(toks, stop_list)


def newsgroup_message_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages and raw lines (copies included) per newsgroup."""
    return messages.groupBy("newsgroup").agg(F.countDistinct("message_id").alias("messages"),
                                             F.count(F.lit(1)).alias("lines"))


def newsgroup_word_counts(messages: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Word counts per newsgroup from clean bodies; a cross-posted message counts in each group."""
    return count_by(message_words(clean_message_lines(messages), stop_list), ["newsgroup", "word"])


def newsgroup_tf_idf(messages: DataFrame, stop_list: DataFrame, k: int = 12) -> DataFrame:
    """The k most distinctive words of each newsgroup by tf-idf, ties kept."""
    scored = tf_idf(newsgroup_word_counts(messages, stop_list), "newsgroup", "word")
    return top_k_with_ties(scored, ["newsgroup"], "tf_idf", k, significant=12).select(
        "newsgroup", "word", "n", "tf", "idf", "tf_idf")


def newsgroup_correlation(messages: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Pearson correlation of newsgroups' word-count vectors over all words (absent = 0)."""
    counts = newsgroup_word_counts(messages, stop_list)
    return pairwise_pearson(counts, "newsgroup", "word", "n")


def newsgroup_sentiment(messages: DataFrame, stop_list: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Occurrence-weighted mean word score per newsgroup."""
    m = lookup(newsgroup_word_counts(messages, stop_list), word_scores)
    return m.groupBy("newsgroup").agg(F.sum("n").alias("matched"),
                                      (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value"))


def newsgroup_word_contributions(messages: DataFrame, stop_list: DataFrame, word_scores: DataFrame,
                                 k: int = 12) -> DataFrame:
    """Per newsgroup, words with the largest |value·n / T|, T = matched words of all groups."""
    m = lookup(newsgroup_word_counts(messages, stop_list), word_scores)
    total = m.select(F.sum("n")).scalar()
    m = m.withColumn("contribution", F.col("value") * F.col("n") / total).withColumn("_abs", F.abs("contribution"))
    return top_k_with_ties(m, ["newsgroup"], "_abs", k).select("newsgroup", "word", "n", "value", "contribution")


def message_word_contributions(messages: DataFrame, stop_list: DataFrame, word_scores: DataFrame,
                               k: int = 25) -> DataFrame:
    """Words with the largest total score over all clean messages, ties kept."""
    counts = count_by(message_words(clean_message_lines(messages), stop_list), ["word"], "occurrences")
    m = lookup(counts, word_scores).withColumn("contribution", (F.col("occurrences") * F.col("value")).cast("long"))
    m = m.withColumn("_abs", F.abs("contribution"))
    return top_k_with_ties(m, [], "_abs", k).select("word", "occurrences", "contribution")


def message_sentiment(messages: DataFrame, stop_list: DataFrame, word_scores: DataFrame,
                      min_words: int = 5) -> DataFrame:
    """Mean word score of each message with at least ``min_words`` scored words, ranked both ways."""
    m = lookup(message_words(clean_message_lines(messages), stop_list), word_scores)
    per = materialize(m.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("words"), F.avg("value").alias("sentiment"))
                       .where(F.col("words") >= min_words))
    per = value_rank(per, "rank_positive", "sentiment", descending=True)
    per = value_rank(per, "rank_negative", "sentiment", descending=False)
    return per.select(*MESSAGE_KEY, "words", "sentiment", "rank_positive", "rank_negative")


def message_reassembly(messages: DataFrame, stop_list: DataFrame, word_scores: DataFrame,
                       chosen: DataFrame | None = None) -> DataFrame:
    """Readable body of chosen messages (default: the most positive and most negative ones)."""
    if chosen is None:
        s = message_sentiment(messages, stop_list, word_scores)
        chosen = s.where((F.col("rank_positive") == 1) | (F.col("rank_negative") == 1)).select(*MESSAGE_KEY)
    clean = clean_message_lines(messages).join(chosen, MESSAGE_KEY, "left_semi").where(F.col("text") != "")
    body = clean.groupBy(*MESSAGE_KEY).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))),
                                 lambda x: x["text"]), "\n").alias("body"))
    return body


def message_negated_bigrams(messages: DataFrame, word_scores: DataFrame, k: int = 10) -> DataFrame:
    """Scored words right after a negator in clean bodies; k largest |n·value| per negator, ties kept."""
    clean = clean_message_lines(messages)
    grams = tokenize_ngrams(clean, 2, keep=[], pos_col=None).where(F.col("word1").isin(*MESSAGE_NEGATORS))
    m = lookup(grams, word_scores, "word2")
    counts = m.groupBy("word1", "word2", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("contribution", F.col("n") * F.col("value")).withColumn("_abs", F.abs("contribution"))
    return top_k_with_ties(counts, ["word1"], "_abs", k).select("word1", "word2", "value", "n", "contribution")


# --------------------------------------------------------------------------- jobs over a table folder

def _t(spark, folder):
    from sparktext.sources.tables import Tables
    return Tables(spark, folder)


def message_cleaning_job(spark, folder):
    return clean_message_lines(_t(spark, folder).group_messages)


def message_cleaning_report_job(spark, folder):
    return message_cleaning_report(_t(spark, folder).group_messages)


def newsgroup_bigram_counts_job(spark, folder):
    t = _t(spark, folder)
    return newsgroup_bigram_counts(t.group_messages, t.stop_list)


def newsgroup_message_counts_job(spark, folder):
    return newsgroup_message_counts(_t(spark, folder).group_messages)


def newsgroup_word_counts_job(spark, folder):
    t = _t(spark, folder)
    return newsgroup_word_counts(t.group_messages, t.stop_list)


def newsgroup_tf_idf_job(spark, folder):
    t = _t(spark, folder)
    return newsgroup_tf_idf(t.group_messages, t.stop_list)


def newsgroup_correlation_job(spark, folder):
    t = _t(spark, folder)
    return newsgroup_correlation(t.group_messages, t.stop_list)


def newsgroup_sentiment_job(spark, folder):
    t = _t(spark, folder)
    return newsgroup_sentiment(t.group_messages, t.stop_list, t.word_scores)


def newsgroup_word_contributions_job(spark, folder):
    t = _t(spark, folder)
    return newsgroup_word_contributions(t.group_messages, t.stop_list, t.word_scores)


def message_word_contributions_job(spark, folder):
    t = _t(spark, folder)
    return message_word_contributions(t.group_messages, t.stop_list, t.word_scores)


def message_sentiment_job(spark, folder):
    t = _t(spark, folder)
    return message_sentiment(t.group_messages, t.stop_list, t.word_scores)


def message_reassembly_job(spark, folder):
    t = _t(spark, folder)
    return message_reassembly(t.group_messages, t.stop_list, t.word_scores)


def message_negated_bigrams_job(spark, folder):
    t = _t(spark, folder)
    return message_negated_bigrams(t.group_messages, t.word_scores)


def write_message_cleaning(spark, folder, out_path):
    """Store the clean body lines partitioned by newsgroup; a rerun replaces them."""
    from sparktext.sources.tables import write_table
    return write_table(message_cleaning_job(spark, folder), out_path, ["newsgroup"])


def write_newsgroup_bigrams(spark, folder, out_path):
    """Store the counts of all bigrams per newsgroup, stop words included, for work on negation."""
    from sparktext.sources.tables import write_table
    counts = count_by(newsgroup_bigrams(_t(spark, folder).group_messages), ["newsgroup", "word1", "word2"])
    return write_table(counts, out_path, ["newsgroup"])


def write_kept_message_lines(spark, folder, out_path, leave_out=None):
    """Store the clean body lines without the messages to leave out."""
    from sparktext.sources.tables import write_table
    lines = labelled_message_lines(_t(spark, folder).group_messages, leave_out).where("reason = 'kept'").drop("reason")
    return write_table(lines, out_path, ["newsgroup"])


def write_newsgroup_correlation_edges(spark, folder, out_path, threshold: float = 0.4):
    """Store newsgroup pairs whose correlation exceeds ``threshold``."""
    from sparktext.sources.tables import write_table
    edges = newsgroup_correlation_job(spark, folder).where(F.col("correlation") > threshold)
    return write_table(edges, out_path)
