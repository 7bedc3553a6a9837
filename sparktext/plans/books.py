"""Jobs over novels stored as one printed line per row (``book_lines``).

Frequencies, tf-idf, Zipf ranks, n-grams, sentiment trajectories and
within-book word correlations. Every function takes DataFrames and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparktext.functions.text import CHAPTER_PATTERN, WORD_PATTERN, first_match, ngram_structs, words
from sparktext.operators.frequency import count_by, frequency_ranks, tf_idf
from sparktext.operators.pairwise import (correlated_pairs, graph_vertices, meet, pairwise_count,
                                          pairwise_phi, strongest_partners)
from sparktext.operators.ranking import top_k_exact, top_k_with_ties
from sparktext.operators.segment import fixed_block, marks_so_far
from sparktext.operators.sentiment import class_lexicon, lexicon_methods, lookup
from sparktext.operators.stats import correlation_test, histogram, least_squares
from sparktext.operators.tokens import remove_stop_words, tokenize_ngrams, tokenize_sentences, tokenize_words
from sparktext.session import materialize

BLOCK_LINES = 80        # lines per sentiment block
SECTION_LINES = 10      # lines per co-occurrence section
NEGATORS = ["not", "no", "never", "without"]  # words whose next word is read as negated
TITLES = ["Mr", "Mrs", "Miss", "Lady", "Captain", "Sir", "Dr"]  # the word after one of these names a person


# --------------------------------------------------------------------------- tokens

def line_words(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Word occurrences of every line (stop words kept), with ``pos`` in the line."""
    keep = keep or ["book_id", "line_no"]
    return tokenize_words(lines, "text", keep=keep)


def content_words(lines: DataFrame, stop_list: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Word occurrences with stop words (of every lexicon) removed."""
    return remove_stop_words(line_words(lines, keep), stop_list)


def with_chapter(lines: DataFrame, pattern: str = CHAPTER_PATTERN) -> DataFrame:
    """Add ``chapter``: heading lines of the book so far (front matter is chapter 0)."""
    flag = F.coalesce(F.col("text").rlike(pattern), F.lit(False))
    order = [c for c in ("line_no", "line_id") if c in lines.columns]
    return marks_so_far(lines, ["book_id"], order, flag, "chapter")


def book_word_tokens(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """The stored word table: book, author, line, chapter, position and word, stop words removed."""
    chaptered = with_chapter(lines.select("book_id", "author", "line_no", "line_id", "text"))
    toks = tokenize_words(chaptered, "text", keep=["book_id", "author", "line_no", "chapter"])
    return remove_stop_words(toks, stop_list).select("book_id", "author", "line_no", "chapter", "pos", "word")


def book_titles(lines: DataFrame) -> DataFrame:
    """``(book_id, title)``, one row per book."""
    return lines.groupBy("book_id").agg(F.min("title").alias("title"))


def largest_book(lines: DataFrame) -> DataFrame:
    """One-row table: the book with most lines (ties: smallest id)."""
    per_book = lines.groupBy("book_id").agg(F.count(F.lit(1)).alias("_lines"))
    return top_k_exact(per_book, [], [F.col("_lines").desc(), F.col("book_id").asc()], 1).select("book_id")


# --------------------------------------------------------------------------- frequencies

def distinctive_words_by_book(lines: DataFrame, k: int = 15, remove: list[str] | None = None) -> DataFrame:
    """The k words of highest tf-idf in each book (documents = books), ties at the cut kept.

    ``remove`` lists words to drop before counting (such as markup residue
    or symbol names in technical texts); dropping them changes the book
    totals, and so every tf, as an earlier filter should.
    """
    toks = line_words(lines, ["book_id"])
    if remove:
        toks = toks.where(~F.col("word").isin(*remove))
    counts = count_by(toks, ["book_id", "word"])
    scored = tf_idf(counts, "book_id", "word")
    top = top_k_with_ties(scored, ["book_id"], "tf_idf", k, significant=12)
    return (top.join(book_titles(lines), "book_id")
               .select("book_id", "title", "word", "n", "tf", "idf", "tf_idf"))


def book_word_counts(lines: DataFrame, stop_list: DataFrame, floor: int = 600) -> DataFrame:
    """Non-stop words over all novels occurring more than ``floor`` times."""
    counts = count_by(content_words(lines, stop_list, ["book_id"]), ["word"])
    return counts.where(F.col("n") > floor).select("word", "n")


def book_zipf_ranks(lines: DataFrame) -> DataFrame:
    """Per book and word: n, book total, frequency rank (distinct on ties) and tf."""
    counts = count_by(line_words(lines, ["book_id"]), ["book_id", "word"])
    totals = counts.groupBy("book_id").agg(F.sum("n").alias("total"))
    ranked = frequency_ranks(counts, ["book_id"], "word", "n").join(totals, "book_id")
    return ranked.select("book_id", "word", "n", "total", "rank", (F.col("n") / F.col("total")).alias("tf"))


def zipf_law_fit(lines: DataFrame, lo: int = 10, hi: int = 500) -> DataFrame:
    """Least-squares line of log10 tf on log10 rank over ranks lo..hi, pooled over books."""
    ranks = book_zipf_ranks(lines).where(F.col("rank").between(lo, hi))
    pts = ranks.select(F.log10("rank").alias("x"), F.log10("tf").alias("y"))
    return least_squares(pts, "x", "y").select("slope", "intercept", "points")


def book_term_frequency_histogram(lines: DataFrame, bins: int = 30) -> DataFrame:
    """Distribution of term frequencies per book, in ``bins`` shared bins of log10(n / book total).

    The data behind the long-tailed term-frequency histograms: most words
    are rare, a few are very common. The bins split the whole range evenly on
    a logarithmic scale, so every word of every book is counted.
    """
    ranks = book_zipf_ranks(lines).select("book_id", F.log10("tf").alias("log_tf"))
    return histogram(ranks, ["book_id"], "log_tf", bins)


def book_term_weights(lines: DataFrame, stop_list: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent non-stop words with weight n / n of the top word."""
    counts = count_by(content_words(lines, stop_list, ["book_id"]), ["word"])
    top_n = counts.select(F.max("n")).scalar()
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("word").asc())).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "word", "n", (F.col("n") / top_n).alias("weight"))


def baseline_author(lines: DataFrame) -> DataFrame:
    """One-row table: the author with most lines (ties: smallest name)."""
    per = lines.groupBy("author").agg(F.count(F.lit(1)).alias("_lines"))
    return top_k_exact(per, [], [F.col("_lines").desc(), F.col("author").asc()], 1).select("author")


def author_frequency_comparison(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Each author's word shares beside the baseline author's (the one with most lines).

    Words are reduced to their first ``[a-z']+`` run; a word without one is a
    null word that still counts in the author's total. One row per word of
    any author and per non-baseline author, with nulls where a side lacks it.
    """
    toks = content_words(lines, stop_list, ["author"]).select(
        "author", first_match("word", "[a-z']+").alias("word"))
    counts = count_by(toks, ["author", "word"])
    shares = (counts.join(counts.groupBy("author").agg(F.sum("n").alias("_tot")), "author")
                    .select("author", "word", (F.col("n") / F.col("_tot")).alias("proportion")))
    base_name = baseline_author(lines).select("author").scalar()
    others_list = (lines.select("author").distinct().where(F.col("author") != base_name)
                   .select(F.sort_array(F.collect_list("author"))).scalar())
    base = shares.where(F.col("author") == base_name).select("word", F.col("proportion").alias("baseline"))
    other = shares.where(F.col("author") != base_name).select(
        F.col("word").alias("_ow"), F.col("author").alias("_oa"), "proportion")
    grid = base.select(F.col("word").alias("_gw"), "baseline", F.explode(others_list).alias("_ga"))
    j = other.join(grid, (F.col("_oa") == F.col("_ga")) & F.col("_ow").eqNullSafe(F.col("_gw")), "full")
    return j.select(F.coalesce("_ow", "_gw").alias("word"), F.coalesce("_oa", "_ga").alias("author"),
                    "proportion", "baseline")


def author_frequency_correlation(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Pearson test of each author's word shares against the baseline author's (n >= 3)."""
    comp = author_frequency_comparison(lines, stop_list)
    res = correlation_test(comp, ["author"], "proportion", "baseline")
    return res.where(F.col("n") >= 3)


def approx_distinct_words_by_author(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each author's vocabulary size."""
    toks = line_words(lines, ["author"])
    return toks.groupBy("author").agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def approx_frequent_words(lines: DataFrame, stop_list: DataFrame, share: float = 0.001,
                          error: float = 0.00025) -> DataFrame:
    """Non-stop words making up at least ``share`` of all occurrences, from one bounded-memory pass.

    Counts are estimates within ``error`` of all occurrences; no word below
    ``share - error`` of them is reported.
    """
    from sparktext.operators.sketches import heavy_hitters
    toks = content_words(lines, stop_list, ["book_id"]).select("word")
    return heavy_hitters(toks, "word", share, error).select(F.col("item").alias("word"), "n")


def approx_line_length_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line counts and approximate median and 90th percentile of words per non-empty line."""
    w = lines.select("book_id", F.size(words("text")).alias("w")).where(F.col("w") > 0)
    q = w.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(F.col("w").cast("long"), [0.5, 0.9], accuracy).alias("_q"))
    return q.select("book_id", "lines", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))


# --------------------------------------------------------------------------- n-grams

def book_ngram_table(lines: DataFrame, sizes: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Every n-word window of every line with its position, for each n in ``sizes``."""
    parts = [tokenize_ngrams(lines, n, keep=["book_id", "line_no"], as_columns=False)
             .select("book_id", "line_no", F.lit(n).alias("n"), "pos", "ngram") for n in sizes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stop_free_ngrams(lines: DataFrame, stop_list: DataFrame, n: int, keep: list[str] | None = None) -> DataFrame:
    """n-grams formed before stop removal, dropped if any position is a stop word."""
    grams = tokenize_ngrams(lines, n, keep=keep or ["book_id"], pos_col=None)
    return remove_stop_words(grams, stop_list, [f"word{k}" for k in range(1, n + 1)])


def book_bigram_counts(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Occurrences of each pair of adjacent words within a line, neither a stop word."""
    grams = stop_free_ngrams(lines, stop_list, 2, ["book_id"])
    return count_by(grams, ["word1", "word2"])


def book_trigram_counts(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Occurrences of each run of three adjacent words within a line, none a stop word."""
    grams = stop_free_ngrams(lines, stop_list, 3, ["book_id"])
    return count_by(grams, ["word1", "word2", "word3"])


def bigram_tf_idf_by_book(lines: DataFrame, stop_list: DataFrame, k: int = 10) -> DataFrame:
    """The k most distinctive stop-free bigrams of each book by tf-idf, ties at the cut kept."""
    grams = stop_free_ngrams(lines, stop_list, 2, ["book_id"]).select(
        "book_id", F.concat_ws(" ", "word1", "word2").alias("bigram"))
    scored = tf_idf(count_by(grams, ["book_id", "bigram"]), "book_id", "bigram")
    return top_k_with_ties(scored, ["book_id"], "tf_idf", k, significant=12).select(
        "book_id", "bigram", "n", "tf", "idf", "tf_idf")


def book_collocations(lines: DataFrame, stop_list: DataFrame, min_n: int = 20, min_score: float = 10.83) -> DataFrame:
    """Set phrases: adjacent words found together more often than chance would bring them together.

    ``expected`` is the number of such pairs if words followed each other at
    random, and ``log_likelihood`` compares the table "starts with word1 or
    not" by "ends with word2 or not" with it (10.83: one pair in a thousand
    by chance). Stop words count in all totals, but pairs with one are left
    out. Pairs must occur more than ``min_n`` times.
    """
    pairs = materialize(count_by(tokenize_ngrams(lines, 2, keep=[], pos_col=None), ["word1", "word2"]))
    total = pairs.select(F.sum("n").cast("double")).scalar()
    starts = pairs.groupBy("word1").agg(F.sum("n").cast("double").alias("_starts"))
    ends = pairs.groupBy("word2").agg(F.sum("n").cast("double").alias("_ends"))
    common = remove_stop_words(pairs.where(F.col("n") > min_n), stop_list, ["word1", "word2"])
    table = common.join(starts, "word1").join(ends, "word2").withColumn("_all", total)
    n, a, b, every = (F.col(c) for c in ("n", "_starts", "_ends", "_all"))
    cells = [(n, a * b), (a - n, a * (every - b)), (b - n, (every - a) * b), (every - a - b + n, (every - a) * (every - b))]
    score = sum(F.when(seen > 0, seen * F.log(seen * every / by_chance)).otherwise(0.0) for seen, by_chance in cells)
    scored = table.select("word1", "word2", "n", (a * b / every).alias("expected"), (2 * score).alias("log_likelihood"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("log_likelihood") > min_score))


def bigram_context(lines: DataFrame, stop_list: DataFrame, word: str | None = None) -> DataFrame:
    """Per book, the words just before ``word`` in stop-free bigrams (default: the most frequent second word)."""
    grams = stop_free_ngrams(lines, stop_list, 2, ["book_id"])
    if word is None:
        seconds = count_by(grams, ["word2"])
        target = top_k_exact(seconds, [], [F.col("n").desc(), F.col("word2").asc()], 1).select("word2").scalar()
    else:
        target = F.lit(word)
    return count_by(grams.where(F.col("word2") == target), ["book_id", "word1"])


def negated_word_contributions(lines: DataFrame, word_scores: DataFrame, negators: list[str] | None = None,
                               k: int = 12) -> DataFrame:
    """Scored words right after a negator: n, n·value (sign kept); k largest |contribution| per negator."""
    negators = negators or NEGATORS
    grams = tokenize_ngrams(lines, 2, keep=[], pos_col=None).where(F.col("word1").isin(*negators))
    scored = lookup(grams, word_scores, "word2")
    counts = scored.groupBy("word1", "word2", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("contribution", F.col("n") * F.col("value"))
    return top_k_exact(counts, ["word1"], [F.abs("contribution").desc(), F.col("word2").asc()], k).select(
        "word1", "word2", "value", "n", "contribution")


def bigram_graph_edges(lines: DataFrame, stop_list: DataFrame, min_n: int = 20) -> DataFrame:
    """Directed edges word1 -> word2 of stop-free bigrams seen more than ``min_n`` times."""
    return book_bigram_counts(lines, stop_list).where(F.col("n") > min_n)


def bigram_graph_vertices(edges: DataFrame) -> DataFrame:
    """Vertex table ``(word, degree)`` of a bigram edge table."""
    return graph_vertices(edges, "word1", "word2").withColumnRenamed("name", "word")


# --------------------------------------------------------------------------- sections and correlations

def section_words(lines: DataFrame, stop_list: DataFrame, book: DataFrame | None = None) -> DataFrame:
    """(section, word) occurrences of one book: 10-line sections, section 0 dropped, stop words removed."""
    book = book if book is not None else largest_book(lines)
    one = lines.join(book, "book_id", "left_semi").select(
        fixed_block("line_no", SECTION_LINES).alias("section"), "text").where(F.col("section") > 0)
    return remove_stop_words(tokenize_words(one, "text", keep=["section"], pos_col=None), stop_list)


def section_word_pair_counts(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Sections of the longest book holding both words, per ordered pair of non-stop words."""
    return pairwise_count(section_words(lines, stop_list), "word", "section", both=True)


def section_word_correlations(lines: DataFrame, stop_list: DataFrame, min_count: int = 20) -> DataFrame:
    """Phi correlation of word presence across 10-line sections of the longest book."""
    return pairwise_phi(section_words(lines, stop_list), "word", "section", min_rows=min_count)


def related_section_words(lines: DataFrame, stop_list: DataFrame, chosen: list[str] | None = None,
                          k: int = 6, min_count: int = 20) -> DataFrame:
    """The k strongest partners of chosen words (default: the four most frequent kept words)."""
    toks = section_words(lines, stop_list)
    if chosen is None:
        occ = toks.groupBy("word").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count)
        wanted = top_k_exact(occ, [], [F.col("_n").desc(), F.col("word").asc()], 4).select(F.col("word").alias("item"))
    else:
        wanted = lines.sparkSession.createDataFrame([(w,) for w in chosen], "item string")
    return strongest_partners(toks, "word", "section", wanted, k, min_rows=min_count)


def correlation_graph_edges(lines: DataFrame, stop_list: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Section-correlation pairs above ``threshold``, both orientations."""
    return correlated_pairs(section_words(lines, stop_list), "word", "section", threshold, min_rows=20)


# --------------------------------------------------------------------------- characters

def section_names(lines: DataFrame) -> DataFrame:
    """(book_id, section, words) per line: its words in their own case, without a final 's; section 0 dropped."""
    spelled = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    return lines.select("book_id", fixed_block("line_no", SECTION_LINES).alias("section"),
                        F.transform(spelled, lambda w: F.regexp_replace(w, "'s$", "")).alias("words")).where("section > 0")


def book_characters(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """The people of each book ``(book_id, name)``: capitalised words that follow a title such as Mr or Lady.

    Mr X and Mrs X are one character, X. Titles and stop words are no names.
    """
    pairs = section_names(lines).select("book_id", F.explode(ngram_structs("words", 2)).alias("p"))
    named = pairs.where(F.col("p.word1").isin(*TITLES)).select("book_id", F.col("p.word2").alias("name")).distinct()
    named = named.where(F.col("name").rlike(r"^\p{Lu}") & ~F.col("name").isin(*TITLES))
    return remove_stop_words(named.withColumn("word", F.lower("name")), stop_list).select("book_id", "name")


def character_network(lines: DataFrame, characters: DataFrame) -> DataFrame:
    """Sections in which two of a book's ``characters`` both occur, with or without their titles."""
    spoken = section_names(lines).select("book_id", "section", F.explode("words").alias("name"))
    present = spoken.join(characters, ["book_id", "name"], "left_semi").distinct().withColumnRenamed("name", "item")
    return (meet(present, present, ["book_id", "section"]).where(F.col("item1") < F.col("item2"))
            .groupBy("book_id", F.col("item1").alias("name1"), F.col("item2").alias("name2"))
            .agg(F.count(F.lit(1)).alias("sections")))


def book_character_network(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Which characters of each book appear together, and in how many ten-line sections."""
    return character_network(lines, book_characters(lines, stop_list))


# --------------------------------------------------------------------------- sentiment

def book_sentiment_trajectory(lines: DataFrame, sentiment_words: DataFrame) -> DataFrame:
    """Positive minus negative polarity words per book and 80-line block."""
    toks = line_words(lines).withColumn("block", fixed_block("line_no", BLOCK_LINES))
    m = lookup(toks, class_lexicon(sentiment_words, "polarity", ["positive", "negative"]))
    agg = m.groupBy("book_id", "block").agg(
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"))
    return agg.withColumn("sentiment", F.col("positive") - F.col("negative"))


def book_score_trajectory(lines: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Matched words and summed scores per book and 80-line block."""
    toks = line_words(lines).withColumn("block", fixed_block("line_no", BLOCK_LINES))
    m = lookup(toks, word_scores)
    return m.groupBy("book_id", "block").agg(F.count(F.lit(1)).alias("matched"),
                                              F.sum("value").cast("long").alias("score"))


def lexicon_trajectory_comparison(lines: DataFrame, word_scores: DataFrame, sentiment_words: DataFrame) -> DataFrame:
    """Block trajectories of the score, polarity and emotion lexicons from one join of a unioned lexicon."""
    toks = line_words(lines).withColumn("block", fixed_block("line_no", BLOCK_LINES))
    m = lookup(toks, lexicon_methods(word_scores, sentiment_words))
    return m.groupBy("book_id", "method", "block").agg(F.sum("value").cast("long").alias("sentiment"))


def most_negative_chapter(lines: DataFrame, sentiment_words: DataFrame) -> DataFrame:
    """Per book, the chapter(s) with the highest share of negative polarity words."""
    chaptered = with_chapter(lines.select("book_id", "line_no", "text"))
    toks = tokenize_words(chaptered, "text", keep=["book_id", "chapter"], pos_col=None)
    neg = class_lexicon(sentiment_words, "polarity", ["negative"]).select("word").distinct() \
        .withColumn("_neg", F.lit(1))
    j = toks.join(neg, "word", "left")
    per = j.groupBy("book_id", "chapter").agg(F.count(F.lit(1)).alias("words"),
                                              F.count("_neg").alias("negativewords"))
    per = per.where((F.col("chapter") > 0) & (F.col("negativewords") > 0)) \
        .withColumn("ratio", F.col("negativewords") / F.col("words"))
    return top_k_with_ties(per, ["book_id"], "ratio", 1).select("book_id", "chapter", "negativewords", "words", "ratio")


def book_top_sentiment_words(lines: DataFrame, sentiment_words: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words of each polarity class over all novels, ties kept."""
    toks = line_words(lines, ["book_id"])
    counts = count_by(toks, ["word"])
    m = lookup(counts, class_lexicon(sentiment_words, "polarity"))
    return top_k_with_ties(m, ["sentiment"], "n", k).select("sentiment", "word", "n")


def book_emotion_words(lines: DataFrame, sentiment_words: DataFrame, emotion: str = "joy") -> DataFrame:
    """Occurrences per book of the words of one emotion class, most frequent first."""
    toks = line_words(lines, ["book_id"])
    lx = class_lexicon(sentiment_words, "emotion", [emotion]).select("word")
    return count_by(toks.join(lx, "word", "left_semi"), ["book_id", "word"]).orderBy(F.desc("n"), "book_id", "word")


def book_contrast_term_weights(lines: DataFrame, sentiment_words: DataFrame, stop_list: DataFrame,
                               k: int = 100) -> DataFrame:
    """Per polarity word, the class whose rate most exceeds the word's mean rate; top k words."""
    counts = count_by(content_words(lines, stop_list, ["book_id"]), ["word"])
    m = lookup(counts, class_lexicon(sentiment_words, "polarity", ["positive", "negative"]))
    wide = m.groupBy("word").agg(
        F.sum(F.when(F.col("sentiment") == "positive", F.col("n")).otherwise(0)).alias("_np"),
        F.sum(F.when(F.col("sentiment") == "negative", F.col("n")).otherwise(0)).alias("_nn"))
    tp = m.where(F.col("sentiment") == "positive").select(F.sum("n")).scalar()
    tn = m.where(F.col("sentiment") == "negative").select(F.sum("n")).scalar()
    rp = F.when(tp > 0, F.col("_np") / tp).otherwise(F.lit(0.0))
    rn = F.when(tn > 0, F.col("_nn") / tn).otherwise(F.lit(0.0))
    r = wide.withColumn("_rp", rp).withColumn("_rn", rn).withColumn("_mean", (F.col("_rp") + F.col("_rn")) / 2)
    pick_neg = (F.col("_rn") - F.col("_mean")) >= (F.col("_rp") - F.col("_mean"))
    r = r.select("word",
                 F.when(pick_neg, F.lit("negative")).otherwise(F.lit("positive")).alias("sentiment"),
                 F.when(pick_neg, F.col("_nn")).otherwise(F.col("_np")).cast("long").alias("n"),
                 F.when(pick_neg, F.col("_rn") - F.col("_mean")).otherwise(F.col("_rp") - F.col("_mean"))
                 .alias("excess"))
    return top_k_exact(r, [], [F.col("excess").desc(), F.col("word").asc()], k)


def book_word_contributions(lines: DataFrame, word_scores: DataFrame, k: int = 25) -> DataFrame:
    """Words moving novel sentiment most: occurrences and summed score, top k by magnitude."""
    counts = count_by(line_words(lines, ["book_id"]), ["word"], name="occurrences")
    m = lookup(counts, word_scores).withColumn("contribution", (F.col("occurrences") * F.col("value")).cast("long"))
    m = m.withColumn("_abs", F.abs("contribution"))
    return top_k_with_ties(m, [], "_abs", k).select("word", "occurrences", "contribution")


# --------------------------------------------------------------------------- sentences and chapters

def book_sentence_tokens(lines: DataFrame) -> DataFrame:
    """One lower-cased sentence per row, each line split on its own."""
    return tokenize_sentences(lines.select("book_id", "line_no", "text"), "text", keep=["book_id", "line_no"])


def book_sentence_sentiment(lines: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Summed word score of each sentence that holds at least one scored word."""
    keys = ["line_id", "sentence_no", "book_id", "line_no", "sentence"]
    found = tokenize_sentences(lines, "text", keep=["line_id", "book_id", "line_no"])
    scored = lookup(tokenize_words(found, "sentence", keep=keys, pos_col=None), word_scores)
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("matched"), F.sum("value").alias("score"))


def distinctive_word_lines(lines: DataFrame, k: int = 15) -> DataFrame:
    """The lines in which the ``k`` most distinctive words of their book occur, text unchanged."""
    top = distinctive_words_by_book(lines, k).select("book_id", "word")
    found = line_words(lines, ["line_id", "book_id"]).join(top, ["book_id", "word"], "left_semi")
    counts = count_by(found, ["line_id", "word"], "occurrences")
    return counts.join(lines, "line_id").select("line_id", "word", "book_id", "line_no", "occurrences", "text")


def book_negation_adjusted_scores(lines: DataFrame, word_scores: DataFrame,
                                  negators: list[str] | None = None) -> DataFrame:
    """Score of each book as it stands, and with the scores of words right after a negator reversed."""
    cut = lines.select("book_id", words("text").alias("_w"))
    before = F.concat(F.array(F.lit("")), "_w")  # a line's first word follows nothing
    pairs = cut.select("book_id", F.inline(F.arrays_zip(F.col("_w").alias("word"), before.alias("before"))))
    negated = F.col("before").isin(*(negators or NEGATORS))
    return lookup(pairs, word_scores).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("matched"), F.sum("value").alias("score"), F.count_if(negated).alias("negated"),
        F.sum(F.when(negated, -F.col("value")).otherwise(F.col("value"))).alias("adjusted_score"))


SPLIT_HEADING = "Chapter|CHAPTER [0-9IVXLC]"  # case-sensitive heading pattern for whole-text splits


def book_chapter_pieces(lines: DataFrame, pattern: str = SPLIT_HEADING) -> DataFrame:
    """The non-empty pieces of each book's newline-joined text between matches of ``pattern``, lower-cased.

    Returns ``(book_id, piece, text)`` with pieces numbered from 1. A match
    cannot span a newline, so each line is split on its own, and its parts
    belong to the pieces counted by the breaks before them. Parts meet by
    piece; a whole book is only put together if it has no match.
    """
    parts = F.split(F.coalesce(F.col("text"), F.lit("")), pattern, -1)
    cut = marks_so_far(lines.select("book_id", "line_no", "line_id", "text"), ["book_id"], ["line_no", "line_id"], F.size(parts) - 1, "_breaks", inclusive=False)
    placed = cut.select("book_id", "line_no", "line_id", "_breaks", F.posexplode(parts).alias("_i", "_part"))
    in_order = F.sort_array(F.collect_list(F.struct("line_no", "line_id", "_part")))
    pieces = materialize(placed.groupBy("book_id", (F.col("_breaks") + F.col("_i")).alias("_raw"))
                         .agg(F.array_join(F.transform(in_order, lambda x: x["_part"]), "\n").alias("text")).where("text <> ''"))
    numbers = pieces.select("book_id", "_raw", F.row_number().over(Window.partitionBy("book_id").orderBy("_raw")).alias("piece"))
    return pieces.join(numbers, ["book_id", "_raw"]).select("book_id", "piece", F.lower("text").alias("text"))


def book_chapter_split(lines: DataFrame, pattern: str = SPLIT_HEADING) -> DataFrame:
    """Chapters per book = non-empty pieces of the book's newline-joined text split at ``pattern``.

    The book is never concatenated: a match cannot span a newline, so each
    line is split on its own. Pieces between matches on different lines
    contain a newline and are never empty; only pieces between two matches
    of one line, before a match at the start of the first line, or after a
    match at the end of the last line can be empty. The per-line facts are
    summed per book by one aggregate.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    pieces = F.split(t, pattern, -1)
    m = F.size(pieces) - 1
    inner_empty = F.size(F.filter(F.slice(pieces, 2, F.greatest(m - 1, F.lit(0))), lambda p: p == F.lit("")))
    per_line = lines.select(
        "book_id", "line_no", m.alias("_m"),
        F.when(m > 0, inner_empty).otherwise(0).alias("_e"),
        ((m > 0) & (F.get(pieces, 0) == F.lit(""))).alias("_starts"),
        ((m > 0) & (F.element_at(pieces, -1) == F.lit(""))).alias("_ends"),
        (t != F.lit("")).alias("_nonempty"))
    agg = per_line.groupBy("book_id").agg(
        F.sum("_m").alias("_M"), F.sum("_e").alias("_E"), F.count(F.lit(1)).alias("_lines"),
        F.min_by("_starts", "line_no").alias("_s"), F.max_by("_ends", "line_no").alias("_t"),
        F.min_by("_nonempty", "line_no").alias("_ne"))
    chapters = F.when(
        F.col("_M") == 0, F.when((F.col("_lines") > 1) | F.col("_ne"), 1).otherwise(0)
    ).otherwise(F.col("_M") + 1 - F.col("_E") - F.col("_s").cast("long") - F.col("_t").cast("long"))
    return agg.select("book_id", chapters.cast("long").alias("chapters"))


# --------------------------------------------------------------------------- jobs over a table folder
# Each ``*_job(spark, folder)`` reads the tables it needs from ``folder`` and
# returns the job's result; ``write_*`` functions store a result.

def _t(spark, folder):
    from sparktext.sources.tables import Tables
    return Tables(spark, folder)


def distinctive_words_by_book_job(spark, folder):
    return distinctive_words_by_book(_t(spark, folder).book_lines)


def book_sentence_sentiment_job(spark, folder):
    t = _t(spark, folder)
    return book_sentence_sentiment(t.book_lines, t.word_scores)


def distinctive_word_lines_job(spark, folder):
    return distinctive_word_lines(_t(spark, folder).book_lines)


def book_negation_adjusted_scores_job(spark, folder):
    t = _t(spark, folder)
    return book_negation_adjusted_scores(t.book_lines, t.word_scores)


def book_word_tokens_job(spark, folder):
    t = _t(spark, folder)
    return book_word_tokens(t.book_lines, t.stop_list)


def book_word_counts_job(spark, folder):
    t = _t(spark, folder)
    return book_word_counts(t.book_lines, t.stop_list)


def book_zipf_ranks_job(spark, folder):
    return book_zipf_ranks(_t(spark, folder).book_lines)


def zipf_law_fit_job(spark, folder):
    return zipf_law_fit(_t(spark, folder).book_lines)


def book_term_frequency_histogram_job(spark, folder):
    return book_term_frequency_histogram(_t(spark, folder).book_lines)


def book_term_weights_job(spark, folder):
    t = _t(spark, folder)
    return book_term_weights(t.book_lines, t.stop_list)


def author_frequency_comparison_job(spark, folder):
    t = _t(spark, folder)
    return author_frequency_comparison(t.book_lines, t.stop_list)


def author_frequency_correlation_job(spark, folder):
    t = _t(spark, folder)
    return author_frequency_correlation(t.book_lines, t.stop_list)


def approx_distinct_words_by_author_job(spark, folder):
    return approx_distinct_words_by_author(_t(spark, folder).book_lines)


def approx_frequent_words_job(spark, folder):
    t = _t(spark, folder)
    return approx_frequent_words(t.book_lines, t.stop_list)


def approx_line_length_quantiles_job(spark, folder):
    return approx_line_length_quantiles(_t(spark, folder).book_lines)


def book_ngram_table_job(spark, folder):
    return book_ngram_table(_t(spark, folder).book_lines)


def book_bigram_counts_job(spark, folder):
    t = _t(spark, folder)
    return book_bigram_counts(t.book_lines, t.stop_list)


def book_trigram_counts_job(spark, folder):
    t = _t(spark, folder)
    return book_trigram_counts(t.book_lines, t.stop_list)


def bigram_tf_idf_by_book_job(spark, folder):
    t = _t(spark, folder)
    return bigram_tf_idf_by_book(t.book_lines, t.stop_list)


def bigram_context_job(spark, folder):
    t = _t(spark, folder)
    return bigram_context(t.book_lines, t.stop_list)


def negated_word_contributions_job(spark, folder):
    t = _t(spark, folder)
    return negated_word_contributions(t.book_lines, t.word_scores)


def bigram_graph_edges_job(spark, folder):
    t = _t(spark, folder)
    return bigram_graph_edges(t.book_lines, t.stop_list)


def section_word_pair_counts_job(spark, folder):
    t = _t(spark, folder)
    return section_word_pair_counts(t.book_lines, t.stop_list)


def section_word_correlations_job(spark, folder):
    t = _t(spark, folder)
    return section_word_correlations(t.book_lines, t.stop_list)


def book_collocations_job(spark, folder):
    t = _t(spark, folder)
    return book_collocations(t.book_lines, t.stop_list)


def book_character_network_job(spark, folder):
    t = _t(spark, folder)
    return book_character_network(t.book_lines, t.stop_list)


def related_section_words_job(spark, folder):
    t = _t(spark, folder)
    return related_section_words(t.book_lines, t.stop_list)


def correlation_graph_edges_job(spark, folder):
    t = _t(spark, folder)
    return correlation_graph_edges(t.book_lines, t.stop_list)


def book_sentiment_trajectory_job(spark, folder):
    t = _t(spark, folder)
    return book_sentiment_trajectory(t.book_lines, t.sentiment_words)


def book_score_trajectory_job(spark, folder):
    t = _t(spark, folder)
    return book_score_trajectory(t.book_lines, t.word_scores)


def lexicon_trajectory_comparison_job(spark, folder):
    t = _t(spark, folder)
    return lexicon_trajectory_comparison(t.book_lines, t.word_scores, t.sentiment_words)


def most_negative_chapter_job(spark, folder):
    t = _t(spark, folder)
    return most_negative_chapter(t.book_lines, t.sentiment_words)


def book_top_sentiment_words_job(spark, folder):
    t = _t(spark, folder)
    return book_top_sentiment_words(t.book_lines, t.sentiment_words)


def book_emotion_words_job(spark, folder):
    t = _t(spark, folder)
    return book_emotion_words(t.book_lines, t.sentiment_words)


def book_contrast_term_weights_job(spark, folder):
    t = _t(spark, folder)
    return book_contrast_term_weights(t.book_lines, t.sentiment_words, t.stop_list)


def book_word_contributions_job(spark, folder):
    t = _t(spark, folder)
    return book_word_contributions(t.book_lines, t.word_scores)


def book_sentence_tokens_job(spark, folder):
    return book_sentence_tokens(_t(spark, folder).book_lines)


def book_chapter_pieces_job(spark, folder):
    return book_chapter_pieces(_t(spark, folder).book_lines)


def book_chapter_split_job(spark, folder):
    return book_chapter_split(_t(spark, folder).book_lines)


def write_book_word_tokens(spark, folder, out_path):
    """Store the word table partitioned by book; a rerun replaces it."""
    from sparktext.sources.tables import write_table
    return write_table(book_word_tokens_job(spark, folder), out_path, ["book_id"])


def write_book_ngram_table(spark, folder, out_path):
    """Store the bigram and trigram windows partitioned by book; a rerun replaces them."""
    from sparktext.sources.tables import write_table
    return write_table(book_ngram_table_job(spark, folder), out_path, ["book_id"])


def write_bigram_graph(spark, folder, out_dir):
    """Store the bigram network as ``edges`` and ``vertices`` (word, degree) tables."""
    import os
    from sparktext.sources.tables import write_table
    edges = bigram_graph_edges_job(spark, folder)
    write_table(edges, os.path.join(out_dir, "edges"))
    stored = spark.read.parquet(os.path.join(out_dir, "edges"))
    write_table(bigram_graph_vertices(stored), os.path.join(out_dir, "vertices"))
    return out_dir


def write_correlation_graph(spark, folder, out_dir):
    """Store the section-correlation network as ``edges`` and ``vertices`` tables."""
    import os
    from sparktext.sources.tables import write_table
    write_table(correlation_graph_edges_job(spark, folder), os.path.join(out_dir, "edges"))
    stored = spark.read.parquet(os.path.join(out_dir, "edges"))
    write_table(graph_vertices(stored).withColumnRenamed("name", "word"), os.path.join(out_dir, "vertices"))
    return out_dir


def write_book_character_network(spark, folder, out_dir):
    """Store the ``characters`` of each book, also those who meet nobody, and the ``edges`` between them."""
    import os
    from sparktext.sources.tables import write_table
    t = _t(spark, folder)
    write_table(book_characters(t.book_lines, t.stop_list), os.path.join(out_dir, "characters"))
    stored = spark.read.parquet(os.path.join(out_dir, "characters"))
    write_table(character_network(t.book_lines, stored), os.path.join(out_dir, "edges"))
    return out_dir
