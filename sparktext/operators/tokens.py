"""Token tables: one word, n-gram or sentence per row, other columns kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.functions.text import ngram_structs, sentences, words


def tokenize_words(df: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                   word_col: str = "word", pos_col: str | None = "pos") -> DataFrame:
    """One row per word occurrence of ``text_col``.

    ``keep`` lists the source columns carried onto every token row (default:
    all but the text). ``pos`` is the 1-based place of the word in its text.
    Null, empty and word-less texts give no rows. The generator runs in the
    same stage as the scan, so no shuffle happens here.
    """
    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    # Words are never null; stating it here gives every branch that reuses
    # this table the same plan, so Spark shares one tokenizing shuffle
    # instead of re-running it per branch.
    exploded = (df.select(*keep, F.posexplode(words(text_col)).alias("_pos", word_col))
                  .where(F.col(word_col).isNotNull()))
    if pos_col is None:
        return exploded.drop("_pos")
    return exploded.withColumn(pos_col, (F.col("_pos") + 1).cast("int")).select(*keep, pos_col, word_col)


def tokenize_ngrams(df: DataFrame, n: int, text_col: str = "text", keep: list[str] | None = None,
                    pos_col: str | None = "pos", as_columns: bool = True) -> DataFrame:
    """One row per window of ``n`` consecutive words within one text.

    Windows never cross rows. With ``as_columns`` the words stay separate
    (``word1..wordn``) so stop-word filters can run on each position before
    any string is built; otherwise one ``ngram`` column holds the words
    joined by single spaces. A text with fewer than ``n`` words gives none.
    """
    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    # The word array is a column of its own so that the window expression,
    # which reads it once per element, does not re-run the tokenizer.
    with_words = df.select(*keep, words(text_col).alias("_w"))
    exploded = with_words.select(*keep, F.posexplode(ngram_structs("_w", n)).alias("_pos", "_g"))
    parts = [F.col(f"_g.word{k}").alias(f"word{k}") for k in range(1, n + 1)]
    out = exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("_p"), *parts)
    if not as_columns:
        out = out.select(*keep, "_p", F.concat_ws(" ", *[f"word{k}" for k in range(1, n + 1)]).alias("ngram"))
    if pos_col is None:
        return out.drop("_p")
    return out.withColumnRenamed("_p", pos_col)


def tokenize_sentences(df: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                       pos_col: str = "sentence_no", out_col: str = "sentence") -> DataFrame:
    """One lower-cased sentence per row; each text is split on its own."""
    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    return (df.select(*keep, F.posexplode(sentences(text_col)).alias("_pos", out_col))
              .select(*keep, (F.col("_pos") + 1).cast("int").alias(pos_col), out_col))


def stop_words(stop_list: DataFrame, lexicons: list[str] | None = None) -> DataFrame:
    """The distinct words of a stop list, optionally of some of its lexicons only."""
    s = stop_list
    if lexicons:
        s = s.filter(F.col("lexicon").isin(*lexicons))
    return s.select("word").where(F.col("word").isNotNull()).distinct()


def remove_stop_words(tokens: DataFrame, stops: DataFrame, cols: list[str] | str = "word") -> DataFrame:
    """Drop token rows whose word (in any of ``cols``) is a stop word.

    A left anti join: no fan-out when the list repeats a word, and a null
    word is kept (it is not a member of the list). The stop list is a small
    fixed-size table, which the planner broadcasts on its size estimate;
    were it ever large, the same plan falls back to a shuffle join.
    """
    cols = [cols] if isinstance(cols, str) else cols
    sw = stops.select(F.col("word").alias("_stop")).where(F.col("_stop").isNotNull())
    out = tokens
    for c in cols:
        out = out.join(sw, out[c] == sw["_stop"], "left_anti")
    return out
