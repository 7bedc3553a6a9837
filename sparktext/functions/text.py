"""Column expressions for cutting text into words, n-grams and sentences.

All of them are built-in Spark SQL expressions, so tokenising stays inside
the JVM and inside whole-stage code generation; nothing here calls Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, marks, decimal digits and '_'.
# The run continues across one apostrophe or full stop that sits between
# letters ("don't", "e.g") and across one full stop, comma or apostrophe
# between digits ("1,000", "5.2"). Possessive quantifiers keep the Java
# regex engine from backtracking (a 40,000-character token is one match,
# not a stack overflow).
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{Nd}_]++"
    r"(?:(?:(?<=[\p{L}\p{M}])['.](?=\p{L})|(?<=\p{Nd})[.,'](?=\p{Nd}))[\p{L}\p{M}\p{Nd}_]++)*+"
)

# The same word rule for engines whose regex has no look-around (RE2, as
# used by DuckDB); used only by the SQL cross-checks.
WORD_PATTERN_RE2 = r"(?:\p{L}\p{M}*(?:['.]\p{L}\p{M}*)*|\p{Nd}(?:[.,']\p{Nd})*|_)+"

# Case-insensitive chapter heading: "chapter" + space + a digit or roman numeral.
CHAPTER_PATTERN = r"(?i)^chapter [0-9ivxlc]"


def col_of(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Array of the lower-cased words of ``text`` (null text gives null)."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(WORD_PATTERN), 0)


def ngram_structs(word_array, n: int) -> Column:
    """Array of structs ``word1..wordn`` for every window of n consecutive words.

    A row with fewer than n words gives an empty array, never a short window.
    """
    w = col_of(word_array)
    starts = F.greatest(F.size(w) - F.lit(n - 1), F.lit(0))

    def window(x, i):
        fields = [x.alias("word1")]
        fields += [F.get(w, i + k).alias(f"word{k + 1}") for k in range(1, n)]
        return F.struct(*fields)

    return F.transform(F.slice(w, 1, starts), window)


def ngrams(word_array, n: int) -> Column:
    """Array of n-grams written as the n words joined by single spaces."""
    w = col_of(word_array)
    starts = F.greatest(F.size(w) - F.lit(n - 1), F.lit(0))
    return F.transform(
        F.slice(w, 1, starts),
        lambda x, i: F.array_join(F.slice(w, i + 1, n), " "),
    )


# Unicode-aware white space, as a character class usable inside patterns.
WS = r"[\s\p{Z}\x{85}\x{200B}\x{FEFF}]"


def strip_ws(c) -> Column:
    """Remove white space (including tabs, carriage returns and Unicode spaces) at both ends."""
    return F.regexp_replace(col_of(c), rf"^{WS}+|{WS}+$", "")


def sentences(text) -> Column:
    """Array of lower-cased sentences of one text.

    A sentence ends after a run of '.', '!' or '?' that is followed by white
    space or the end of the text; the run stays with its sentence. Pieces are
    trimmed, and empty pieces removed.
    """
    pieces = F.split(col_of(text), rf"(?<=[.!?]){WS}+")
    cleaned = F.transform(pieces, lambda p: F.lower(strip_ws(p)))
    return F.filter(cleaned, lambda p: p != F.lit(""))


def first_match(c, pattern: str) -> Column:
    """First match of ``pattern`` in ``c``, or null if there is none."""
    return F.regexp_substr(col_of(c), F.lit(pattern))


def round_significant(c, digits: int = 12) -> Column:
    """``c`` rounded to ``digits`` significant digits (for stable tie detection)."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.format_string(f"%.{digits - 1}e", c).cast("double"))
