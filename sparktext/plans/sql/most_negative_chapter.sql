-- Per book, the chapter(s) with the highest share of negative polarity words.
WITH lines AS (
  SELECT book_id, line_no, text,
         sum(CASE WHEN regexp_matches(text, '^[Cc][Hh][Aa][Pp][Tt][Ee][Rr] [0-9ivxlcIVXLC]') THEN 1 ELSE 0 END)
           OVER (PARTITION BY book_id ORDER BY line_no) AS chapter
  FROM book_lines
), toks AS (
  SELECT book_id, chapter::BIGINT AS chapter, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM lines
), per AS (
  SELECT book_id, chapter, count(*)::BIGINT AS words,
         count(*) FILTER (WHERE word IN (SELECT word FROM sentiment_words
                                         WHERE lexicon = 'polarity' AND sentiment = 'negative'))::BIGINT AS negativewords
  FROM toks GROUP BY ALL
)
SELECT book_id, chapter, negativewords, words, negativewords / words AS ratio FROM per
WHERE chapter > 0 AND negativewords > 0
QUALIFY rank() OVER (PARTITION BY book_id ORDER BY negativewords / words DESC) = 1
