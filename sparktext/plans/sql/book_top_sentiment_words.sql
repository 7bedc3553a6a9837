-- Ten most frequent words of each polarity class, ties kept.
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM book_lines
), c AS (
  SELECT s.sentiment, t.word, count(*)::BIGINT AS n FROM toks t
  JOIN (SELECT DISTINCT word, sentiment, lexicon FROM sentiment_words) s ON s.word = t.word AND s.lexicon = 'polarity' GROUP BY ALL
)
SELECT sentiment, word, n FROM c QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY n DESC) <= 10
