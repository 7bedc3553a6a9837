-- Positive minus negative polarity words per book and 80-line block.
WITH toks AS (
  SELECT book_id, (line_no // 80)::BIGINT AS block, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word
  FROM book_lines
), m AS (
  SELECT t.book_id, t.block, s.sentiment FROM toks t
  JOIN (SELECT DISTINCT word, sentiment, lexicon FROM sentiment_words) s ON s.word = t.word AND s.lexicon = 'polarity' AND s.sentiment IN ('positive', 'negative')
)
SELECT book_id, block, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       (count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative'))::BIGINT AS sentiment
FROM m GROUP BY ALL
