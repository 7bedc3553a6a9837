-- Block trajectories of the score, polarity and emotion lexicons.
WITH toks AS (
  SELECT book_id, (line_no // 80)::BIGINT AS block, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word
  FROM book_lines
), lx AS (
  SELECT 'score' AS method, word, value FROM word_scores
  UNION ALL
  SELECT lexicon, word, CASE WHEN sentiment = 'positive' THEN 1 ELSE -1 END FROM (SELECT DISTINCT word, sentiment, lexicon FROM sentiment_words)
  WHERE lexicon IN ('polarity', 'emotion') AND sentiment IN ('positive', 'negative')
)
SELECT book_id, method, block, sum(value)::BIGINT AS sentiment FROM toks JOIN lx USING (word) GROUP BY ALL
