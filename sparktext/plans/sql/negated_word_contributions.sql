-- Scored words right after not, no, never or without; twelve largest |n * value| per negator.
WITH w AS (
  SELECT book_id, regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+') AS ws FROM book_lines
), pairs AS (
  SELECT book_id, ws[i] AS word1, ws[i + 1] AS word2 FROM w, range(1, len(ws)) AS r(i) WHERE len(ws) >= 2
), kept AS (
  SELECT * FROM pairs WHERE word1 NOT IN (SELECT word FROM stop_list) AND word2 NOT IN (SELECT word FROM stop_list)
), c AS (
  SELECT word1, word2, any_value(value) AS value, count(*)::BIGINT AS n, (count(*) * any_value(value))::BIGINT AS contribution
  FROM pairs JOIN word_scores ON word_scores.word = pairs.word2
  WHERE word1 IN ('not', 'no', 'never', 'without') GROUP BY ALL
)
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY word1 ORDER BY abs(contribution) DESC, word2) <= 12
